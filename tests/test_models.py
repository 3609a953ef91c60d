"""Tests for the models on held-out data and with sparse training data."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from perilbook.models import aftershocks, damage, queries
from perilbook.models.storm_counts import forecast_yearly_totals
from perilbook.models.triggering import SLOT_DURATION
from perilbook.plans.storms.cleaning import clean_storms
from perilbook.plans.views import Views
from tests.builders import START, at, make_df, line
from tests.comparison import run_sql_file, collect_tuples


def table(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def storms(sample_dir):
    return run_sql_file("cleaned_storms", sample_dir).to_pandas().set_index("event_id")


def test_damage_risk_meets_auc_threshold_on_holdout(spark, sample_dir, storms):
    predictions = table(queries.storm_damage_risk_model(spark, sample_dir))
    assert sorted(predictions.event_id) == sorted(
        storms.index[storms.event_year > 2022]
    )
    assert predictions.probability.between(0, 1).all()

    labelled = predictions.dropna(subset="damaged")
    is_damaged = labelled.damaged.astype(bool)
    auc = (
        labelled.probability.rank()[is_damaged].mean() - (is_damaged.sum() + 1) / 2
    ) / (~is_damaged).sum()
    assert auc >= 0.72


def test_damage_risk_has_no_target_leakage(spark, sample_dir):
    storms_df = Views(spark, sample_dir).storms()
    masked_damage = when(col("event_year") > 2022, 0.0).otherwise(
        col("damage_property_usd")
    )
    masked_df = storms_df.withColumns(
        {"damage_property_usd": masked_damage, "severity_score": lit(0.0)}
    )
    original, masked = (
        table(damage.predict_damage_risk(df)).sort_values("event_id")
        for df in (storms_df, masked_df)
    )
    np.testing.assert_allclose(original.probability, masked.probability, atol=1e-6)


def test_damage_models_learn_rarest_of_600_event_types(spark):
    common = [
        {"event_type": f"kind {n % 599}", "damage_property": f"{n % 2}K"}
        for n in range(599 * 10)
    ]
    rare = [{"event_type": "rare", "damage_property": "1M"}] * 9
    lines = [line(n, n, year=2020, **report) for n, report in enumerate(common + rare)]
    lines += [line(-1, -1, event_type="rare"), line(-2, -2, event_type="kind 0")]
    storms_df = clean_storms(make_df(spark, "storm_rows", lines), at(60))
    (_, common_prob), (_, rare_prob) = collect_tuples(
        damage.predict_damage_risk(storms_df), "event_id", "probability"
    )
    assert common_prob < 0.6 < 0.75 < rare_prob
    (_, common_usd), (_, rare_usd) = collect_tuples(
        damage.estimate_damage(storms_df), "event_id", "estimated_usd"
    )
    assert common_usd < 2000 < 300_000 < rare_usd


def test_damage_imputation_outperforms_mean_baseline(spark, sample_dir, storms):
    predictions = table(queries.storm_damage_imputation(spark, sample_dir))
    is_missing = storms.damage_property_raw.isna() | storms.damage_property_usd.isna()
    assert sorted(predictions.event_id[predictions.role == "missing"]) == sorted(
        storms.index[is_missing]
    )
    assert np.isfinite(np.log(predictions.estimated_usd)).all()

    test = predictions[predictions.role == "test"]
    mean_log_usd = np.log(
        storms.query(
            "event_year <= 2022 and damage_property_usd > 0"
        ).damage_property_usd
    ).mean()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((np.log(test.reported_usd) - predicted) ** 2))
        for predicted in (np.log(test.estimated_usd), mean_log_usd)
    )
    assert rmse <= 0.8 * baseline_rmse


def test_narrative_classifier_predicts_event_type_on_holdout(spark, sample_dir):
    predictions = table(queries.storm_type_from_narrative(spark, sample_dir))
    lines = run_sql_file("storm_lines", sample_dir).to_pandas()
    unlabelled = lines[lines.event_type.isna() & lines.event_narrative.notna()]
    assert sorted(predictions.line_id[predictions.role == "missing"]) == sorted(
        unlabelled.line_id
    )

    test = predictions[predictions.role == "test"]
    assert (test.event_type == test.predicted_type).mean() >= 0.72
    with_narratives = predictions.merge(lines[["line_id", "event_narrative"]])
    assert (
        with_narratives.groupby("event_narrative").predicted_type.nunique().max() == 1
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_storm_count_forecast_matches_poisson_regression_on_full_grid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    group_cols = ["state_abbr", "event_year", "event_month"]
    events = run_sql_file("located_storms", data_dir).to_pandas()
    train = events[events.event_year <= 2022]
    axes = [
        train.state_abbr.unique(),
        range(train.event_year.min(), 2025),
        train.event_month.unique(),
    ]
    counts = (
        events.groupby(group_cols)
        .size()
        .reindex(pd.MultiIndex.from_product(axes, names=group_cols), fill_value=0)
    )

    grid = counts.index.to_frame()
    features = [
        pd.get_dummies(grid.state_abbr),
        pd.get_dummies(grid.event_month),
        grid.event_year - 2022,
    ]
    design_matrix = np.column_stack(features).astype(float)
    is_train = (grid.event_year <= 2022).to_numpy()
    x_train = design_matrix[is_train]
    y_train = counts.to_numpy()[is_train]
    weights = np.linalg.lstsq(x_train, np.log(y_train + 1))[0]
    for _ in range(30):
        mean = np.exp(x_train @ weights)
        weights += np.linalg.lstsq(
            x_train.T * mean @ x_train, x_train.T @ (y_train - mean)
        )[0]

    forecast = table(queries.storm_count_forecast(spark, data_dir)).set_index(
        group_cols
    )
    expected = pd.Series(np.exp(design_matrix @ weights), counts.index).reindex(
        forecast.index, fill_value=0
    )
    assert len(forecast) == 24 * Views(spark, data_dir).states().count()
    np.testing.assert_allclose(forecast.expected_events, expected, rtol=1e-6)
    np.testing.assert_array_equal(
        forecast.actual_events, counts.reindex(forecast.index, fill_value=0)
    )


def test_single_training_year_has_no_trend():
    assert forecast_yearly_totals({2022: 30}, 2022, 2) == {2023: 30, 2024: 30}
    assert forecast_yearly_totals({2021: 10, 2022: 20}, 2022, 2) == pytest.approx(
        {2023: 40, 2024: 80}
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_regions_are_compact_and_assign_quakes_to_nearest_centroid(
    spark, request, folder
):
    def to_unit_vectors(latitude, longitude):
        lat = np.radians(latitude)
        lon = np.radians(longitude)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    data_dir = request.getfixturevalue(folder)
    quakes = run_sql_file("latest_quakes", data_dir).to_pandas()
    result = quakes.merge(
        table(queries.quake_source_regions(spark, data_dir)),
        how="outer",
        validate="1:1",
    )
    assert result.region_no.between(0, 19).all()

    points = to_unit_vectors(result.latitude, result.longitude)
    centroids = (
        pd.DataFrame(points).groupby(result.region_no).transform("mean").to_numpy()
    )
    assigned_sq_dist = ((points - centroids) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert assigned_sq_dist.sum() <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    directions = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    np.testing.assert_allclose(
        to_unit_vectors(result.centre_latitude, result.centre_longitude),
        directions,
        atol=1e-6,
    )


def test_aftershock_forecast_outperforms_constant_rate_on_holdout(spark, large_dir):
    forecast = table(queries.quake_aftershock_forecast(spark, large_dir))
    quakes = run_sql_file("latest_quakes", large_dir).to_pandas()
    assert sorted(forecast.id) == sorted(quakes.id[quakes.mag >= 4])

    train, test = (forecast[forecast.role == role] for role in ("train", "test"))
    assert train.event_time.max() < test.event_time.min()
    baseline = (
        test.watched_hours * train.observed_nearby.sum() / train.watched_hours.sum()
    )
    errors, baseline_errors = (
        test.observed_nearby - predicted
        for predicted in (test.expected_nearby, baseline)
    )
    assert (errors**2).mean() < (baseline_errors**2).mean()
    assert test.expected_nearby.sum() == pytest.approx(
        test.observed_nearby.sum(), rel=0.35
    )
    assert forecast.converged.all()

    observed_slots = table(
        aftershocks.get_observed_slots(Views(spark, large_dir).table("quake_polls"))
    ).slot
    seconds = quakes.event_time.to_numpy("datetime64[us]").astype(np.int64) / 1e6
    lat = np.radians(quakes.latitude.to_numpy())
    lon = np.radians(quakes.longitude.to_numpy())
    is_observed = np.isin(seconds // SLOT_DURATION.seconds, observed_slots)
    expected_counts = {}
    for n in np.flatnonzero(quakes.mag >= 4):
        cosine = np.sin(lat[n]) * np.sin(lat) + np.cos(lat[n]) * np.cos(lat) * np.cos(
            lon - lon[n]
        )
        in_window = (seconds > seconds[n]) & (seconds <= seconds[n] + 86_400)
        expected_counts[quakes.id[n]] = (
            is_observed & in_window & (cosine >= math.cos(25 / 6371))
        ).sum()
    assert dict(zip(forecast.id, forecast.observed_nearby)) == expected_counts


def test_aftershock_fit_reports_non_convergence_at_max_iterations(spark):
    catalog = [(f"q{n}", 4.5, at(n), 10.0, 20.0) for n in (1, 2, 3)]
    quakes_df = spark.createDataFrame(
        catalog, ["id", "mag", "event_time", "latitude", "longitude"]
    )
    observed_slots_df = spark.createDataFrame(
        [(int(START.timestamp()) // SLOT_DURATION.seconds,)], "slot bigint"
    )
    forecast_df = aftershocks.forecast_aftershocks(
        quakes_df, observed_slots_df, max_iterations=1
    )
    assert collect_tuples(forecast_df, "observed_nearby", "converged") == [
        (0, False),
        (1, False),
        (2, False),
    ]


def test_aftershock_model_recovers_known_parameters(spark):
    rng, days, exponent = Random(9), 60, 1.2
    np_rng = np.random.default_rng(9)

    def expected_direct_aftershocks(magnitude):
        return 0.02 * math.exp(exponent * magnitude)

    # Simulate a catalog of scattered background quakes, each triggering generations of nearby aftershocks.
    pending = [
        (rng.uniform(0, days * 1440), rng.uniform(-50, 50), n % 300 - 150)
        for n in range(2000)
    ]
    catalog = []
    while pending:
        minute, lat, lon = pending.pop()
        magnitude = min(2 + rng.expovariate(2.0), 6.4)
        catalog.append((f"q{len(catalog)}", magnitude, at(minute), lat, float(lon)))
        for _ in range(np_rng.poisson(expected_direct_aftershocks(magnitude))):
            pending.append(
                (minute + rng.expovariate(1 / 60), lat + rng.gauss(0, 0.01), lon)
            )

    quakes_df = spark.createDataFrame(
        catalog, ["id", "mag", "event_time", "latitude", "longitude"]
    )
    first_slot = int(START.timestamp()) // SLOT_DURATION.seconds
    observed_slots_df = spark.range(
        first_slot, first_slot + timedelta(days) // SLOT_DURATION
    ).toDF("slot")
    forecast = table(aftershocks.forecast_aftershocks(quakes_df, observed_slots_df))
    branching_ratio = np.mean(
        [expected_direct_aftershocks(magnitude) for _, magnitude, *_ in catalog]
    )
    assert forecast.productivity_exponent[0] == pytest.approx(exponent, abs=0.15)
    assert forecast.branching_ratio[0] == pytest.approx(branching_ratio, abs=0.1)
    assert forecast.expected_nearby.corr(forecast.observed_nearby) > 0.7


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.storm_damage_risk_model, "probability"),
        (queries.storm_damage_imputation, "estimated_usd"),
        (queries.storm_type_from_narrative, "predicted_type"),
        (queries.storm_count_forecast, "expected_events"),
        (queries.quake_source_regions, "centre_latitude"),
        (queries.quake_aftershock_forecast, "expected_nearby"),
    ],
)
def test_predictions_are_not_null_with_sparse_or_empty_training_data(
    spark, request, folder, query, estimate
):
    predictions = table(query(spark, request.getfixturevalue(folder)))
    assert predictions[estimate].notna().all()
    assert len(predictions) or folder == "empty_dir"
