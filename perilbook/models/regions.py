"""Cluster epicentres into seismic regions using k-means on 3D unit vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit

from perilbook.functions.sphere import AXES, vector_to_lat_lon, unit_vector
from perilbook.operators.keyed import with_group_aggregates
from perilbook.sources.scratch import materialize


def cluster_source_regions(
    quakes: DataFrame, num_regions: int = 20, seed: int = 0
) -> DataFrame:
    """Return each quake's ``region_no`` and the coordinates of that region's centroid."""
    position = unit_vector(col("latitude"), col("longitude"))
    points = materialize(quakes.withColumns(position).select("id", *AXES))
    if points.isEmpty():
        clustered_df = points.withColumn("region_no", lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector(array(*AXES)))
        kmeans = KMeans(
            k=num_regions,
            seed=seed,
            initSteps=3,
            maxIter=50,
            tol=1e-3,
            predictionCol="region_no",
        )
        clustered_df = kmeans.fit(vectors).transform(vectors)

    latitude, longitude = vector_to_lat_lon(*map(avg, AXES))
    centroid_cols = (
        latitude.alias("centre_latitude"),
        longitude.alias("centre_longitude"),
    )
    result_df = with_group_aggregates(clustered_df, "region_no", *centroid_cols)
    return result_df.select("id", "region_no", "centre_latitude", "centre_longitude")
