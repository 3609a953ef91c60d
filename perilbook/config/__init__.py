"""Load quality rules and report datasets from packaged or user-supplied config files."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from importlib import resources
from pathlib import Path

from perilbook.operators.measures import ReportDataset
from perilbook.operators.rules import CHECKS, FLAG_COLUMNS, Rule


def load_rules(path: str | Path | None = None) -> list[Rule]:
    """Load rules from a TOML, JSON or YAML file, defaulting to the packaged storm rules.

    The file contains a list of rules, at the top level or under ``rules``. See ``storm_rules.toml``
    for the supported keys. ``check`` may also be a mapping with ``function`` and ``arguments``. Column
    names are lowercased to match the extract headers.
    """
    config = _read_config(path, "storm_rules.toml")
    rules = [
        _parse_rule(entry)
        for entry in (config["rules"] if isinstance(config, dict) else config)
    ]
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("two rules have the same name")
    return rules


def apply_rule_overrides(
    rules: Sequence[Rule], path: str | Path | None = None
) -> list[Rule]:
    """Apply overrides from a config file keyed by rule name; see ``storm_rule_changes.toml``."""
    overrides = _read_config(path, "storm_rule_changes.toml")
    if unknown := overrides.keys() - {rule.name for rule in rules}:
        raise ValueError(f"there are no such rules to change: {sorted(unknown)}")
    return [
        _validate_rule(replace(rule, **overrides.get(rule.name, {}))) for rule in rules
    ]


def load_dataset(
    name: str, path: str | Path | None = None, **parameters: float
) -> ReportDataset:
    """Load a report dataset, substituting ``parameters`` into the ``{placeholders}`` of its measures."""
    entry = _read_config(path, "datasets.toml")[name]
    measures = {
        measure: sql.format(**parameters) for measure, sql in entry["measures"].items()
    }
    return ReportDataset(entry["dimensions"], measures)


def _parse_rule(entry: Mapping) -> Rule:
    settings = dict(entry)
    check = settings.pop("check")
    row_filter = settings.pop("filter", None)
    if isinstance(check, Mapping):
        check, settings = check["function"], settings | check["arguments"]
    settings["column"] = settings["column"].lower()
    settings.setdefault("name", f"{settings['column']}_{check}")
    return _validate_rule(Rule(check=check, where=row_filter, **settings))


def _validate_rule(rule: Rule) -> Rule:
    if rule.check not in CHECKS:
        raise ValueError(f"rule {rule.name}: check must be one of {sorted(CHECKS)}")
    if rule.criticality not in FLAG_COLUMNS:
        raise ValueError(
            f"rule {rule.name}: criticality must be one of {sorted(FLAG_COLUMNS)}"
        )
    return rule


def _read_config(path: str | Path | None, default_resource: str) -> dict | list:
    file = Path(path) if path else resources.files(__name__) / default_resource
    text = file.read_text(encoding="utf-8")
    if file.name.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML needs PyYAML; TOML and JSON work without it"
            ) from error
        return yaml.safe_load(text)
    return json.loads(text) if file.name.endswith(".json") else tomllib.loads(text)
