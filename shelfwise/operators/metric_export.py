"""Map raw broker attributes to metric names using export rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.functions.text import lowercase


@dataclass(frozen=True)
class ExportRule:
    """Maps raw names that fully match ``pattern`` to ``name``, expanding ``$n`` capture groups."""

    pattern: str
    name: str
    metric_type: str = "GAUGE"


# The brokers' export rules, and the label that is set on every exported sample.
DEFAULT_RULES = (
    ExportRule("kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2"),
    ExportRule("kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2"),
)
DEFAULT_LABELS = {"kafka_id": "1"}


def export_samples(
    readings: DataFrame,
    rules: Sequence[ExportRule] = DEFAULT_RULES,
    constant_labels: Mapping[str, str] = DEFAULT_LABELS,
) -> DataFrame:
    """Convert readings to samples using the first matching rule, dropping unmatched readings.

    Metric and label names are lowercased. If label names then collide, the greatest value is kept.
    """
    named = readings.withColumn(
        "export", evaluate_once(F.coalesce(*map(_apply_rule, rules)))
    )
    normalized = named.dropna(subset="export").withColumn(
        "pairs", _normalize_labels(constant_labels)
    )
    pairs = F.col("pairs")
    deduplicated_pairs = F.filter(
        pairs, lambda pair, i: ~pair["key"].eqNullSafe(F.get(pairs, i + 1)["key"])
    )
    return normalized.select(
        "export.metric",
        "export.metric_type",
        F.map_from_entries(deduplicated_pairs).alias("labels"),
        "ts",
        "sample_value",
    )


def _apply_rule(rule: ExportRule) -> Column:
    anchored_pattern = rf"(?s)\A(?:{rule.pattern})\z"
    metric = lowercase(F.regexp_replace("raw_name", anchored_pattern, rule.name))
    export = F.struct(
        metric.alias("metric"), F.lit(rule.metric_type).alias("metric_type")
    )
    return F.when(F.col("raw_name").rlike(anchored_pattern), export)


def _normalize_labels(constant_labels: Mapping[str, str]) -> Column:
    """Lowercase label names, merge in the constant labels, and sort by name and value."""
    constants = {name.lower(): value for name, value in constant_labels.items()}
    reading_pairs = F.transform(
        F.coalesce(F.map_entries("labels"), F.array()),
        lambda pair: _label_struct(lowercase(pair["key"]), pair["value"]),
    )
    filtered_pairs = F.filter(
        reading_pairs,
        lambda pair: pair["value"].isNotNull() & ~pair["key"].isin(*constants),
    )
    constant_pairs = F.array(
        *(_label_struct(F.lit(name), F.lit(value)) for name, value in constants.items())
    )
    return F.sort_array(F.concat(filtered_pairs, constant_pairs))


def _label_struct(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))
