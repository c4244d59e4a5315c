"""Profile the JSON payloads that a topic's producers send, independent of consumer schemas."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.operators.json_records import parse_json_objects
from shelfwise.schemas import MESSAGE_ID, build_struct
from shelfwise.sources.scratch import materialize

_MESSAGE_KEYS = ["source", *MESSAGE_ID]
_ORIGIN_COLUMNS = (*_MESSAGE_KEYS, "msg_time", "ambiguous")
_NODE_COLUMNS = (*_ORIGIN_COLUMNS, "path", "json_type", "node")


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Compute counts and first/last seen times per ``source``, JSON ``path`` and ``json_type``.

    Only well-formed payloads are profiled. Each pass explodes one nesting level until no objects or
    arrays remain. Rows with the same partition and offset count as one message. A row missing
    either counts toward ``occurrences`` but not ``messages``.
    """
    containers = materialize(_parse_root_nodes(messages))
    levels = [containers]
    while not containers.isEmpty():
        levels.append(_explode_children(containers))
        containers = materialize(
            levels[-1].filter(F.col("json_type").isin("object", "array"))
        )

    # A distinct count keeps state for every id on every path. Outside arrays, a path occurs only
    # once per unambiguous message, so a plain count is enough there.
    may_repeat = F.col("ambiguous") | F.col("path").contains("[]")
    distinct_count = F.count_distinct(
        *(F.when(may_repeat, F.col(name)) for name in MESSAGE_ID)
    )
    return (
        reduce(DataFrame.union, (level.drop("node") for level in levels))
        .groupBy("source", "path", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            (F.count_if(~may_repeat) + distinct_count).alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def _parse_root_nodes(messages: DataFrame) -> DataFrame:
    """Parse well-formed payloads into root nodes.

    A message is ``ambiguous`` if its id is incomplete or duplicated, or if a key contains a dot:
    ``{"a.b": 1, "a": {"b": 2}}`` produces the same path twice.
    """
    id_counts = messages.groupBy(*_MESSAGE_KEYS).agg(F.count("*").alias("copies"))
    duplicate_ids = materialize(id_counts.filter(F.col("copies") > 1))
    text = F.col("payload").cast("string")
    well_formed = parse_json_objects(messages, text, build_struct()).filter(
        "well_formed"
    )
    root_node = evaluate_once(F.try_parse_json(text)).alias("node")
    roots = (
        well_formed.select(*_MESSAGE_KEYS, "msg_time", "payload")
        .join(duplicate_ids, _MESSAGE_KEYS, "left")
        .select("*", F.lit("$").alias("path"), root_node)
    )
    is_missing_id = reduce(or_, map(F.isnull, _MESSAGE_KEYS))
    is_ambiguous = is_missing_id | F.isnotnull("copies") | F.col("layout").contains(".")
    return (
        _with_json_type(roots)
        .withColumn("ambiguous", is_ambiguous)
        .select(*_NODE_COLUMNS)
    )


def _explode_children(containers: DataFrame) -> DataFrame:
    children = containers.sparkSession.tvf.variant_explode(F.col("node").outer())
    path_segment = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    path = F.concat("path", path_segment).alias("path")
    node = F.col("value").alias("node")
    return _with_json_type(
        containers.lateralJoin(children).select(*_ORIGIN_COLUMNS, path, node)
    ).select(*_NODE_COLUMNS)


def _with_json_type(nodes: DataFrame) -> DataFrame:
    """Add each node's ``json_type`` and variant schema (``layout``, e.g. ``OBJECT<id: STRING>``)."""
    with_schema = nodes.withColumn("layout", evaluate_once(F.schema_of_variant("node")))
    return with_schema.withColumn("json_type", _json_type(F.col("layout")))


def _json_type(variant_schema: Column) -> Column:
    type_names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_by_prefix = F.create_map(
        *(F.lit(text) for pair in type_names.items() for text in pair)
    )
    return F.coalesce(type_by_prefix[variant_schema.substr(1, 3)], F.lit("number"))
