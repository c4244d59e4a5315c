"""Line deduplication using a partition-based edit distance join, in pure Spark SQL.

A line is removed if an earlier line in the corpus is identical or within a small edit distance.
Exact duplicates are found first, by digest. The distinct lines are then joined on segment hashes,
and only those that collide with another line are re-read and compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.llm.lines.edit_distance import (
    passes_char_count_filter,
    tally,
    within_edit_distance,
)
from shelfwise.llm.lines.segments import segment_keys, segment_layouts
from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import row_key

_WHITESPACE_CHARS = " \t\v\f\r"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_TILE_ENTRIES = 1024


@dataclass(frozen=True)
class LineMatchRules:
    """Edit distance thresholds for duplicate lines, ignoring leading and trailing whitespace.

    Lines of at least ``full_length`` characters may differ by ``max_edits``. Shorter lines get a
    proportional limit, rounded down, because a few edits can change their meaning. Identical lines
    are duplicates at any length. Blank lines are kept because they separate paragraphs.
    """

    max_edits: int = 3
    full_length: int = 40

    def __post_init__(self) -> None:
        if self.full_length <= 2 * self.max_edits:
            raise ValueError(
                "lines must be over twice as long as the edits they may differ by"
            )

    def edits(self, length: Column) -> Column:
        """Return the edit limit for a pair whose shorter line has ``length`` characters."""
        scaled_length = F.least(length, F.lit(self.full_length)) * self.max_edits
        return F.call_function("div", scaled_length, F.lit(self.full_length)).cast(
            "int"
        )


def dedup_lines(
    docs: DataFrame, rules: LineMatchRules = LineMatchRules(), growth: int = 64
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add their count as ``n_removed``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position in the
    text. Null text stays null. Rows with the same id and text count as one document and get the
    same result. An existing ``n_removed`` column is replaced. For ``growth``, see
    ``find_duplicate_lines``.
    """
    removals = (
        find_duplicate_lines(docs, rules, growth)
        .groupBy("document")
        .agg(F.collect_set("number").alias("cuts"))
    )
    rows = docs.select(row_key().alias("document"), F.struct("*").alias("row"))
    joined = rows.join(stored(removals), "document", "left").select(
        "row",
        "cuts",
        F.when(F.col("cuts").isNotNull(), F.split("row.text", "\n")).alias("lines"),
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cuts")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    result = (
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .withField("n_removed", F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long"))
    )
    return joined.select(F.inline(F.array(result)))


def find_duplicate_lines(
    docs: DataFrame, rules: LineMatchRules = LineMatchRules(), growth: int = 64
) -> DataFrame:
    """Return ``document, number, like`` for each line that duplicates an earlier one.

    ``like`` holds the ``document`` and line ``number`` of an earlier match. ``growth`` is the
    factor by which each pass expands the search in large buckets; it does not affect which
    duplicates are found.
    """
    if growth < 2:
        raise ValueError("the search must at least double from pass to pass")
    lines = stored(_extract_lines(docs, rules))
    locations = lines.filter("own")
    exact_duplicates = _find_exact_duplicate_lines(locations)
    probes, entries = _find_key_collisions(
        lines.join(exact_duplicates, "id", "anti"), rules.max_edits
    )
    candidate_ids = probes.select("id").union(entries.select("id"))
    texts = _texts(docs, locations.join(candidate_ids, "id", "semi"))
    exact_matches = exact_duplicates.filter(F.col("place") != F.col("like")).select(
        "place", "like"
    )
    near_matches = _find_near_duplicate_lines(probes, entries, texts, rules, growth)
    return exact_matches.union(near_matches).select(
        "place.document", "place.number", "like"
    )


def _extract_lines(docs: DataFrame, rules: LineMatchRules) -> DataFrame:
    """Return ``id`` and ``keys`` per line and layout, with location and digest on the ``own`` row.

    One row per layout keeps this step in whole-stage codegen, which higher-order array functions
    would prevent.
    """
    texts = docs.select(row_key().alias("document"), "text")
    raw_lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    line = F.col("line")
    length = F.col("length")
    is_own_layout = F.col("variant") == 0
    widths, edits = segment_layouts(length, rules.max_edits, rules.full_length)
    keys = segment_keys(line, length, F.col("width"), rules.max_edits, F.col("edits"))
    return (
        raw_lines.withColumn("line", _trim_whitespace(F.col("raw")))
        .withColumn("length", evaluate_once(F.length(line)))
        .filter(length > 0)
        .withColumn("id", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer(widths).alias("variant", "width"))
        .fillna(0, "variant")
        .withColumn(
            "edits", F.coalesce(F.get(edits, "variant"), F.lit(rules.max_edits))
        )
        .select(
            "id",
            is_own_layout.alias("own"),
            F.when(is_own_layout, F.struct("document", "number")).alias("place"),
            *(
                F.when(is_own_layout, F.xxhash64(F.lit(name), line)).alias(name)
                for name in _DIGEST_COLUMNS
            ),
            F.when(F.col("width").isNotNull(), keys).alias("keys"),
        )
    )


def _find_exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return ``id, place, like`` for exact duplicates, excluding each first occurrence."""
    # Finding a group's first row needs a sort but counting does not, so drop unique lines first.
    repeated_digests = stored(
        lines.groupBy(_DIGEST_COLUMNS[0]).count().filter(F.col("count") > 1)
    )
    candidates = stored(
        lines.join(repeated_digests, _DIGEST_COLUMNS[0], "semi").select(
            *_DIGEST_COLUMNS, "place", "id"
        )
    )
    first_occurrences = stored(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(
            F.min(F.struct("place", "id")).alias("first")
        )
    )
    duplicates = candidates.join(first_occurrences, _DIGEST_COLUMNS).filter(
        F.col("id") != F.col("first.id")
    )
    return stored(duplicates.select("id", "place", F.col("first.place").alias("like")))


def _trim_whitespace(line: Column) -> Column:
    # Trimming scans the whole line, so only trim lines that start or end with whitespace.
    whitespace_checks = (
        line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS
    )
    return F.when(
        reduce(or_, whitespace_checks), F.btrim(line, F.lit(_WHITESPACE_CHARS))
    ).otherwise(line)


def _find_near_duplicate_lines(
    probes: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    rules: LineMatchRules,
    growth: int,
) -> DataFrame:
    """Return ``place, like`` for distinct lines within the edit limit of an earlier line.

    One earlier match is sufficient, so each pass compares only the unmatched lines against
    ``growth`` times as many bucket entries. Large clusters of similar lines are therefore resolved
    before most of their pairs are evaluated. The last pass covers all remaining entries.

    The first pass generates at most ``growth`` pairs per probe and joins their texts afterwards.
    Later passes compare the texts within the join, so non-matching pairs are never materialized.
    """
    matches = texts.select("id", "place", F.col("place").alias("like")).limit(0)
    max_bucket_size = probes.agg(F.max("entries")).first()[0] or 0
    slots_searched = 0
    while slots_searched < max_bucket_size:
        slots = range(slots_searched, max(slots_searched, 1) * growth)
        unmatched_probes = probes.filter(F.col("entries") > slots_searched).join(
            matches, "id", "anti"
        )
        if slots_searched:
            pairs = _build_candidate_pairs(unmatched_probes, entries, texts, slots)
        else:
            candidates = _build_candidate_pairs(
                unmatched_probes, entries, texts.drop("line"), slots
            ).filter(_is_candidate_pair(rules))
            pairs = _join_texts(candidates, texts)
        matches = matches.union(stored(_verify_pairs(pairs, rules)))
        slots_searched = slots.stop
    return matches.select("place", "like")


def _build_candidate_pairs(
    probes: DataFrame, entries: DataFrame, features: DataFrame, slots: range
) -> DataFrame:
    """Pair probes with bucket entries that hash into ``slots``, with ``features`` for both."""
    # Probes are replicated to every tile of a bucket, so cap the tile count at the parallelism.
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    slot = F.pmod(F.xxhash64("id"), F.col("entries"))
    num_slots = F.least("entries", F.lit(slots.stop)) - slots.start
    num_tiles = F.least(
        F.ceil(F.greatest(num_slots, F.lit(1)) / _TILE_ENTRIES), F.lit(parallelism)
    )
    index = entries.filter(slot.between(slots.start, slots.stop - 1)).join(
        features, "id"
    )
    other = F.struct(*features.columns).alias("other")
    index = index.select("key", (slot % num_tiles).alias("tile"), other)
    replicated_probes = probes.join(features, "id").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return replicated_probes.join(index, ["key", "tile"])


def _is_candidate_pair(rules: LineMatchRules) -> Column:
    """Check that ``other`` is earlier and passes the length and character count filters."""
    limit = rules.edits(F.least("length", "other.length"))
    return (
        (F.abs(F.col("length") - F.col("other.length")) <= limit)
        & passes_char_count_filter(F.col("tally"), F.col("other.tally"), limit)
        & (F.col("other.place") < F.col("place"))
    )


def _find_key_collisions(
    distinct_lines: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return probes that hit another line and the index entries hit, as ``key, id, entries``."""
    keyed = distinct_lines.select(
        "id", "own", F.posexplode("keys").alias("number", "key")
    )
    keyed = keyed.filter(F.col("key").isNotNull())
    is_indexed = F.col("own") & (F.col("number") <= limit)
    probes = keyed.select("id", "key", is_indexed.alias("indexed"))
    # Spark only splits a skewed key if both join sides come directly from a shuffle. Grouping by
    # the inverted key gives the buckets that one shuffle, whereas rebalancing would take two.
    bucket_counts = (
        keyed.filter(is_indexed)
        .groupBy(F.bitwise_not("key").alias("key"))
        .agg(F.count("*").alias("entries"), F.min("id").alias("only"))
    )
    buckets = bucket_counts.withColumn("key", F.bitwise_not("key"))
    has_collision = (F.col("entries") > 1) | (F.col("only") != F.col("id"))
    hits = stored(
        probes.join(buckets.hint("shuffle_hash"), "key").filter(has_collision)
    )
    is_singleton = F.col("entries") == 1
    entry_id = F.when(is_singleton, F.col("only")).otherwise(F.col("id")).alias("id")
    entries = (
        hits.filter(is_singleton | F.col("indexed"))
        .select("key", entry_id, "entries")
        .distinct()
    )
    return hits.select("key", "id", "entries"), entries


def _texts(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``id, place, line, length, tally`` for the distinct lines at ``locations``."""
    by_document = locations.groupBy("place.document").agg(
        F.collect_list(F.struct("id", "place")).alias("wanted")
    )
    texts = docs.select(row_key().alias("document"), "text").join(
        stored(by_document), "document"
    )
    lines = texts.select(F.split("text", "\n").alias("lines"), "wanted").select(
        "lines", F.inline("wanted")
    )
    line = _trim_whitespace(F.col("lines")[F.col("place.number")]).alias("line")
    distinct_lines = lines.select("id", "place", line).distinct()
    return stored(
        distinct_lines.withColumns(
            {"length": F.length("line"), "tally": tally(F.col("line"))}
        )
    )


def _join_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    other_texts = texts.select(
        F.col("id").alias("other_id"), F.struct(*texts.columns).alias("other")
    )
    candidates = pairs.select("id", F.col("other.id").alias("other_id")).distinct()
    return candidates.join(other_texts, "other_id").join(texts, "id")


def _verify_pairs(pairs: DataFrame, rules: LineMatchRules) -> DataFrame:
    allowed_edits = rules.edits(F.least("length", "other.length"))
    is_within_limit = within_edit_distance(
        F.col("line"), F.col("other.line"), rules.max_edits, allowed_edits
    )
    matches = pairs.filter(F.when(_is_candidate_pair(rules), is_within_limit))
    return matches.groupBy("id", "place").agg(F.min("other.place").alias("like"))
