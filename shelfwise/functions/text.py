"""Text tokenization and string formatting for collections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import let

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def lowercase(text: Column | str) -> Column:
    """Lowercase ``text`` using Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens in order: runs of letters, marks, numbers and underscores."""
    return F.regexp_extract_all(lowercase(text), F.lit(_WORD_PATTERN), 0)


def word_counts(sorted_words: Column) -> Column:
    """Count the occurrences of each distinct word in a sorted array in a single pass."""

    def is_boundary(index: Column) -> Column:
        return ~F.get(sorted_words, index).eqNullSafe(F.get(sorted_words, index - 1))

    def compute_run_lengths(boundaries: Column) -> Column:
        run_ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            run_ends,
            lambda end, i: F.struct(
                F.get(sorted_words, end - 1).alias("word"),
                (end - boundaries[i]).alias("count"),
            ),
        )

    return let(
        F.filter(F.sequence(F.lit(0), F.size(sorted_words)), is_boundary),
        compute_run_lengths,
    )


def phrase(text: Column | str) -> Column:
    """Normalize a search query to space-separated lowercase tokens; empty if it has no tokens."""
    return F.concat_ws(" ", tokens(text))


def sorted_map_entries(map_col: Column | str) -> Column:
    """Return entries with non-null values, sorted by key. Unlike a map, this is a valid group key."""
    return F.sort_array(
        F.filter(F.map_entries(map_col), lambda entry: entry["value"].isNotNull())
    )


def format_map_entries(entries: Column | str, separator: str) -> Column:
    """Format map entries as ``key=value`` strings joined by ``separator``."""
    formatted = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    return F.array_join(formatted, separator)
