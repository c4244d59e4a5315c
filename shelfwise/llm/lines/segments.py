"""Join keys for matching lines within a small edit distance (Li et al., PVLDB 2011).

A line is split into ``limit + 1`` segments, so at least one is unaffected by the edits. More
precisely, some segment ``i`` is unchanged, with at most ``i`` edits before it and ``limit - i``
after it. Each segment's offset is therefore measured from the nearer end of the line, and probes
only need to shift by that many positions. Keys include the segment width, so lines of very
different lengths never match. Short lines allow fewer edits, which keeps their segments wide and
selective.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths are rounded down to a step (one per range of 16) so that long lines probe few widths.
_WIDTH_STEPS = [1, 4, 8]


def segment_widths(length: Column, limit: int) -> Column:
    """Return the segment widths for lengths within ``limit`` of ``length``, its own width first."""
    widths = (_width(length + delta, limit) for delta in (0, -limit, limit))
    return F.array_distinct(F.array(*widths))


def segment_layouts(
    length: Column, limit: int, full_length: int
) -> tuple[Column, Column]:
    """Return the segment widths and edit limits to probe for ``length``, its own layout first.

    A pair may differ by ``limit`` edits, scaled down if its shorter line is under ``full_length``.
    The edit limits are null if the line is too long to match any line under ``full_length``.
    """

    def get_allowed_edits(line_length: int) -> int:
        return min(line_length, full_length) * limit // full_length

    def get_layout(line_length: int) -> tuple[int, int]:
        base_width = line_length // (get_allowed_edits(line_length) + 1)
        return base_width - base_width % _WIDTH_STEPS[
            min(base_width // 16, len(_WIDTH_STEPS) - 1)
        ], get_allowed_edits(line_length)

    def get_probe_layouts(line_length: int) -> list[tuple[int, ...]]:
        deltas = sorted(range(-limit, limit + 1), key=abs)
        probe_lengths = (
            line_length + delta
            for delta in deltas
            if get_allowed_edits(line_length + min(delta, 0)) >= max(abs(delta), 1)
        )
        return list(zip(*dict.fromkeys(map(get_layout, probe_lengths)))) or [(), ()]

    # A lookup table keeps the generated code small enough for the JVM to compile.
    lookup_json = json.dumps(
        [get_probe_layouts(line_length) for line_length in range(full_length + limit)]
    )
    short_layouts = F.get(
        F.from_json(F.lit(lookup_json), "array<array<array<int>>>"), length
    )
    return F.coalesce(F.get(short_layouts, 0), segment_widths(length, limit)), F.get(
        short_layouts, 1
    )


def segment_keys(
    line: Column,
    length: Column,
    width: Column,
    limit: int,
    allowed_edits: Column | None = None,
) -> Column:
    """Return probe keys for ``line``. At its own width, the first ``limit + 1`` also index it.

    ``allowed_edits`` optionally sets a tighter limit per row. Keys it makes unnecessary are null.
    """
    allowed_edits = F.lit(limit) if allowed_edits is None else allowed_edits

    def build_key(segment: int, shift: int) -> Column:
        min_edits = segment + abs(shift)
        start = segment * width
        start_from_end = length - (allowed_edits + (1 - segment)) * width
        if 2 * segment > limit:
            start = start_from_end
        elif 2 * segment > min_edits:
            start = F.when(allowed_edits >= 2 * segment, start).otherwise(
                start_from_end
            )
        segment_bytes = _utf8_substring(line, length, start + (shift + 1), width)
        return F.when(
            allowed_edits >= min_edits,
            F.xxhash64(F.lit(segment), allowed_edits, segment_bytes),
        )

    return F.array(
        *(
            build_key(segment, shift)
            for shift in sorted(range(-limit, limit + 1), key=abs)
            for segment in range(limit + 1)
            if abs(shift) <= min(segment, limit - segment)
        )
    )


def _utf8_substring(
    line: Column, length: Column, start: Column, width: Column
) -> Column:
    """Return a substring as UTF-8 bytes. ASCII lines are sliced by byte offset to avoid a scan."""
    is_ascii = F.octet_length(line) == length
    char_slice = line.substr(start, width).cast("binary")
    return F.when(is_ascii, line.cast("binary").substr(start, width)).otherwise(
        char_slice
    )


def _width(length: Column, limit: int) -> Column:
    """Return the segment width, rounded more coarsely for long lines to reduce probes."""
    base_width = (length / (limit + 1)).cast("int")
    step = F.coalesce(
        F.get(F.lit(_WIDTH_STEPS), F.shiftright(base_width, 4)), F.lit(_WIDTH_STEPS[-1])
    )
    return base_width - base_width % step
