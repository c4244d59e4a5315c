"""The index of a grid cell along a Hilbert curve (Skilling, AIP Conf. Proc. 707, 2004).

Both forms work on one 64-bit word that holds the interleaved bits of all coordinates. From the
coarsest level down, each bit either mirrors the finer bits of the first axis or swaps them with
those of its own axis. What remains is the index in Gray code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The index for one column per axis, each holding whole numbers below ``2 ** bits``."""
    axes = len(cells)
    interleaved = reduce(
        Column.bitwiseOR,
        (
            F.shiftleft(
                F.getbit(cell, F.lit(level)).cast("long"),
                _bit_position(axes, axis, level),
            )
            for axis, cell in enumerate(cells)
            for level in range(bits)
        ),
    )

    def turned(word: Column, turn: Column) -> Column:
        place = turn[0].cast("int")
        axis = turn[1].cast("int")
        finer = turn[2]
        unequal = word.bitwiseXOR(F.call_function("shiftleft", word, axis)).bitwiseAND(
            finer
        )
        swap = unequal.bitwiseOR(F.call_function("shiftright", unequal, axis))
        return word.bitwiseXOR(
            F.when(F.getbit(word, place) == 1, finer).otherwise(swap)
        )

    turns = F.from_json(
        F.lit(str(_build_rotation_steps(axes, bits))), "array<array<long>>"
    )
    return F.aggregate(
        F.lit(list(_GRAY_SHIFTS)),
        F.aggregate(turns, interleaved, turned),
        lambda word, shift: word.bitwiseXOR(F.call_function("shiftright", word, shift)),
    )


def hilbert_indexes(cells: np.ndarray, bits: int) -> np.ndarray:
    """The indexes for an array whose last dimension holds the coordinates."""
    axes = cells.shape[-1]
    word = np.zeros(cells.shape[:-1], np.int64)
    for axis in range(axes):
        cell = cells[..., axis].astype(np.int64)
        for level in range(bits):
            word |= (cell >> level & 1) << _bit_position(axes, axis, level)
    for place, axis, finer in _build_rotation_steps(axes, bits):
        unequal = (word ^ word << axis) & finer
        word ^= np.where(word >> place & 1, finer, unequal | unequal >> axis)
    for shift in _GRAY_SHIFTS:
        word ^= word >> shift
    return word


def _bit_position(axes: int, axis: int, level: int) -> int:
    return level * axes + axes - 1 - axis


def _build_rotation_steps(axes: int, bits: int) -> list[list[int]]:
    """For each step: the place of the deciding bit, its axis, and the first axis's finer bits."""
    if not 0 < axes * bits < 64:
        raise ValueError(f"{axes} axes of {bits} bits do not fit a 63-bit index")
    return [
        [
            _bit_position(axes, axis, level),
            axis,
            sum(1 << _bit_position(axes, 0, low) for low in range(level)),
        ]
        for level in range(bits - 1, 0, -1)
        for axis in range(axes)
    ]
