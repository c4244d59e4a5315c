"""Blocked alternating least squares over weighted pairs, training several models at once.

Each user-product pair belongs to one user block and one product block. A half-step solves one
side's factors block by block, and sends each new factor once to every block of the other side that
needs it. A hot id's pairs are split across blocks, whose partial sums are merged before solving.
The partitioning therefore affects only where the work runs, never the resulting model.

Each block's pairs are sorted and indexed once. Factors are serialized in batches, so a half-step
takes one shuffle, and Spark does not process a row per pair or per copy of a factor.

Writing a copy per block would make shuffle writes grow faster than the number of pairs, since the
block count grows too. Instead, a factor is written once per group of blocks, with bounded group
size. Each block streams its group's messages and keeps only the factors it needs.

Held-out views are also stored in the blocks, and are scored in the block that solves their user.
"""

from __future__ import annotations

import io
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.functions.vectors import dot
from shelfwise.operators import least_squares
from shelfwise.operators.factors import (
    PAIR_KEYS,
    AlsSettings,
    root_mean_square,
    join_factors,
)
from shelfwise.operators.retrieval import as_matrix, as_vectors, find_indices
from shelfwise.operators.skew import skewed_join
from shelfwise.shipping import ship_package
from shelfwise.sources.scratch import materialize

PAIRS_PER_BLOCK = 4_000_000

_MIN_PAIRS_PER_BLOCK = 4_000
_PAIRS_PER_PART = 100_000
_WEIGHTS_PER_BLOCK = 120_000_000
_IDS_PER_MESSAGE = 10_000
_BYTES_PER_CHUNK = 1 << 18
_SCORING_BATCH_SIZE = 2_000
# Each block in a group uses one bit of a 32-bit mask.
_BLOCKS_PER_GROUP = 24

# A row holds either an id's `features`, concatenated across models, and their destination blocks,
# or its partial `sums`, followed by the other side's Gram sums if the models need them. Unsplit
# users also have a count of `scored` held-out views and per-model squared error sums (`squares`).
_SOLVED_SCHEMA = pa.schema(
    {
        "id": pa.int32(),
        "features": pa.list_(pa.float32()),
        "routes": pa.list_(pa.int32()),
        "sums": pa.list_(pa.float64()),
        "scored": pa.int64(),
        "squares": pa.list_(pa.float64()),
    }
)
# A message to a `target` group holds either `size` serialized factors in `parcel`, or a split id's
# partial `sums`. Sums with a null id are partial Gram sums, which add up over the side's factors.
_MESSAGE_SCHEMA = pa.schema(
    {
        "target": pa.int32(),
        "size": pa.int32(),
        "parcel": pa.binary(),
        "id": pa.int32(),
        "sums": pa.list_(pa.float64()),
    }
)
_BLOCK_INDEX_SCHEMA = pa.schema(
    {"block": pa.int32(), "chunk": pa.int32(), "content": pa.binary()}
)


@dataclass(frozen=True)
class Blocks:
    """Rows from ``count_views_per_pair``, with a block id and a split flag for each side."""

    pairs: DataFrame
    count: int
    split_sides: frozenset[str]

    @classmethod
    def of(
        cls, counts: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK, weights: int = 1
    ) -> Blocks:
        """Partition a materialized table into blocks sized for factors of length ``weights``.

        Each id is limited to a quarter of a block's pairs. A pair may have ``held_out`` views
        in addition to, or instead of, its training ``views``.
        """
        pairs_per_part = max(1, min(pairs_per_block // 4, _PAIRS_PER_PART))
        pairs_per_part = min(
            pairs_per_part, math.ceil(_WEIGHTS_PER_BLOCK / max(4 * weights, 1))
        )
        degrees = (
            counts.unpivot([], list(PAIR_KEYS), "side", "id")
            .groupBy("side", "id")
            .count()
        )
        degree_histogram = degrees.groupBy("side", F.ceil(F.log2("count"))).agg(
            F.count("*").alias("ids"),
            F.sum("count").alias("pairs"),
            F.max("count").alias("most"),
        )
        buckets = degree_histogram.collect()
        num_pairs = sum(bucket.pairs for bucket in buckets) // len(PAIR_KEYS)
        cores = counts.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(
                num_pairs / pairs_per_block,
                min(cores, num_pairs / _MIN_PAIRS_PER_BLOCK),
            )
        )
        while (
            num_blocks
            and weights * _estimate_factors_per_block(buckets, num_blocks)
            > _WEIGHTS_PER_BLOCK
        ):
            num_blocks += 1
        if num_blocks > cores:
            num_blocks += -num_blocks % cores
        split_sides = frozenset(
            bucket.side for bucket in buckets if bucket.most > pairs_per_part
        )

        pairs = (
            counts
            if "held_out" in counts.columns
            else counts.withColumn("held_out", F.lit(0))
        )
        for side, other in (PAIR_KEYS, PAIR_KEYS[::-1]):
            num_parts = F.lit(1)
            if side in split_sides:
                hot_keys = (
                    counts.groupBy(side).count().where(F.col("count") > pairs_per_part)
                )
                pairs = skewed_join(pairs, materialize(hot_keys), side, "left")
                num_parts = F.coalesce(
                    F.ceil(F.col("count") / pairs_per_part), num_parts
                )
            block = F.pmod(
                F.hash(side) + F.pmod(F.xxhash64(other), num_parts), max(num_blocks, 1)
            )
            block_columns = {
                f"{side}_block": block.cast("int"),
                f"{side}_split": num_parts > 1,
            }
            pairs = pairs.withColumns(block_columns).drop("count")
        return cls(pairs, num_blocks, split_sides)

    def sweeps(
        self,
        models: Sequence[AlsSettings],
        checkpoints: Sequence[int],
        seed: int,
        users_only: Sequence[int] = (),
        ends_with_scores: bool = False,
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Run ALS, yielding materialized user and product factors at the ascending ``checkpoints``.

        At iterations listed in ``users_only``, product factors are not materialized or returned.
        If ``ends_with_scores`` is set, the final user table contains only held-out scores.
        """
        ship_package(self.pairs.sparkSession)
        blocks_per_group = _choose_blocks_per_group(
            self.count, sum(model.rank for model in models)
        )
        solver = _Solver(tuple(models), self.count, blocks_per_group)
        indexed = {
            side: self._indexed(side, other)
            for side, other in (PAIR_KEYS[::-1], PAIR_KEYS)
        }
        messages = self._random_users(models, seed).mapInArrow(
            solver.send, from_arrow_schema(_MESSAGE_SCHEMA)
        )
        for iteration in range(1, checkpoints[-1] + 1):
            materialized = {}
            for side, blocks in indexed.items():
                if ends_with_scores and (iteration, side) == (
                    checkpoints[-1],
                    "user_id",
                ):
                    solved = _half_step(solver, blocks, messages, relay=False)
                    materialized[side] = materialize(solved.select("scored", "squares"))
                elif iteration in checkpoints and (
                    side == "user_id" or iteration not in users_only
                ):
                    solved = materialize(
                        _half_step(solver, blocks, messages, relay=False)
                    )
                    materialized[side] = self._finished(solver, side, solved)
                    messages = solved.mapInArrow(
                        solver.send, from_arrow_schema(_MESSAGE_SCHEMA)
                    )
                else:
                    messages = _half_step(solver, blocks, messages, relay=True)
            if materialized:
                yield materialized["user_id"], materialized.get("product_id")

    def held_out_errors(
        self,
        models: Sequence[AlsSettings],
        users: DataFrame,
        products: DataFrame | None,
    ) -> tuple[int, dict[AlsSettings, float | None]]:
        """Return the number of scored views and each model's RMSE for a result of ``sweeps``.

        ``products`` is required only if a user is split across blocks.
        """
        error_terms = users.select("scored", "squares")
        if "user_id" in self.split_sides:
            # Score split users with a join, since no user block has their final factors.
            factor_dfs = (df.select("id", "features") for df in (users, products))
            joined = join_factors(
                self.pairs.where("user_id_split and held_out > 0"), *factor_dfs
            )
            residuals = (
                1 - dot("user_factor", "product_factor", model.rank, offset)
                for model, offset in zip(models, _get_model_offsets(models))
            )
            squared_errors = F.array(
                *(F.col("held_out") * F.pow(residual, 2) for residual in residuals)
            )
            error_terms = error_terms.union(joined.select("held_out", squared_errors))
        rmse_columns = (
            root_mean_square(F.col("squares")[i], F.col("scored"))
            for i in range(len(models))
        )
        scored_views, *errors = error_terms.agg(
            F.zeroifnull(F.sum("scored")), *rmse_columns
        ).first()
        return scored_views, dict(zip(models, errors))

    def _random_users(self, models: Sequence[AlsSettings], seed: int) -> DataFrame:
        """Initialize user factors of roughly unit norm, determined only by the seed and id."""
        weights = (
            F.expr(
                f"transform(sequence(1, {model.rank}), place -> float("
                f"pow(hash({seed}L, id, place) / 2147483648D, 2) * sqrt(5 / {model.rank})))"
            )
            for model in models
        )
        routes = F.collect_set("product_id_block").alias("routes")
        users = (
            self.pairs.where("views > 0")
            .groupBy(F.col("user_id").alias("id"))
            .agg(routes)
        )
        null_sums = F.lit(None).cast("array<double>")
        return users.withColumns({"features": F.concat(*weights), "sums": null_sums})

    def _indexed(self, side: str, other: str) -> DataFrame:
        held_out = F.col("held_out") if side == "user_id" else F.lit(0)
        pairs = self.pairs.select(
            f"{side}_block",
            side,
            other,
            "views",
            held_out,
            f"{side}_split",
            f"{other}_block",
        ).toDF("block", "owner", "partner", "views", "held_out", "split", "route")
        blocks = pairs.repartitionById(self.count, "block").groupBy("block")
        return materialize(
            blocks.applyInArrow(_index_block, from_arrow_schema(_BLOCK_INDEX_SCHEMA))
        )

    def _finished(self, solver: _Solver, side: str, solved: DataFrame) -> DataFrame:
        if side not in self.split_sides:
            return solved
        is_partial = F.col("features").isNull()
        partials = solved.where(is_partial).groupBy("id")
        merged = partials.applyInArrow(
            lambda rows: solver.finish(rows), from_arrow_schema(_SOLVED_SCHEMA)
        )
        return solved.where(~is_partial).union(materialize(merged))


@dataclass(frozen=True)
class _Solver:
    """Executor-side ALS solver. Each group consists of ``readers`` consecutive blocks."""

    models: tuple[AlsSettings, ...]
    blocks: int
    readers: int = 1
    scoring: bool = False

    @property
    def groups(self) -> int:
        return math.ceil(self.blocks / self.readers)

    @property
    def needs_gram(self) -> bool:
        return any(model.implicit for model in self.models)

    @property
    def width(self) -> int:
        return sum(model.rank for model in self.models)

    def block(self, indexed: pa.Table, messages: pa.Table) -> pa.Table:
        """Compute factors for a block's unsplit ids and partial sums for its split ids."""
        return self._solve_block(indexed, *self._received(messages))

    def block_of_group(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        """Like ``block``, but read the index chunks and the group's messages in any order."""
        chunks = []
        received = _ReceivedFactors(self.width)
        for batch in batches:
            chunks.append(
                batch.select(_BLOCK_INDEX_SCHEMA.names)
                .drop_null()
                .cast(_BLOCK_INDEX_SCHEMA)
            )
            received.add(batch, batch["block"][0].as_py() % self.readers)
        return self._solve_block(
            pa.Table.from_batches(chunks, _BLOCK_INDEX_SCHEMA), *self._opened(received)
        )

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield factor messages for their destination groups. Sums are replicated to every group."""
        grams = []
        for batch in batches:
            partials = batch.filter(batch["features"].is_null())
            if len(partials):
                yield self._to_every_group(partials["id"], partials["sums"])
            solved = batch.filter(batch["features"].is_valid())
            if len(solved):
                factors = as_matrix(solved["features"], np.float32)
                grams.append(self._gram(factors))
                yield _build_factor_messages(
                    solved["id"].to_numpy(), factors, solved["routes"], self.readers
                )
        if grams and self.needs_gram:
            yield self._to_every_group(
                pa.nulls(1, pa.int32()), as_vectors(_total(grams)[None])
            )

    def finish(self, partials: pa.Table) -> pa.Table:
        """Merge all partial sums of each split id and solve for its factors."""
        length = sum(least_squares.sums_length(model.rank) for model in self.models)
        sums, grams = np.hsplit(as_matrix(partials["sums"]), [length])
        sums_by_id = defaultdict(list)
        for split_id, partial_sum in zip(partials["id"].to_pylist(), sums):
            sums_by_id[split_id].append(partial_sum)
        solved = self._solve(
            np.array([_total(id_sums) for id_sums in sums_by_id.values()]), grams[0]
        )
        return pa.Table.from_batches(
            [_rows(_SOLVED_SCHEMA, id=list(sums_by_id), features=as_vectors(solved))]
        )

    def _solve_block(
        self,
        indexed: pa.Table,
        partners: np.ndarray,
        factors: np.ndarray,
        gram: np.ndarray,
    ) -> pa.Table:
        if not len(indexed):
            return _SOLVED_SCHEMA.empty_table()
        chunks = indexed.drop_null().sort_by("chunk")["content"]
        index = np.load(io.BytesIO(b"".join(chunks.to_pylist())))
        ids = index["ids"]
        is_complete = index["is_whole"]
        views = np.append(index["views"], 0)
        partner_indices = find_indices(partners, index["partners"])
        factor_indices = partner_indices[index["places"]]
        if (factor_indices < 0).any():
            raise LookupError("a block did not receive the factors of all its partners")

        solved = np.zeros((len(ids), self.width), np.float32)
        partials = []
        max_rank = max(model.rank for model in self.models)
        for batch, rows in least_squares.batch_runs_by_size(index["sizes"], max_rank):
            complete = is_complete[batch]
            if len(local_rows := rows[complete]):
                solved[batch[complete]] = self._best(
                    factors.take(factor_indices[local_rows], 0), views[local_rows], gram
                )
            if len(split_rows := rows[~complete]):
                sums = self._sums(
                    factors.take(factor_indices[split_rows], 0), views[split_rows]
                )
                partial = np.hstack([sums, np.tile(gram, (len(sums), 1))])
                partials.append(
                    _rows(
                        _SOLVED_SCHEMA,
                        id=ids[batch[~complete]],
                        sums=as_vectors(partial),
                    )
                )

        routes = pa.ListArray.from_arrays(
            index["offsets"], index["routes"].astype(np.int32)
        )
        scores = self._scores(index, solved, partner_indices, factors)
        solved_rows = _rows(
            _SOLVED_SCHEMA, id=ids, features=as_vectors(solved), routes=routes, **scores
        )
        return pa.Table.from_batches([solved_rows.filter(is_complete), *partials])

    def _scores(
        self,
        index: Mapping,
        solved: np.ndarray,
        partner_indices: np.ndarray,
        factors: np.ndarray,
    ) -> dict[str, Sequence]:
        """Count held-out views and sum squared errors per id, skipping partners without factors."""
        if not self.scoring or not len(views := index["held_views"]):
            return {}
        owners = index["held_owners"]
        factor_indices = partner_indices[index["held_places"]]
        scored = np.zeros(len(solved), np.int64)
        squared_errors = np.zeros((len(solved), len(self.models)))
        scorable = np.flatnonzero(factor_indices >= 0)
        for start in range(0, len(scorable), _SCORING_BATCH_SIZE):
            batch = scorable[start : start + _SCORING_BATCH_SIZE]
            terms = (
                solved[owners[batch]].astype(np.float64)
                * factors[factor_indices[batch]]
            )
            residuals = 1 - np.add.reduceat(
                terms, _get_model_offsets(self.models), axis=1
            )
            np.add.at(squared_errors, owners[batch], views[batch, None] * residuals**2)
            np.add.at(scored, owners[batch], views[batch].astype(np.int64))
        return {"scored": scored, "squares": as_vectors(squared_errors)}

    def _received(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        received = _ReceivedFactors(self.width)
        for batch in rows.to_batches():
            received.add(batch, 0)
        return self._opened(received)

    def _opened(
        self, received: _ReceivedFactors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids and factors a block received, and the Gram sums of their entire side."""
        grams = []
        if received.sums:
            sums = pa.Table.from_batches(received.sums)
            grams += list(sums["sums"].filter(sums["id"].is_null()).to_numpy())
            if len(partials := sums.drop_null()):
                merged = self.finish(partials)
                factors = as_matrix(merged["features"], np.float32)
                received.keep(merged["id"].to_numpy(), factors)
                grams.append(self._gram(factors))
        return *received.kept(), (
            _total(grams) if grams and self.needs_gram else np.empty(0)
        )

    def _gram(self, factors: np.ndarray) -> np.ndarray:
        if not self.needs_gram:
            return np.empty(0)
        return self._sums(factors[None], np.ones((1, len(factors))), False)[0]

    def _sums(
        self, factors: np.ndarray, views: np.ndarray, weighted: bool = True
    ) -> np.ndarray:
        factors_per_model = np.split(
            factors, _get_model_offsets(self.models)[1:], axis=2
        )
        return np.hstack(
            [
                least_squares.sums(
                    model_factors, views, model if weighted else AlsSettings(model.rank)
                )
                for model_factors, model in zip(factors_per_model, self.models)
            ]
        )

    def _best(
        self, factors: np.ndarray, views: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        factors_per_model = np.split(
            factors, _get_model_offsets(self.models)[1:], axis=2
        )
        return np.hstack(
            [
                least_squares.solve_from_factors(
                    model_factors, views, model_gram, model
                )
                for model_factors, model_gram, model in zip(
                    factors_per_model, self._per_model(gram), self.models
                )
            ]
        )

    def _solve(self, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        problems = zip(self._per_model(sums), self._per_model(gram), self.models)
        return np.hstack([least_squares.solve(*problem) for problem in problems])

    def _per_model(self, sums: np.ndarray) -> list[np.ndarray]:
        lengths = [least_squares.sums_length(model.rank) for model in self.models]
        return np.split(sums, list(itertools.accumulate(lengths[:-1])), axis=-1)

    def _to_every_group(self, ids: pa.Array, sums: pa.Array) -> pa.RecordBatch:
        rows, targets = np.divmod(
            np.arange(len(ids) * self.groups, dtype=np.int32), self.groups
        )
        return _rows(
            _MESSAGE_SCHEMA, target=targets, id=ids.take(rows), sums=sums.take(rows)
        )


class _ReceivedFactors:
    """Buffer for the factors and sums that one block needs from its group's messages."""

    def __init__(self, width: int):
        self.sums: list[pa.RecordBatch] = []
        self._width = width
        self._ids = bytearray()
        self._factors = bytearray()

    def add(self, rows: pa.RecordBatch, reader_index: int) -> None:
        if len(sums := rows.select(["id", "sums"]).filter(rows["sums"].is_valid())):
            self.sums.append(sums)
        for size, payload in zip(rows["size"].to_pylist(), rows["parcel"]):
            if size:
                self.keep(
                    *_deserialize_factors(
                        payload.as_buffer(), size, self._width, reader_index
                    )
                )

    def keep(self, ids: np.ndarray, factors: np.ndarray) -> None:
        self._ids += np.ascontiguousarray(ids).tobytes()
        self._factors += np.ascontiguousarray(factors).tobytes()

    def kept(self) -> tuple[np.ndarray, np.ndarray]:
        factors = np.frombuffer(self._factors, np.float32).reshape(-1, self._width)
        return np.frombuffer(self._ids, np.int32), factors


def _estimate_factors_per_block(buckets: Sequence[Row], blocks: int) -> float:
    """Estimate how many factors a block receives, given buckets of ids with similar pair counts."""
    expected = dict.fromkeys(PAIR_KEYS, 0.0)
    for bucket in buckets:
        expected[bucket.side] += bucket.ids * (
            1 - (1 - 1 / blocks) ** (bucket.pairs / bucket.ids)
        )
    return max(expected.values())


def _choose_blocks_per_group(blocks: int, weights: int) -> int:
    """Choose a group size. Many groups mean few readers per copy, so only wide factors benefit."""
    num_groups = max(2, math.ceil(blocks / _BLOCKS_PER_GROUP))
    if num_groups > min(weights, _BLOCKS_PER_GROUP):
        return 1
    return math.ceil(blocks / num_groups)


def _half_step(
    solver: _Solver, indexed: DataFrame, messages: DataFrame, relay: bool
) -> DataFrame:
    """Solve each block in its own task. With ``relay``, emit its factors directly as messages."""
    solver, schema = replace(solver, scoring=not relay), (
        _MESSAGE_SCHEMA if relay else _SOLVED_SCHEMA
    )

    def emit_batches(solved: pa.Table) -> Iterator[pa.RecordBatch]:
        batches = solved.to_batches(_IDS_PER_MESSAGE)
        return solver.send(batches) if relay else iter(batches)

    if solver.readers == 1:
        index_chunks, received = (
            df.toDF(*df.columns).repartitionById(solver.blocks, key).groupBy(key)
            for df, key in ((indexed, "block"), (messages, "target"))
        )
        return index_chunks.cogroup(received).applyInArrow(
            lambda left, right: pa.Table.from_batches(
                emit_batches(solver.block(left, right)), schema
            ),
            from_arrow_schema(schema),
        )

    # This join runs one task per (group, position in group), i.e. per block. A block's null chunk
    # matches all of its group's messages, and a group's placeholder row matches all other chunks.
    placeholders = messages.sparkSession.range(
        solver.groups, numPartitions=1
    ).selectExpr("int(id) as target")
    group_messages = messages.unionByName(placeholders, allowMissingColumns=True)
    received, index_chunks = (
        df.repartitionById(num_partitions, key).hint("shuffle_replicate_nl")
        for df, num_partitions, key in (
            (group_messages, solver.groups, F.col("target")),
            (indexed, solver.readers, F.col("block") % solver.readers),
        )
    )
    in_group = (F.col("block") - F.col("target") * solver.readers).between(
        0, solver.readers - 1
    )
    is_message = F.isnotnull("size") | F.isnotnull("sums")
    return received.join(
        index_chunks, in_group & (is_message == F.isnull("content"))
    ).mapInArrow(
        lambda batches: emit_batches(solver.block_of_group(batches)),
        from_arrow_schema(schema),
    )


def _index_block(pairs: pa.Table) -> pa.Table:
    """Build a block's index for all iterations: a null chunk, then chunks of serialized arrays."""
    owners, partners, *other_columns = (
        column.to_numpy() for column in pairs.columns[1:]
    )
    order = (
        (owners.astype(np.int64) << 32) + (partners.astype(np.int64) + 2**31)
    ).argsort()
    views, held_out, is_split, routes = (column[order] for column in other_columns)
    ids, sizes = np.unique(owners, return_counts=True)
    partners, partner_indices = np.unique(partners[order], return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), sizes)
    is_training = views > 0
    is_held_out = held_out > 0
    training_sizes = np.bincount(owners[is_training], minlength=len(ids))
    num_blocks = int(routes.max()) + 1
    links = np.sort(owners * num_blocks + routes)
    links = links[np.diff(links, prepend=-1) > 0]
    buffer = io.BytesIO()
    np.savez(
        buffer,
        ids=ids,
        sizes=training_sizes,
        is_whole=~is_split[np.cumsum(sizes) - 1] & (training_sizes > 0),
        partners=partners,
        places=_downcast_counts(partner_indices[is_training]),
        views=_downcast_counts(views[is_training]),
        offsets=links.searchsorted(np.arange(len(ids) + 1) * num_blocks).astype(
            np.int32
        ),
        routes=_downcast_counts(links % num_blocks),
        held_owners=_downcast_counts(owners[is_held_out]),
        held_places=_downcast_counts(partner_indices[is_held_out]),
        held_views=_downcast_counts(held_out[is_held_out]),
    )
    buffer.seek(0)
    chunks = [None, *iter(lambda: buffer.read(_BYTES_PER_CHUNK), b"")]
    block = pa.repeat(pairs["block"][0], len(chunks))
    return pa.table(
        [block, np.arange(len(chunks), dtype=np.int32), chunks],
        schema=_BLOCK_INDEX_SCHEMA,
    )


def _build_factor_messages(
    ids: np.ndarray, factors: np.ndarray, routes: pa.Array, blocks_per_group: int
) -> pa.RecordBatch:
    """Build one message per group in ``routes``, with its factors and a reader bitmask for each."""
    groups, bits = np.divmod(routes.flatten().to_numpy(), blocks_per_group)
    order = _downcast_counts(groups).argsort(kind="stable")
    owners = routes.value_parent_indices().to_numpy()[order]
    groups = groups[order]
    run_starts = np.flatnonzero(
        np.diff(owners, prepend=-1) | np.diff(groups, prepend=-1)
    )
    reader_masks = np.bitwise_or.reduceat(1 << bits[order], run_starts)
    targets, sizes = np.unique(groups[run_starts], return_counts=True)
    per_group = zip(
        *(
            np.split(column, np.cumsum(sizes)[:-1])
            for column in (owners[run_starts], reader_masks)
        )
    )
    payloads = [
        _serialize_factors(ids[rows], masks, factors.take(rows, 0))
        for rows, masks in per_group
    ]
    return _rows(
        _MESSAGE_SCHEMA, target=targets, size=sizes.astype(np.int32), parcel=payloads
    )


def _serialize_factors(
    ids: np.ndarray, reader_masks: np.ndarray, factors: np.ndarray
) -> bytes:
    """Serialize reader masks, ids and factors losslessly, byte-shuffled for better compression."""
    words = np.column_stack([reader_masks, ids, factors.view(np.int32)])
    return pa.compress(words.view(np.uint8).T.copy().ravel(), "zstd", asbytes=True)


def _deserialize_factors(
    parcel: pa.Buffer, size: int, width: int, reader_index: int
) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(parcel, 4 * size * (width + 2), "zstd"), np.uint8
    )
    rows = byte_planes.reshape(-1, size).T
    reader_masks = rows[:, :4].copy().view(np.int32)
    words = np.ascontiguousarray(
        rows[np.flatnonzero(reader_masks & (1 << reader_index))]
    ).view(np.int32)
    return words[:, 1], words[:, 2:].view(np.float32)


def _get_model_offsets(models: Sequence[AlsSettings]) -> list[int]:
    """Return each model's start offset in the concatenated ``features`` vector."""
    return list(itertools.accumulate((model.rank for model in models[:-1]), initial=0))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _total(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the arrays element-wise, sorting first so the result is independent of arrival order."""
    return np.sort(partials, axis=0).sum(axis=0)


def _rows(schema: pa.Schema, **columns: Sequence) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [columns.get(name, null_column) for name in schema.names], schema=schema
    )
