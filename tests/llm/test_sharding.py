from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.sharding import assign_shards, write_shards
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import with_conflicting_columns


@pytest.mark.parametrize("size", [None, "bytes"])
def test_shards_are_balanced_and_contiguous_with_duplicates_and_nulls(spark, size):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "é", "", None]), rng.randint(1, 99), None) for _ in range(401)
    ]
    rows += [("hot", 5, None)] * 200 + [(None, None, None)]
    input_df = with_conflicting_columns(
        table(spark, "source string, bytes long, unknown int", rows)
    )
    sharded_df = assign_shards(input_df, ["source", "bytes", "unknown"], 7, size=size)
    assert_same_rows(sharded_df.select(*input_df.columns), input_df)

    slots, loads = defaultdict(list), defaultdict(int)
    for shard, slot, num_bytes in to_tuples(
        sharded_df.select("shard", "slot", "bytes")
    ):
        slots[shard].append(slot)
        loads[shard] += (num_bytes or 1) if size else 1
    assert all(
        sorted(slots[shard]) == list(range(len(slots[shard]))) for shard in range(7)
    )
    assert all(
        abs(loads[n] - sum(loads.values()) / 7) < (99 if size else 1) for n in range(7)
    )


def test_written_files_are_clustered_on_every_column(spark, tmp_path):
    grid = [(f"s{x:02}", 3.0**y) for x in range(16) for y in range(16)]
    input_df = table(spark, "name string, amount double", grid)
    sharded_df = assign_shards(input_df, ["name", "amount"], 4)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=16)
    by_file = spark.read.parquet(str(tmp_path / "shards")).groupBy(
        "_metadata.file_path"
    )
    counts_df = by_file.agg(F.count_distinct("name"), F.count_distinct("amount")).drop(
        "file_path"
    )
    assert to_tuples(counts_df) == [(4, 4)] * 16
