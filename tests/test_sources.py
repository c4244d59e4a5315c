from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.catalog import get_latest_entries
from shelfwise.operators.changes import net
from shelfwise.sources.catalog_files import read_catalog_files
from shelfwise.sources.parquet import ParquetAppendLog
from shelfwise.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from shelfwise.sources.snapshots import (
    ConcurrentWriteError,
    MergeOnReadTable,
    SnapshotStore,
)
from shelfwise.sources.topics import ParquetTopic, KafkaTopic, open_topic
from tests.builders import at, ids, messages, product, table
from tests.comparison import assert_same_rows, to_tuples, values


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_failing_df(spark):
    error_col = F.raise_error("made-up failure").cast("string")
    return spark.range(4).select(error_col.alias("product_id"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = get_input_files(materialize(outer_df))
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in inner_files
        )
    assert inner_files and not any(file.exists() for file in inner_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_log_append_is_atomic_and_idempotent(spark, tmp_path):
    append_log = ParquetAppendLog(spark, str(tmp_path / "journal"), schemas.DENYLIST)
    assert append_log.read().isEmpty()
    append_log.append(ids(spark, "1"), "first")
    assert values(append_log.append(ids(spark, "other"), "first"), "product_id") == [
        "1"
    ]
    with pytest.raises(PySparkException, match="made-up failure"):
        append_log.append(make_failing_df(spark), "second")
    append_log.append(ids(spark, "2"), "second")
    assert values(append_log.read(), "product_id") == ["1", "2"]


def test_publish_assigns_unique_message_ids_and_preserves_order(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "news"))
    for payload in ("early", "late"):
        topic.publish(messages(spark, [(0, payload)] * 20).select("msg_key", "payload"))
    published_df = topic.read().orderBy(*schemas.MESSAGE_ORDER)
    assert published_df.select(*schemas.MESSAGE_ID).distinct().count() == 40
    assert to_tuples(published_df.select("topic", "payload"))[19:21] == [
        ("news", b"early"),
        ("news", b"late"),
    ]


def test_parquet_topic_forward_is_idempotent(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path / "news"))
    batch_df = messages(spark, [(7, "text")])
    topic.forward(batch_df, "delivery")
    topic.forward(batch_df, "delivery")
    assert to_tuples(topic.read().select("payload", "msg_time")) == [(b"text", at(7))]


@pytest.mark.parametrize(
    ("opening", "source"), [("stream", "readStream"), ("read", "read")]
)
def test_kafka_topic_passes_options_to_connector(spark, opening, source):
    # The address is a placeholder and the connector is mocked, so no broker is contacted.
    options = {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SSL",
    }
    sent_df = messages(spark, [(1, "text")])
    mock_session = MagicMock()
    reader = getattr(mock_session, source).format.return_value
    kafka_df = sent_df.toDF("key", "value", "topic", "partition", "offset", "timestamp")
    reader.options.return_value.load.return_value = kafka_df.withColumn(
        "timestampType", F.lit(0)
    )

    topic = open_topic(mock_session, "products", options)
    received_df = getattr(topic, opening)()
    getattr(mock_session, source).format.assert_called_once_with("kafka")
    reader.options.assert_called_once_with(
        **options, subscribe="products", startingOffsets="earliest"
    )
    assert (received_df.columns, to_tuples(received_df)) == (
        sent_df.columns,
        to_tuples(sent_df),
    )

    mock_df = MagicMock()
    topic.publish(mock_df)
    writer = mock_df.select.return_value.write.format.return_value
    writer.options.assert_called_once_with(**options, topic="products")


def test_kafka_forward_repartitions_by_key_and_preserves_per_key_order(
    spark, monkeypatch
):
    session, published_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = KafkaTopic(session, "products", {})
    monkeypatch.setattr(topic, "publish", published_dfs.append)
    newest_first_df = messages(
        session, [(99 - second, str(second % 10)) for second in range(100)]
    )
    topic.forward(newest_first_df.withColumn("msg_key", F.col("payload")), "delivery")
    sent_rows = to_tuples(
        published_dfs[0].select("msg_key", F.spark_partition_id(), "msg_time")
    )
    assert (
        len({row[:2] for row in sent_rows}) == 10
        and len({row[1] for row in sent_rows}) > 3
    )
    assert sorted(sent_rows, key=lambda row: row[0]) == sorted(sent_rows)


def test_transactions_are_atomic_and_isolated_from_readers(spark, store, tmp_path):
    reader = SnapshotStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        reader.read("a")
    old_df = store.replace("a", ids(spark, "old"))
    with pytest.raises(
        PySparkException, match="made-up failure"
    ), store.change() as txn:
        txn.replace("a", ids(spark, "lost"))
        txn.replace("b", make_failing_df(spark))
    with store.change() as txn:
        txn.replace("a", ids(spark, "new"))
        assert values(reader.read("a"), "product_id") == ["old"]
    assert values(reader.read("a"), "product_id") == ["new"]
    assert values(old_df, "product_id") == ["old"]


def test_concurrent_write_fails_second_commit(spark, store, tmp_path):
    with pytest.raises(ConcurrentWriteError), store.change() as txn:
        txn.replace("a", ids(spark, "slow"))
        SnapshotStore(spark, str(tmp_path / "store")).replace("a", ids(spark, "fast"))
    assert values(store.read("a"), "product_id") == ["fast"]


def test_append_preserves_files_and_compaction_rewrites_only_small_dirs(spark, store):
    sums_table = MergeOnReadTable("sums", lambda df: net(df, "total"))
    files = set()
    for keys in (range(20_000), [0], [0, 1], [1]):
        with store.change() as txn:
            txn.append(
                sums_table,
                table(spark, "key int, total long", [(key, 1) for key in keys]),
            )
        assert files < (files := set(get_input_files(store.read("sums"))))
    with store.change() as txn:
        txn.compact(sums_table, small_bytes=20_000)
    assert len(store.snapshot().folders()) == 2 and files & set(
        get_input_files(store.read("sums"))
    )
    assert_same_rows(
        store.snapshot().current(sums_table).filter("key < 3"), [(0, 3), (1, 3), (2, 1)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def upsert(*rows):
        with store.change() as txn:
            updates_df = table(spark, "day int, key string, total int", rows)
            txn.upsert("a", updates_df, F.col("day"), ["day", "key"])

    upsert((-1, "x", 1), (2, "x", 1), (2, "y", 1))
    unaffected_files = get_input_files(store.snapshot().read("a", [-1]))
    upsert((2, "y", 9), (3, "x", 9))
    assert get_input_files(store.snapshot().read("a", [-1])) == unaffected_files
    assert_same_rows(
        store.read("a"), [(-1, "x", 1), (2, "x", 1), (2, "y", 9), (3, "x", 9)]
    )
    assert [Path(folder).name for folder in store.unused_folders()] == ["period=2"]


def test_cleanup_deletes_only_superseded_dirs_written_by_same_instance(
    spark, store, tmp_path
):
    previous_run_files = get_input_files(store.replace("a", ids(spark, "1")))
    zero_retention_store = SnapshotStore(
        spark, str(tmp_path / "store"), retention_seconds=0
    )
    current_run_files = get_input_files(
        zero_retention_store.replace("a", ids(spark, "2"))
    )
    zero_retention_store.replace("a", ids(spark, "3"))
    assert all(file.exists() for file in previous_run_files)
    assert not any(file.exists() for file in current_run_files)
    assert len(zero_retention_store.unused_folders()) == 1


def test_json_array_and_json_lines_produce_same_catalog(spark, tmp_path):
    documents = [
        product(
            "1",
            name="Чайник\n🙂",
            index="products",
            created_at="2025-03-03T03:00:00+03:00",
        ),
        product("1", 20.0, images=[{"url": "u"}], specifications={"size": "L"}),
        {},
    ]
    (tmp_path / "array.json").write_bytes(
        json.dumps(documents, indent=2, ensure_ascii=False).encode()
    )
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, documents)))
    array_df = read_catalog_files(spark, str(tmp_path / "array.json")).drop("entry_no")
    lines_df = read_catalog_files(spark, str(tmp_path / "lines.json"))
    assert array_df.schema == schemas.PRODUCT
    assert to_tuples(array_df) == to_tuples(lines_df.drop("entry_no"))
    first_row = to_tuples(array_df.select("name", "index_name", "created_at"))[0]
    assert first_row == ("Чайник\n🙂", "products", at(0))
    with pytest.raises(ValueError, match="mixes JSON arrays with JSON Lines"):
        read_catalog_files(spark, str(tmp_path))


def test_large_json_lines_file_is_split_and_preserves_order(spark, tmp_path):
    documents = (product("x", float(i), tags=["["]) for i in range(500))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, documents)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    entries_df = read_catalog_files(session, str(tmp_path))
    assert entries_df.select("entry_no.file_block_start").distinct().count() > 10
    assert values(entries_df, "price.amount", by="entry_no") == list(range(500))


def test_deduplication_keeps_last_entry_of_last_file(spark, tmp_path):
    (tmp_path / "1.json").write_text(json.dumps([product("x", 1.0)]))
    (tmp_path / "2.json").write_text(json.dumps([product("x", 2.0), product("x", 3.0)]))
    latest_df = get_latest_entries(read_catalog_files(spark, str(tmp_path)))
    assert values(latest_df, "price.amount") == [3.0]


def test_truncated_catalog_file_raises_error(spark, tmp_path):
    # Deliberately truncate the JSON.
    (tmp_path / "catalog.json").write_text(
        json.dumps([product("1"), product("2")])[:-30]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_catalog_files(spark, str(tmp_path)).collect()
