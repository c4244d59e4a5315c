"""Message topics backed by Kafka or Parquet directories, both using ``schemas.MESSAGE``."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwise.schemas import MESSAGE, MESSAGE_ORDER
from shelfwise.sources.files import HadoopPath
from shelfwise.sources.parquet import ParquetAppendLog, read_parquet, stream_parquet

# Default topic names.
PRODUCTS = "products"
FILTERED_PRODUCTS = "filtered_products"
CLIENT_REQUESTS = "client_requests"
RECOMMENDATIONS = "recommendations"

# Size of the ID range that ``monotonically_increasing_id`` reserves for each task.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """Interface that jobs use to read from and write to a topic."""

    def create(self) -> None:
        """Initialize the topic so consumers can subscribe before the first message is written."""

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting at the earliest offset."""

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish ``msg_key`` and ``payload`` rows as messages. Retries reuse ``delivery_id``."""

    def forward(self, messages: DataFrame, delivery_id: str) -> None:
        """Forward messages from another topic. ``delivery_id`` is used to detect retries."""


def open_topic(
    spark: SparkSession, name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``name`` as a Kafka topic if bootstrap servers are set, else as a Parquet directory."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        return KafkaTopic(spark, name, options)
    return ParquetTopic(spark, name, options)


class KafkaTopic:
    """A Kafka topic. ``options``, including TLS settings, are passed through to Spark's connector.

    Delivery is at-least-once: a retried batch produces duplicate messages.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self._spark = spark
        self._source = {"startingOffsets": "earliest", **options, "subscribe": name}
        self._sink = {**options, "topic": name}

    def create(self) -> None:
        """Do nothing, since Kafka topics are managed on the broker."""

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def stream(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.format("kafka").options(**self._sink).save()

    def forward(self, messages: DataFrame, delivery_id: str) -> None:
        # Forwarded messages get new timestamps and offsets, so they must reach the broker in their
        # original per-key order. Messages with a null key keep their source partition's order.
        null_key_partition = F.when(F.col("msg_key").isNull(), F.col("msg_partition"))
        self.publish(
            messages.repartition("msg_key", null_key_partition).sortWithinPartitions(
                *MESSAGE_ORDER
            )
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records = reader.format("kafka").options(**self._source).load()
        projected = records.select(
            "key", "value", "topic", "partition", "offset", "timestamp"
        )
        return projected.toDF(*MESSAGE.fieldNames())


class ParquetTopic:
    """A single-writer topic backed by Parquet files, with exactly-once delivery.

    ``options``, such as ``maxBytesPerTrigger``, are passed to the file stream source.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = str(path)
        self._options = dict(options or {})
        self._name = self._path.rstrip("/").rpartition("/")[2]
        self._journal = ParquetAppendLog(spark, self._path, MESSAGE)

    def create(self) -> None:
        topic_dir = HadoopPath(self._spark, self._path)
        if not topic_dir.exists():
            topic_dir.make_folder()

    def read(self) -> DataFrame:
        return read_parquet(self._spark, self._path, MESSAGE)

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self._path, MESSAGE, **self._options)

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        # Each task writes its own topic partition, with offsets above those of earlier deliveries.
        sequence_number = len(self._journal.entries())
        row_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        with_metadata = messages.withColumns(
            {
                "msg_partition": F.spark_partition_id(),
                "msg_offset": row_in_task + sequence_number * _ROWS_PER_TASK,
                "msg_time": F.current_timestamp(),
            }
        )
        self.forward(
            with_metadata,
            delivery_id or f"published-{sequence_number:012d}-{uuid.uuid4().hex}",
        )

    def forward(self, messages: DataFrame, delivery_id: str) -> None:
        self._journal.append(
            messages.withColumn("topic", F.lit(self._name)), delivery_id
        )
