"""Moderation: forward allowed products to the filtered topic and reject or quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.jobs.denylist import load_denylist
from shelfwise.operators.denylist import with_ban_flag, with_ban_flag_at_message_time
from shelfwise.operators.messages import decode_products
from shelfwise.sources.parquet import ParquetAppendLog
from shelfwise.sources.scratch import materialize
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import BatchIdentity, StreamRun, for_each_batch

ALLOWED = "allowed"
REJECTED = "rejected"
MALFORMED = "malformed"

_AUDITED_MESSAGE = schemas.select_fields(
    schemas.MESSAGE, ["msg_key", *schemas.MESSAGE_ORDER]
)
_AUDITED_PRODUCT = schemas.select_fields(
    schemas.PRODUCT, ["product_id", "name", "created_at"]
)
_ROUTING_RESULT = schemas.build_struct(route=StringType(), edit_id=LongType())
DECISION = StructType([*_AUDITED_MESSAGE, *_AUDITED_PRODUCT, *_ROUTING_RESULT])


class ModerationLog:
    """An ``audit`` log with one row per decision and a ``quarantine`` of raw malformed messages."""

    def __init__(self, spark: SparkSession, folder: str):
        self.audit = ParquetAppendLog(spark, f"{folder}/audit", DECISION)
        self.quarantine = ParquetAppendLog(
            spark, f"{folder}/quarantine", schemas.MESSAGE
        )

    def rejected(self) -> DataFrame:
        """Return the ID, name and message metadata of each rejected product."""
        return self.audit.read().filter(F.col("route") == REJECTED)


def start_moderation(
    product_topic: Topic,
    filtered_topic: Topic,
    log: ModerationLog,
    denylist_path: str,
    config: StreamRun,
    edits_path: str | None = None,
) -> StreamingQuery:
    """Route each product message, forwarding allowed ones with their key and payload unchanged.

    The denylist is reloaded for every batch, and a corrupt denylist fails the job. If
    ``edits_path`` points to an append-only Parquet table of moderator edits, each message is
    checked against the denylist as of the message's timestamp.
    """
    filtered_topic.create()

    def moderate_batch(messages: DataFrame, batch_id: BatchIdentity) -> None:
        spark = messages.sparkSession
        denylist = load_denylist(spark, denylist_path)
        edits = None
        if edits_path is not None:
            edits = ParquetAppendLog(
                spark, edits_path, schemas.TABLES["denylist_edits"]
            ).read()
        # Persist decisions before writing the messages, so that a replay routes each message the
        # same way even if the denylist has since changed.
        if str(batch_id) in log.audit:
            decisions = log.audit.entry(str(batch_id)).select(
                *schemas.MESSAGE_ID, "route"
            )
            routed = materialize(messages.join(decisions, list(schemas.MESSAGE_ID)))
        else:
            routed = materialize(moderate_messages(messages, denylist, edits))
            log.audit.append(routed, str(batch_id))
        log.quarantine.append(routed.filter(F.col("route") == MALFORMED), str(batch_id))
        filtered_topic.forward(routed.filter(F.col("route") == ALLOWED), str(batch_id))

    return for_each_batch(product_topic.stream(), config, moderate_batch)


def moderate_messages(
    messages: DataFrame, denylist: DataFrame, edits: DataFrame | None = None
) -> DataFrame:
    """Add the ``DECISION`` columns to each message, scanning the source only once."""
    decoded = decode_products(messages, _AUDITED_PRODUCT.fieldNames())
    if edits is None:
        flagged = with_ban_flag(decoded, denylist).withColumn(
            "edit_id", F.lit(None).cast("long")
        )
    else:
        flagged = with_ban_flag_at_message_time(materialize(decoded), denylist, edits)
    route = (
        F.when(~F.col("well_formed"), MALFORMED)
        .when(F.col("banned"), REJECTED)
        .otherwise(ALLOWED)
    )
    return flagged.withColumn("route", route).drop("well_formed", "banned")
