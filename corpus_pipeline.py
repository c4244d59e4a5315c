"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema and ignore extra columns. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import lines, mixing, quality, queries
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.support.staging import releasing_shuffles
from shelfwise.llm.tables import TABLE_COLUMNS, read_table
from shelfwise.sources.scratch import create_scratch_dir, scratch_scope

DOCUMENT = TABLE_COLUMNS["documents"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by classifier score, treating null text as empty. Keep all rows if no labels exist."""
    docs = docs.select(*DOCUMENT)
    model = quality.fit_quality_model(docs, queries.load_training_labels(spark, sf_dir))
    return quality.filter_by_quality_score(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Drop modified documents with no words left."""
    deduped_df = lines.dedup_lines(docs.select(*DOCUMENT))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(mixing.WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs.select(*DOCUMENT))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row appears 0-3 times with its original id."""
    docs = docs.select(*DOCUMENT)
    return mixing.apply_mix(docs, queries.plan_cyclic_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into a sequence, treating upsampled copies as separate rows."""
    return queries.pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
