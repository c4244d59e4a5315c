"""Queries that apply the corpus operators to full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language,
    lines,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
)
from shelfwise.llm.exact_duplicates import find_exact_duplicates
from shelfwise.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfwise.llm.support.ordering import in_order
from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import text_or_empty
from shelfwise.llm.tables import read_table
from shelfwise.sources.scratch import create_scratch_dir, scratch_scope

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = language.fit_language_model(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_bits").alias("code_bits"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is a multiple of 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, F.col("vec_id") % 50 == 0, count=5
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    plan = plan_cyclic_mix(read_table(spark, sf_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, replacing token ids with a checksum."""
    chunks = _tokenize_documents(read_table(spark, sf_dir, "documents"))
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality_model(docs, load_training_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their five-word shingles."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilaritySettings(threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans. Per-kind counts and the digest cover rule matches only."""
    docs = read_table(spark, sf_dir, "documents")
    detections = pii.detect_pii(docs, pii.fit_tagger(pii.label_by_rules(docs)))
    detections = detections.select(
        "doc_id", "spans", F.filter("spans", lambda s: s["by_rule"]).alias("base")
    )

    def format_spans(spans_col: str) -> Column:
        fields = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learned"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents with identical texts, and keep the one with the largest id."""
    docs = read_table(spark, sf_dir, "documents")
    hashed_docs = docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256))
    return find_exact_duplicates(hashed_docs, carry=["text_sha256"])


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return lines.dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as 16 shards of equal row count, clustered by source, language and size.

    Shards are written to the shared checkpoint directory, then read back to report their contents.
    """
    docs = read_table(spark, sf_dir, "documents")
    path = f"{create_scratch_dir(spark)}/shards"
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    content_hash = F.xxhash64(*docs.columns).alias("content")
    # A string join key needs no cast, so the texts are shuffled on it only once.
    join_key = F.to_json(F.struct(*docs.drop("text").columns, content_hash)).alias(
        "key"
    )
    with scratch_scope(spark):
        metadata = stored(
            docs.select(join_key, "doc_id", "source", "lang", size, checksum)
        )
        assignments = sharding.assign_shards(
            metadata,
            ["source", "lang", "size"],
            shards=16,
            ties=["text_crc32", "doc_id"],
        ).select("key", "shard", "slot", "curve_index")
        # Each duplicate row has its own assignment, so deduplicate first to avoid join fan-out.
        distinct_docs = docs.select(join_key, "*").dropDuplicates(["key"])
        assigned = stored(distinct_docs.join(assignments, "key").drop("key"))
        sharding.write_shards(assigned, path, passes=4)
    written = spark.read.schema(assigned.schema).parquet(path)
    return written.select(
        "doc_id",
        size,
        checksum,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the labels, excluding the 20% holdout set."""
    return read_table(spark, sf_dir, "labels").filter(_assign_fold(5) != 0)


def plan_cyclic_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that cycles weights 1, 2, 3 over the sources, sorted by name with nulls last."""
    sizes = mixing.compute_document_sizes(docs)
    sources = in_order(
        sizes.select("source").distinct(), [F.isnull("source"), "source"]
    ).rows
    weights = sources.select("row.source", (F.col("position") % 3 + 1).alias("weight"))
    return mixing.plan_mix(sizes, weights)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each chunk's token ``ids``, position and checksum."""
    return packing.pack(_tokenize_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_split(
        docs, packing.get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
