"""Near-duplicate detection using bottom-k sketches from a single hash function (Broder, 1997).

1. Compute a sketch and a digest of each text's shingle set, and deduplicate identical sets.
2. Build candidate groups from an inverted index of the sketch values.
3. Estimate similarity from the union of two sketches to split groups and drop unmatched members.
4. Shingle the remaining texts again and verify every match with exact Jaccard similarity.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates import candidates, verification
from shelfwise.llm.near_duplicates.sketches import SimilaritySettings
from shelfwise.llm.support.components import find_connected_components
from shelfwise.llm.support.staging import materialize_and_clean_up, stored
from shelfwise.llm.support.texts import row_key, apply_text_udf
from shelfwise.operators.skew import skewed_join


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle; one that is null or has no words never matches. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``. Rows with the
    same id count as one document. Rows with a null id never match and are kept. Other columns are
    ignored. ``block_size`` controls task size and does not affect the result.
    """
    doc_id = F.col("doc_id").cast("long")
    sizes, exact_duplicates, groups = materialize_and_clean_up(
        docs.sparkSession, lambda: _compare_sketches(docs, settings, block_size)
    )
    candidate_members = stored(
        groups.groupBy("member").agg(F.bool_or("crowded").alias("crowded"))
    )
    texts = (
        docs.select(doc_id.alias("member"), "text")
        .join(candidate_members, "member")
        .distinct()
    )
    shingles = apply_text_udf(
        lambda texts: [settings.shingles(text) for text in texts], pa.list_(pa.int64())
    )
    shingle_sets = stored(texts.select("member", "crowded", shingles.alias("values")))
    shingle_sets = shingle_sets.withColumn("size", F.size("values").cast("long"))
    refined_groups = candidates.find_candidates_by_full_set(
        shingle_sets.filter("crowded"), settings
    )
    groups = (
        groups.filter(~F.col("crowded")).drop("crowded").unionByName(refined_groups)
    )
    edges = verification.verify_candidate_groups(
        groups, shingle_sets.drop("crowded"), settings, block_size
    )

    roots = find_connected_components(edges.union(exact_duplicates))
    component_id = F.coalesce("root", "doc_id")
    return sizes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and deduplicated."""
    duplicate_ids = stored(
        find_near_duplicates(docs, settings).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", row_key().alias("key"), F.struct("*").alias("row"))
    retained_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
    return retained_rows.dropDuplicates(["doc_id", "key"]).select("row.*")


def _compare_sketches(
    docs: DataFrame, settings: SimilaritySettings, block_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketch ``docs`` and return per-row set sizes, exact duplicate sets and candidate groups."""
    doc_id = F.col("doc_id").cast("long")
    sketched = stored(
        docs.select(doc_id, _compute_sketch(settings).alias("set")).select(
            "doc_id", "set.*"
        )
    )
    eligible = sketched.filter((F.col("size") > 0) & doc_id.isNotNull())
    digest_roots = eligible.groupBy("digest").agg(F.min("doc_id").alias("root"))
    with_roots = skewed_join(
        eligible.select(doc_id.alias("member"), "digest"), digest_roots, "digest"
    )
    exact_duplicates = stored(
        with_roots.filter(F.col("member") != F.col("root")).select("member", "root")
    )
    sketches = eligible.select(doc_id.alias("member"), "size", "values")

    groups = candidates.find_candidates_by_sketch(sketches, exact_duplicates, settings)
    groups = verification.screen(groups, sketches, settings, block_size)
    return sketched.select("doc_id", "size"), exact_duplicates, groups


def _compute_sketch(settings: SimilaritySettings) -> Column:
    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (
                xxhash.xxh3_128_digest(hashes),
                len(hashes),
                hashes[: settings.sketch_size],
            )
            for hashes in map(settings.shingles, texts)
        ]

    fields = {"digest": pa.binary(), "size": pa.int64(), "values": pa.list_(pa.int64())}
    return apply_text_udf(sketch_batch, pa.struct(fields))
