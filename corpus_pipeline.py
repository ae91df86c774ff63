"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result as Parquet into the shared checkpoint folder and hands what it reads back to
the next, so a failed stage can start again from the one before.

All stages but the last return the columns of ``docs``.  The two stages that compare
documents tell rows apart by keys of their own, so ids may repeat or be missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import byte_bpe, decontaminate, exact_dedup, quality, simhash
from candlewick.llm.common import read_table, small_batches, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    All documents stay when there is no classifier, because the labels do not cover good
    and bad documents among ``docs``.
    """
    vectors, network = quality.learn(docs, read_table(spark, tables_dir, "labels"))
    if network is None:
        return docs
    own = max(docs.columns, key=len) + "_quality"  # longer than any name that the table uses
    return quality.score(docs, vectors, network, own).where(F.col(own) >= quality.KEEP_AT).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, stored with a ``number`` of its own."""
    return stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")),
                  "numbered-rows")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of equal texts: one with the largest id."""
    small_batches(spark)
    rows = numbered(docs)
    keyed = rows.select(F.struct("row.doc_id", "number").alias("doc_id"), "row.text")  # null ids come first
    copies = exact_dedup.exact_duplicates(keyed).where("not kept").select("doc_id.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: one with the smallest id."""
    small_batches(spark)
    rows = numbered(docs)
    missing = F.col("row.doc_id").isNull().alias("missing")  # null ids come last
    keyed = rows.select(F.struct(missing, "row.doc_id", "number").alias("doc_id"), "row.text")
    copies = simhash.near_duplicates(keyed).where("doc_id.number != component_id.number").select("doc_id.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents made of nothing else go."""
    # Small shards: idle Python workers of earlier stages still hold memory.
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"), shard_bytes=2 << 20)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    clean = decontaminate.cut_passages(found.where((covered == 0) | (covered < F.col("n_words"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests that prove the way back."""
    small_batches(spark)
    return byte_bpe.with_digests(docs, byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
