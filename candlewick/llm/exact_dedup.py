"""Exact de-duplication with an extendible-hash index kept in shared files.

A text's address is a 64-bit hash.  A directory maps the leading bits of an address to a
bucket; it starts with one bucket and doubles while any bucket holds more than its
capacity, so a bucket's depth follows the number of addresses in it.  Texts whose address
occurs more than once are compared byte by byte; copies are folded before the shuffle, and
different texts that share an address form a chain in their bucket.  The task that owns a
bucket writes it as its own folder, and every document looks up its address there.

Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored
from candlewick.session import fresh_work_dir

MAX_DEPTH = 16  # the directory has at most 2**16 entries, whatever the corpus holds
BUCKET_CAPACITY = 50_000


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # For a text of ASCII only, lower() changes the same letters and is many times faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def slot(address: Column) -> Column:
    """The directory entry of an address: its ``MAX_DEPTH`` leading bits."""
    return F.shiftrightunsigned(address, 64 - MAX_DEPTH).cast("int")


def directory(addresses: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``slot, bucket`` for every directory entry in use.

    An entry belongs to the shallowest bucket around it that holds at most ``capacity``
    addresses.  Buckets that are still overfull at the greatest depth stay as they are.
    A bucket is named by its depth and its leading bits.
    """
    counts = addresses.groupBy(slot(F.col("address")).alias("slot")).agg(F.count("*").alias("n"))
    levels = counts.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)"))
    fits = (levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
            .where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH)))
    return (levels.join(fits, ["depth", "prefix"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "prefix")).alias("at"))
            .select("slot", F.concat_ws("-", "at.depth", "at.prefix").alias("bucket")))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Group equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, a row per input row.

    Texts are equal when they are identical after lower-casing A-Z; null equals empty.
    The row with the largest ``doc_id`` of a group stays.  Rows with a null ``doc_id``
    stay only in a group that has no other ids, and rows that repeat a ``doc_id`` with an
    equal text share its verdict.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    text = normalized(F.col("text"))
    keys = stored(docs.select("doc_id", F.xxhash64(text).alias("address"), F.sha2(text, 256).alias("text_sha256")),
                  "text-addresses")
    addresses = stored(keys.groupBy("address").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max("text_sha256").alias("text_sha256")),
        "address-counts")
    buckets = F.broadcast(stored(directory(addresses, capacity), "hash-directory"))

    # Only texts that share an address can be equal.  Grouping them by the text itself
    # compares their bytes, and folds copies before the shuffle.
    shared = addresses.where("group_size > 1").select("address")
    suspects = keys.join(shared, "address", "left_semi").select(F.col("doc_id").alias("suspect_id")).distinct()
    compared = (docs.select("doc_id", "text")
                .join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
                .select("doc_id", text.alias("text")).withColumn("address", F.xxhash64("text"))
                .groupBy("address", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                .select("address", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
                .join(shared, "address", "left_semi"))
    entries = addresses.where("group_size = 1").unionByName(compared)
    owned = entries.withColumn("slot", slot(F.col("address"))).join(buckets, "slot").drop("slot").repartition("bucket")
    chained = owned.withColumn("chain", F.count("*").over(Window.partitionBy("bucket", "address")))
    index = fresh_work_dir(spark, "hash-index")
    chained.write.partitionBy("bucket").parquet(index)

    found = spark.read.schema(chained.schema).parquet(index).withColumnRenamed("text_sha256", "entry_sha256")
    # An address with one entry holds equal texts only; in a chain the digest tells them apart.
    match = (keys.address == found.address) & ((found.chain == 1) | (keys.text_sha256 == found.entry_sha256))
    return keys.join(found, match).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its digest."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
