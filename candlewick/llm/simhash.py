"""Near-duplicate detection by SimHash and ball hashing.

A text's fingerprint has 64 bits; texts that share most of their shingles differ in few
of them.  Two fingerprints within a distance ``d`` have a value in common that is at most
``d / 2`` bits away from each.  So every distinct fingerprint emits all variants within half
the distance, the variants are shuffled, and fingerprints that meet on a variant are
linked.  Equal fingerprints are folded before that, so the size of a group of copies does
not matter, and a variant is shared by at most as many fingerprints as it has neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored
from candlewick.llm.graph import components

BITS = 64
SEED = 42
SHINGLE = 3
MAX_DISTANCE = 2
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text: each bit is the strict majority of that bit over all shingles.

    Only A-Z are lower-cased and only ASCII white space separates words.  Repeated
    shingles count each time.  A text with fewer words than ``shingle`` is one shingle; a
    text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit integer, one row per input row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one column ``fingerprint`` without repeats.  All fingerprints that
    meet on a variant lie within the distance of each other, so each is linked with the
    next one only: the links keep what is reachable without listing every pair.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("the distance must be even: variants lie within half of it")
    masks = [sum(1 << bit for bit in chosen) for size in range(max_distance // 2 + 1)
             for chosen in combinations(range(BITS), size)]
    flips = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks])
    variants = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint")
    met = variants.withColumn("next", F.lead("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint")))
    return (met.where("next is not null").select(F.col("fingerprint").alias("a"), F.col("next").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``max_distance`` bits, the document itself included.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Every input row gives one output row;
    rows with a null ``doc_id`` are grouped too but never name a component unless the
    whole component has null ids.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(distinct.select("fingerprint"), max_distance))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
