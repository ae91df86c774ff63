"""Find benchmark passages in training documents, and cut them out.

Every task gathers its documents into shards and builds an FM-index over the words of
each.  All benchmark phrases are looked up by backward search, their occurrences are
located, and overlapping ones are merged into spans.  Words that no phrase contains can
only end a match, so runs of phrase words shorter than the shortest phrase are left out
of the index.

The documents are never shuffled.  Phrases are sent to the tasks in portions of bounded
size, one pass over the texts in memory per portion.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.common import read_table, text_batches
from candlewick.llm.fm_index import FMIndex

WINDOW = 10
SHARD_BYTES = 8 << 20
PORTION_CHARS = 16 << 20

# Lower-cases A-Z and blanks every byte that is not part of a word: what is left between
# blanks are digits, letters and anything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def word_offsets(text: str) -> np.ndarray:
    """Start and end character of every word, one row per word."""
    data = text.encode("utf-8")
    solid = np.frombuffer(b" " + data.translate(_WORD_BYTES) + b" ", np.uint8) != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]).reshape(-1, 2)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
    return chars[edges]


class Phrases:
    """The windows of some benchmark items as rows of word numbers, grouped by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[start:start + window])].add(item)
        self.groups = []
        for length in sorted({len(p) for p in owners}):
            chosen = [p for p in owners if len(p) == length]
            self.groups.append((np.array(chosen, np.int64), [owners[p] for p in chosen]))
        self.shortest = min((len(p) for p in owners), default=0)


def search_shard(texts: list[list[bytes]], phrases: Phrases) -> list[tuple[np.ndarray, set[str]]]:
    """Merged word spans (start, end) and the items found, for each document of a shard."""
    out: list[tuple[np.ndarray, set[str]]] = [(np.zeros((0, 2), np.int64), set()) for _ in texts]
    if not phrases.groups:
        return out
    known = phrases.vocabulary.get
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1  # each document is followed by a zero
    shard = np.zeros(int(lengths.sum()) + len(texts), np.int64)
    for start, text in zip(first, texts):
        shard[start:start + len(text)] = np.fromiter(map(known, text, repeat(0)), np.int64, len(text))
    ends = np.flatnonzero(shard == 0)
    begins = np.concatenate(([0], ends[:-1] + 1))
    long_enough = ends - begins >= phrases.shortest
    begins, ends = begins[long_enough], ends[long_enough]
    if not len(begins):
        return out
    sizes = ends - begins + 1
    offset = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(begins - offset, sizes)  # kept word -> place in the shard
    index = FMIndex(shard[place], len(phrases.vocabulary))
    hits: list[np.ndarray] = []
    for rows, owners in phrases.groups:
        low, high = index.search(rows)
        counts = high - low
        which = np.repeat(np.arange(len(rows)), counts)
        if not len(which):
            continue
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = place[index.locate(low[which] + within)]
        hits.append(np.stack((start, start + rows.shape[1]), axis=1))
        document = np.searchsorted(first, start, side="right") - 1
        for doc, phrase in np.unique(np.stack((document, which), axis=1), axis=0).tolist():
            out[doc][1].update(owners[phrase])
    if hits:
        spans = merge_spans(np.concatenate(hits))
        document = np.searchsorted(first, spans[:, 0], side="right") - 1
        for doc in np.unique(document):
            out[doc] = (spans[document == doc] - first[doc], out[doc][1])
    return out


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Join spans that overlap; the result is sorted."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.concatenate(([True], spans[1:, 0] >= reach[:-1]))
    return np.stack((spans[opens, 0], reach[np.concatenate((np.flatnonzero(opens)[1:] - 1, [len(spans) - 1]))]), axis=1)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  portion_chars: int = PORTION_CHARS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Where benchmark passages occur in ``docs``, one row per document.

    Columns: ``row, text, n_words, spans, items``.  ``row`` holds all other columns of
    ``docs`` as they were.  ``spans`` lists the start and end word of every stretch covered by occurrences of ``window`` consecutive item words (of
    the whole item, if it is shorter); ``items`` lists the ids of the items found, as text.

    Null and empty texts have no words and no spans, and items without words match
    nothing.  A task indexes ``shard_bytes`` of text at a time; smaller shards take less
    memory and more lookups.  Items with a null id are ignored.  Repeated documents are judged one by one,
    repeated items count once.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + chars // portion_chars
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text",
                        F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<array<long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for portion in range(portions):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion)
        held = spark.sparkContext.broadcast(Phrases([tuple(r) for r in mine.collect()], window))  # about portion_chars
        found = found.mapInArrow(_search_task(held, shard_bytes), found.schema)
    return found


def _search_task(held, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in text_batches(batches, shard_bytes):
            texts = [words(t) for t in table["text"].to_pylist()]
            spans, items = [], []
            before = zip(table["spans"].to_pylist(), table["items"].to_pylist())
            for (new, names), (old, old_names) in zip(search_shard(texts, held.value), before):
                both = merge_spans(np.concatenate((new, np.array(old, np.int64).reshape(-1, 2)))) if old else new
                spans.append(both.tolist())
                items.append(sorted(names | set(old_names)))
            yield from pa.table({
                "row": table["row"], "text": table["text"], "n_words": pa.array([len(t) for t in texts], pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))), "items": pa.array(items, pa.list_(pa.string())),
            }).to_batches()
    return run


def cut_passages(found: DataFrame) -> DataFrame:
    """The documents of ``find_passages`` with their spans removed, in their own columns.

    A line break takes the place of each span.  Texts without spans are returned as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                if spans:
                    at = word_offsets(text)
                    edges = [0, *(int(x) for a, b in spans for x in (at[a, 0], at[b - 1, 1])), len(text)]
                    text = "\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append(text)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "text": pa.array(out, pa.string())})

    pairs = found.select("row", "text", "spans")
    return pairs.mapInArrow(run, T.StructType([pairs.schema["row"], pairs.schema["text"]])).select("row.*", "text")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
