"""Find passages that several documents share, with a sparse suffix array.

Of all suffixes of the corpus only those that start at minimisers are kept: in every
window of neighbouring 25-word runs, the run with the smallest hash.  The choice depends
on the words alone, so two copies of a passage of 50 words keep the same suffix in both.
Suffixes whose first 25 words occur in one document only are dropped.  The others are
sorted over the whole cluster, each is compared with all neighbours that start alike, and
matches are extended to the left and right, word by word, up to the next minimiser's reach.

Comparing all suffixes of a very common run would take the square of their number.  There,
every 50-word window around the run is hashed instead, and windows are grouped by their
hash.  A window that two documents share holds the same minimiser in both, so one of the two
ways finds it, however common its parts are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored

MIN_WORDS = 50
RUN = MIN_WORDS // 2  # words that a minimiser looks at
REACH = MIN_WORDS - RUN  # words kept on either side of it
NEIGHBOURS = 4  # suffixes compared on either side in sorted order; runs with more are common
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(text: str | None) -> np.ndarray:
    """One 32-bit hash per word; white space separates words."""
    found = (text or "").encode("utf-8").split()
    return np.fromiter(map(zlib.crc32, found), np.uint32, len(found))


def run_hashes(words: np.ndarray, width: int = RUN) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words."""
    n = len(words)
    if n < width:
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, _BASE))))
    undo = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n - width, _INVERSE))))
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(29)) * powers, dtype=np.uint64)))
    hashes = (sums[width:] - sums[:-width]) * undo
    return (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places of the runs that are smallest in some window; in a stretch of equal runs
    only the last and every ``REACH``-th."""
    width = REACH + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    low = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = _slide(np.concatenate((edge, low, edge)), width, np.maximum) == hashes
    same = hashes[1:] == hashes[:-1]
    row = np.arange(len(hashes))
    since = row - np.maximum.accumulate(np.where(np.append(False, same), 0, row))  # the stretch's first run
    chosen[1:-1] &= ~(same[1:] & same[:-1] & (since[1:-1] % REACH > 0))
    return np.flatnonzero(chosen)


def suffixes(docs: DataFrame) -> DataFrame:
    """``key, doc_id, place`` of every kept suffix; texts under ``MIN_WORDS`` words have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [np.zeros(0, np.uint64)], []
            for text in batch["text"]:
                hashes = run_hashes(word_hashes(text.as_py()))
                places.append(minimisers(hashes))
                keys.append(hashes[places[-1]])
            if places:
                owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(np.concatenate(keys).view(np.int64)), "doc_id": batch["doc_id"].take(pa.array(owner)),
                    "place": pa.array(np.concatenate(places).astype(np.int32))})

    return docs.mapInArrow(run, f"key long, doc_id {_id_type(docs)}, place int")


def with_surroundings(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Add the words around each kept suffix: three bytes of hash per word, ``REACH`` words
    to the right of its run and to the left of it, nearest first.

    Suffixes marked as ``common`` are replaced by all windows of ``MIN_WORDS`` words that
    contain their run: ``key`` is the window's hash, ``place`` its first word, and the
    surroundings are null.
    """
    places = kept.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", "common")).alias("kept"))  # bounded by the text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(REACH)
        for batch in batches:
            for k in range(batch.num_rows):
                words, kept = word_hashes(batch["text"][k].as_py()), batch["kept"][k].values
                key, place = kept.field("key").to_numpy(), kept.field("place").to_numpy()
                common = kept.field("common").to_numpy(zero_copy_only=False)
                # Where an id is repeated, the places of its other texts come along.
                runs = np.append(run_hashes(words).view(np.int64), 0)
                own = np.flatnonzero((place < len(runs) - 1) & (runs[np.minimum(place, len(runs) - 1)] == key))
                own = own[np.unique(place[own], return_index=True)[1]]
                key, place, common = key[own], place[own], common[own]
                windows = run_hashes(words, MIN_WORDS)
                starts = np.unique(place[common][:, None] - np.arange(REACH + 1))
                starts = starts[(starts >= 0) & (starts < len(windows))]
                key, place = key[~common], place[~common]
                # A last, empty word stands for everything beyond the text.
                data = np.append(words, 0).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                right, left = place[:, None] + RUN + steps, place[:, None] - 1 - steps
                count = len(place) + len(starts)
                columns = {"key": pa.array(np.concatenate((key, windows[starts].view(np.int64)))),
                           "doc_id": batch["doc_id"].take(pa.array(np.full(count, k))),
                           "place": pa.array(np.concatenate((place, starts)).astype(np.int32))}
                for name, at in (("right", right), ("left", left)):
                    inside = (at >= 0) & (at < len(words))
                    columns[name] = pa.concat_arrays([_binary(data[np.where(inside, at, len(words))]), pa.nulls(len(starts), pa.binary())])
                    columns[f"{name}_words"] = pa.concat_arrays([
                        pa.array(inside.sum(axis=1).astype(np.int32)), pa.nulls(len(starts), pa.int32())])
                yield pa.RecordBatch.from_pydict(columns)

    return docs.join(places, "doc_id").select("doc_id", "text", "kept").mapInArrow(
        run, f"key long, doc_id {_id_type(docs)}, place int, right binary, right_words int, left binary, left_words int")


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(REACH * 3), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows).tobytes())]).cast(pa.binary())


def _shared_words(table: pa.Table, side: str, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words two rows share on one side."""
    data = np.frombuffer(b"".join(table[side].to_pylist()), np.uint8).reshape(-1, REACH, 3)
    length = table[f"{side}_words"].to_numpy()
    same = (data[one] == data[other]).all(axis=2)
    shared = np.where(same.all(axis=1), REACH, same.argmin(axis=1))
    return np.minimum(shared, np.minimum(length[one], length[other]))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that sorted suffixes share with their neighbours of the same key: ``doc_id, start, end, other_id``.

    A key has at most ``NEIGHBOURS + 1`` rows, all in one task, so all its pairs are compared.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        key = table["key"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))  # the next batch may go on with this key
        yield from _shared_spans(table.slice(0, last))
        held = table.slice(last)
    if held is not None:
        yield from _shared_spans(held)


def _shared_spans(table: pa.Table) -> list[pa.RecordBatch]:
    key, place = table["key"].to_numpy(), table["place"].to_numpy()
    steps = range(1, NEIGHBOURS + 1)
    alike = [np.flatnonzero(key[step:] == key[:-step]) for step in steps]
    one, other = np.concatenate(alike), np.concatenate([rows + step for rows, step in zip(alike, steps)])
    ids = table["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    apart = ids[one] != ids[other]  # what a document repeats itself is not shared
    one, other = one[apart], other[apart]
    left, right = (_shared_words(table, side, one, other) for side in ("left", "right"))
    long_enough = left + RUN + right >= MIN_WORDS
    one, other, left, right = (x[long_enough] for x in (one, other, left, right))
    one, other, left, right = np.append(one, other), np.append(other, one), np.tile(left, 2), np.tile(right, 2)
    return pa.table({
        "doc_id": table["doc_id"].take(pa.array(one)), "start": pa.array((place[one] - left).astype(np.int32)),
        "end": pa.array((place[one] + RUN + right).astype(np.int32)),
        "other_id": table["doc_id"].take(pa.array(other))}).combine_chunks().to_batches()


def shared_windows(windows: DataFrame) -> DataFrame:
    """Spans of the windows that several documents hold: ``doc_id, start, end, other_id``."""
    holders = stored(windows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                     .where("first_id != last_id"), "shared-windows")
    return windows.join(holders, "key").select(
        "doc_id", F.col("place").alias("start"), (F.col("place") + MIN_WORDS).alias("end"),
        F.when(F.col("doc_id") == F.col("first_id"), F.col("last_id")).otherwise(F.col("first_id")).alias("other_id"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that occur in another document too.

    Returns ``doc_id, start_word, end_word, n_words, other_id, cuts``: one row per stretch of
    a document that is covered by such passages, and a document that shares a part of it.
    ``cuts`` lists the spans to remove, ``start_word, end_word, keep_id``: those that a
    document with a smaller id holds too.  So the first holder keeps a passage, and when all
    cuts are made, every removed word still stands in a document with a smaller id.
    Words are separated by white space and must match exactly.  Null, empty and short
    texts share nothing.  Rows with a null ``doc_id`` are ignored, and repeats within one
    document do not count.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    kept = stored(suffixes(docs), "suffixes")
    repeated = stored(
        kept.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id != last_id").select("key", (F.col("n") > NEIGHBOURS + 1).alias("common")), "repeated-keys")
    # Stored keys before the join, and rows dealt out by document after it, let Spark split
    # a key that is very common.
    shared = kept.join(repeated, "key").repartition("doc_id")
    around = stored(with_surroundings(docs, shared), "suffix-surroundings")
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = around.where("right is not null").repartitionByRange(tasks, "key").sortWithinPartitions("key", "right")
    compared = ranged.mapInArrow(compare_neighbours, f"doc_id {_id_type(docs)}, start int, end int, other_id {_id_type(docs)}")
    windows = around.where("right is null").select("key", "doc_id", "place")
    spans = compared.unionByName(shared_windows(windows)).repartition("doc_id")

    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before, so_far = (order.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    copied = F.col("keep_id").isNotNull()
    opens = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    cut_opens = copied & ((F.col("start") > F.coalesce(F.max(F.when(copied, F.col("end"))).over(before), F.lit(-1)))
                          | ~F.col("keep_id").eqNullSafe(F.lag("keep_id").over(order)))
    return (spans.groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
            .withColumn("keep_id", F.when(F.col("other_id") < F.col("doc_id"), F.col("other_id")))
            .withColumn("opens", opens.cast("int")).withColumn("cut_opens", cut_opens.cast("int"))
            .withColumn("stretch", F.sum("opens").over(so_far)).withColumn("cut", F.sum("cut_opens").over(so_far))
            .groupBy("doc_id", "stretch", "cut")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"),
                 F.min(F.when(copied, F.col("start"))).alias("start_word"), F.max(F.when(copied, F.col("end"))).alias("end_word"),
                 F.min("keep_id").alias("keep_id"))
            .groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other_id").alias("other_id"),
                 F.sort_array(F.collect_list(F.when(copied, F.struct("start_word", "end_word", "keep_id")))).alias("cuts"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id", "cuts"))


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
