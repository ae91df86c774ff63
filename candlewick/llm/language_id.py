"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with the counts of the
bytes that followed.  A text's code length under a language is the sum over its bytes: a
byte seen after the longest context costs its share there, otherwise the coder pays the
context's escape and tries the next shorter one, down to 8 bits for a byte never seen.
The statistics stay frozen while a text is scored, so code lengths are exact sums, and
the language with the shortest code wins.

The trees come from a bounded number of labelled documents per language.  Scoring reads
every text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import held_out, read_table, text_batches

ORDER = 3
DOCS_PER_LANGUAGE = 2000
BATCH_BYTES = 4 << 20
UNKNOWN = "und"


def prepared(text: str) -> bytes:
    """The bytes that are coded: lower-cased text, after a start-of-text context."""
    return b"\n" * ORDER + text.lower().encode("utf-8")


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """Every byte with the ``order`` bytes before it, as one number; the first ``ORDER`` bytes only give context."""
    shifted = [data[ORDER - k:len(data) - k].astype(np.uint64) << np.uint64(8 * k) for k in range(order + 1)]
    return reduce(np.bitwise_or, shifted)


class ContextTrees:
    """Code lengths in bits of every known byte in context, for each language."""

    def __init__(self, counts: list[tuple[str, int, int, int]]):
        """``counts`` holds rows of language, context length, gram and count."""
        self.languages = sorted({row[0] for row in counts})
        column = {lang: k for k, lang in enumerate(self.languages)}
        self.keys, self.bits, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            rows = [r for r in counts if r[1] == order]
            gram = np.array([r[2] for r in rows], np.uint64)
            keys, at = np.unique(gram, return_inverse=True)
            seen = np.zeros((len(keys), len(self.languages)))
            seen[at, [column[r[0]] for r in rows]] = [r[3] for r in rows]
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            self.contexts.append(contexts)
            # A context that a language never saw costs nothing to leave.
            self.escapes.append(np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0))
            lower = self._lower(keys, order)
            self.keys.append(keys)
            self.bits.append(np.where(seen > 0, np.log2(np.maximum((total + kinds)[at], 1) / np.maximum(seen, 1)), lower))

    def _lower(self, gram: np.ndarray, order: int) -> np.ndarray:
        """Cost of grams that do not occur at ``order``: the escape plus the next shorter context."""
        out = np.zeros((len(gram), len(self.languages)))
        where, known = _find(self.contexts[order], gram >> np.uint64(8))
        out[known] = self.escapes[order][where[known]]
        if order == 0:
            return out + 8
        return out + self.cost(gram & np.uint64((1 << 8 * order) - 1), order - 1)

    def cost(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for each gram (row) in each language (column)."""
        where, known = _find(self.keys[order], gram)
        out = np.empty((len(gram), len(self.languages)))
        out[known] = self.bits[order][where[known]]
        if not known.all():
            out[~known] = self._lower(gram[~known], order)
        return out

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Exact code length in bits of each text (row) in each language (column)."""
        coded = [prepared(t) for t in texts]
        sizes = np.array([len(c) for c in coded])
        data = np.frombuffer(b"".join(coded), np.uint8)
        number = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
        inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER
        pairs = np.sort((number[ORDER:] << np.uint64(32) | grams(data, ORDER))[inside[ORDER:]])
        out = np.zeros((len(texts), len(self.languages)))
        if len(pairs):
            edge = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
            times = np.diff(np.append(edge, len(pairs)))
            bits = self.cost(pairs[edge] & np.uint64(0xFFFFFFFF)) * times[:, None]
            doc = (pairs[edge] >> np.uint64(32)).astype(np.int64)
            begin = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
            out[doc[begin]] = np.add.reduceat(bits, begin, axis=0)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    where = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return where, keys[where] == wanted


def learn(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Count byte contexts over about ``docs_per_language`` documents of each language.

    Only documents outside the held-out fold with a text and a ``lang`` are used.  They are
    picked by a hash of their id, so the bound holds for any corpus size and the choice
    repeats.  Grams seen once in a language are left to shorter contexts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(sizes), "lang").where(share * F.col("count") < docs_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in text_batches(batches, BATCH_BYTES):
            langs = np.array(table["lang"].to_pylist(), object)
            texts = np.array(table["text"].to_pylist(), object)
            for lang in sorted(set(langs)):
                data = np.frombuffer(b"".join(map(prepared, texts[langs == lang])), np.uint8)
                for order in range(ORDER + 1):
                    values, times = np.unique(grams(data, order), return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(values), pa.string()),
                        "context": pa.array(np.full(len(values), order, np.int32)),
                        "gram": pa.array(values.astype(np.int64)), "n": pa.array(times.astype(np.int64))})

    counts = sample.mapInArrow(count, "lang string, context int, gram long, n long").groupBy("lang", "context", "gram").agg(
        F.sum("n").alias("n")).where("n > 1 or context = 0")
    return ContextTrees([tuple(r) for r in counts.collect()])  # bounded by the sample


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    ``score`` is the winner's share of probability among the known languages.  Texts that
    are null or hold no letter get ``und`` and 0, and so does everything if no language was
    learned.  Ties go to the language that sorts first.
    """
    held = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for table, _ in text_batches(batches, BATCH_BYTES):
            texts = [t or "" for t in table["text"].to_pylist()]
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model.languages:
                bits = model.code_lengths(texts)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                for k, text in enumerate(texts):
                    if any(map(str.isalpha, text)):
                        lang[k], score[k] = model.languages[best[k]], share[k]
            yield from pa.table({"doc_id": table["doc_id"], "lang_pred": pa.array(lang, pa.string()),
                                 "score": score}).to_batches()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with its fold."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs, learn(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
