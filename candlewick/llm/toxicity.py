"""Toxicity scores from boosted trees over a few dense features, with isotonic calibration.

A lexicon of abusive words is learned from labelled documents: words that appear in far more
toxic texts than in others.  Each text is then described by how densely lexicon words
occur, how close they are to a second-person word, and by its rates of capitals,
punctuation and disguised spelling.  Spark ML's gradient-boosted trees score the features,
and an isotonic regression on documents that the trees did not see turns the scores into
probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import held_out, labelled_sample, read_table, stored

PER_CLASS = 4000
LEXICON_SIZE = 500
FLAG_AT = 0.3
FEATURES = ["hits", "density", "mean_odds", "top_odds", "near_person", "person_rate", "capitals", "marks", "shouts",
            "disguised", "disguised_hits", "log_words"]

# Second-person words of the larger European languages.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine deiner ihr euch euer sie tu te toi ton ta
tes vous votre vos tú ti tus usted ustedes vosotros""".split())
# Signs that often stand in for a letter, and the letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_EDGES = "\"'.,;:!?()[]{}<>*_-–—…«»„“”"
_LETTER_AND_SIGN = re.compile(r"[^\W\d_][\d@$!*._-]+[^\W\d_]")
_CACHE = 500_000


def plain_word(token: str) -> tuple[str, bool]:
    """A lower-cased word without edge punctuation and disguises, and whether it had any."""
    word = token.strip(_EDGES)
    if not _LETTER_AND_SIGN.search(word):
        return word, False
    return re.sub(r"[\W\d_]", "", word.translate(DISGUISES)), True


class Lookup(dict):
    """Maps a token to (lexicon weight, is second person, is disguised), worked out once per
    token; it starts afresh when it has grown too large."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str) -> tuple[float, bool, bool]:
        if len(self) > _CACHE:
            self.clear()
        word, disguised = plain_word(token)
        self[token] = found = (self.lexicon.get(word, 0.0), word in SECOND_PERSON, disguised)
        return found


def describe(text: str | None, lookup: Lookup) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; an empty text has only zeros."""
    text = text or ""
    tokens = text.lower().split()
    if not tokens:
        return [0.0] * len(FEATURES)
    distinct = {t: lookup[t] for t in set(tokens)}
    special = {t for t, found in distinct.items() if found != (0.0, False, False)}
    places = [(k, distinct[t]) for k, t in enumerate(tokens) if t in special] if special else []
    weights = np.array([found[0] for _, found in places])
    hits = np.array([k for k, found in places if found[0]])
    persons = np.array([k for k, found in places if found[1]])
    near = 0.0
    if len(hits) and len(persons):
        after = np.searchsorted(persons, hits)
        gap = np.minimum(np.abs(persons[np.minimum(after, len(persons) - 1)] - hits),
                         np.abs(hits - persons[np.maximum(after - 1, 0)]))
        near = float((1 / (1 + gap)).max())
    data = np.bincount(np.frombuffer(text.encode("utf-8"), np.uint8), minlength=256)
    letters = max(1, int(data[65:91].sum() + data[97:123].sum()))
    n = len(tokens)
    return [float(len(hits)), len(hits) / n, float(weights.sum()) / n, float(weights.max(initial=0)), near,
            len(persons) / n, data[65:91].sum() / letters, (data[33:48].sum() + data[58:65].sum()) / len(text),
            data[33] / n, sum(found[2] for _, found in places) / n,
            float(sum(found[2] and found[0] > 0 for _, found in places)), math.log1p(n)]


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds, from ``text, label`` rows.

    A word counts once per text.  It enters if it is in one toxic text of a hundred, and in
    three at least, with odds ten times above the average word's.  So rare words that copies
    of one toxic text share stay out.  The ``size`` surest words are kept.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, y) for text, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist())
                    for w in {plain_word(t)[0] for t in (text or "").lower().split()} if w]
            yield pa.RecordBatch.from_pydict({"word": pa.array([r[0] for r in rows], pa.string()),
                                              "label": pa.array([r[1] for r in rows], pa.int32())})

    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    words = (sample.select("text", "label").mapInArrow(distinct, "word string, label int").groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .where(F.col("toxic") >= max(3, totals[1] / 100)).withColumn("odds", odds).where(F.col("odds") > math.log(10)))
    best = words.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "word").limit(size)
    return {r.word: r.odds for r in best.collect()}


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """All columns of ``docs`` but ``text``, and the features of each text."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(lexicon)
        for batch in batches:
            rows = np.array([describe(t.as_py(), lookup) for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), *(pa.array(column) for column in rows.T)],
                [*(f.name for f in kept), *FEATURES])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{n} double" for n in FEATURES)])
    return docs.select(*(f.name for f in kept), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def learn(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS
          ) -> tuple[dict[str, float], GBTClassificationModel | None, IsotonicRegressionModel | None]:
    """Lexicon, trees and calibration from at most ``per_class`` labelled documents a class.

    Held-out documents never enter.  Without labelled documents of both classes there are
    no trees and no calibration.
    """
    spark = docs.sparkSession
    picked = F.broadcast(labelled_sample(labels, "toxic", per_class))
    sample = stored(docs.select("doc_id", "text").join(picked, "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    table = features(sample, lexicon).toPandas().sort_values(["doc_id"])  # bounded by per_class
    if table["label"].nunique() < 2:
        return lexicon, None, None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(pd.DataFrame(table)).coalesce(1)).withColumn("check", F.crc32(
            F.concat(F.lit("c"), F.col("doc_id")).cast("binary")) % 3 == 0).cache()
    fit, check = rows.where("not check"), rows.where("check")
    if check.select("label").distinct().count() < 2 or fit.select("label").distinct().count() < 2:
        fit = check = rows
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=20, stepSize=0.2, seed=3).fit(fit)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(
        trees.transform(check).withColumn("raw", vector_to_array("probability")[1]).select(
            "raw", F.col("label").cast("double").alias("label"), "weight"))
    rows.unpersist()
    return lexicon, trees, calibration


def score(docs: DataFrame, lexicon: dict[str, float], trees: GBTClassificationModel | None,
          calibration: IsotonicRegressionModel | None) -> DataFrame:
    """``doc_id, score`` for every document: the probability that it is toxic.

    Null and empty texts are scored by the same trees, with all features zero.  Without
    trees every score is 0.
    """
    described = features(docs.select("doc_id", "text"), lexicon)
    if trees is None:
        return described.select("doc_id", F.lit(0.0).alias("score"))
    raw = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)).select(
        "doc_id", vector_to_array("probability")[1].alias("raw"))
    # Calibration is a step function; a trace of the tree score keeps the order within a step.
    return calibration.transform(raw).select(
        "doc_id", (F.col("prediction") * 0.999 + F.col("raw") * 0.001).alias("score"))


def toxicity_report(spark: SparkSession, tables_dir: str, flag_at: float = FLAG_AT) -> DataFrame:
    """Toxicity score and verdict of every document, with its fold."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs, *learn(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= flag_at).cast("int").alias("predicted"))
