"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Only vectors with equal labels are compared.  Each belongs to the cell of its nearest
centre, and visits other cells whose border is so close that a near duplicate may lie
behind it.  A cell is cut into blocks, and every pair of blocks is one matrix product in a
task of its own, so no cell is too large for one task.

Large groups of near duplicates draw a centre to themselves.  Vectors within half the
allowed angle of their centre, its core, are all near duplicates of each other, which the
triangle inequality proves without a product.  Vectors more than one and a half times the angle
away cannot be near duplicates of the core and skip it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import read_table, stored
from candlewick.llm.graph import components
from candlewick.llm.vectors import finite, matrix, of_common_length

MIN_COSINE = 0.93
CELL_SIZE = 2000  # vectors of one label that a cell should hold
MOST_CELLS = 4096  # keeps the centres small enough to send to every task
SAMPLE = 50_000  # vectors that the centres are fitted on
BORDER = 0.12  # distance from a cell's border up to which a vector visits it
BLOCK = 1000
ROUNDING = 1e-9  # keeps proofs by angle on the safe side


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest entry first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that each are the mean direction of their vectors."""
    draw = np.random.default_rng(1)
    centres = sample[draw.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1)
                                  for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def placed(vectors: DataFrame, centres: np.ndarray, min_cosine: float, border: float) -> DataFrame:
    """A row for each cell that a vector belongs to or visits, with the vector at length 1.

    ``zone`` is ``core`` or ``near`` by the angle to the centre, else ``far``.  A vector only
    visits cells with smaller numbers than its own, so two vectors never meet twice.
    """
    angle = math.acos(min_cosine)
    core, near = math.cos(angle / 2) + ROUNDING, math.cos(min(1.5 * angle, math.pi)) - ROUNDING
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 512 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = unit(matrix(batch["vector"]))
            cosines = points @ centres.T
            own = cosines.argmax(axis=1)
            best = cosines[np.arange(len(own)), own]
            gap = gaps[own] if gaps is not None else np.sqrt(np.maximum(2 - 2 * centres[own] @ centres.T, 0))
            inside = (best[:, None] - cosines <= border * gap) & (np.arange(len(centres)) < own[:, None])
            inside[np.arange(len(own)), own] = True
            row, cell = np.nonzero(inside)
            at_home = cell == own[row]
            cosine = cosines[row, cell]
            zone = np.where(at_home & (cosine >= core), "core", np.where(cosine >= near, "near", "far"))
            flat = pa.array(points[row].ravel())
            yield pa.RecordBatch.from_pydict({
                "label": batch["label"].take(pa.array(row)), "node": batch["node"].take(pa.array(row)),
                "copies": batch["copies"].take(pa.array(row)), "cell": pa.array(cell.astype(np.int32)),
                "at_home": pa.array(at_home), "zone": pa.array(zone.astype(object), pa.string()),
                "point": pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * points.shape[1], flat)})

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "node", "copies", "vector").mapInArrow(
        run, f"label {label}, node long, copies long, cell int, at_home boolean, zone string, point array<double>")


def meetings(places: DataFrame, sizes: DataFrame) -> DataFrame:
    """``places`` repeated for every pair of blocks ``(p, q)`` in which a vector is compared.

    Outside the core, all blocks of a cell meet each other.  Blocks of the core meet only
    those of near vectors.
    """
    def blocks(count: str):
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def block(count: str):
        return F.pmod(F.xxhash64("node"), F.greatest(blocks(count), F.lit(1))).cast("int")

    def pairs(count: str, pair):
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), blocks(count) - 1), pair)).otherwise(F.array())

    def pair(p, q, with_core: bool):
        return F.struct(p.cast("int").alias("p"), q.cast("int").alias("q"), F.lit(with_core).alias("with_core"))

    others = pairs("n_other", lambda k: pair(F.least(k, block("n_other")), F.greatest(k, block("n_other")), False))
    beside_core = pairs("n_core", lambda k: pair(k, block("n_near"), True))
    beside_near = pairs("n_near", lambda k: pair(block("n_core"), k, True))
    met = (F.when(F.col("zone") == "core", beside_near).when(F.col("zone") == "near", F.concat(others, beside_core))
           .otherwise(others))
    return places.join(sizes, ["label", "cell"]).withColumn("block", block("n_other")).withColumn(
        "meeting", F.explode(met)).select("label", "cell", "meeting.*", "block", "node", "copies", "at_home", "zone", "point")


def compare(group: pa.Table, min_cosine: float) -> pa.Table:
    """The links within one pair of blocks: per linked vector its number of partners, copies
    counted each, and one vector that it is connected with."""
    points, nodes = matrix(group["point"]), group["node"].to_numpy()
    copies, at_home = group["copies"].to_numpy(), group["at_home"].to_numpy()
    linked = points @ points.T >= min_cosine
    linked &= at_home[:, None] | at_home  # two visitors meet in another cell
    p, q = group["p"][0].as_py(), group["q"][0].as_py()
    if group["with_core"][0].as_py():
        side = group["zone"].to_numpy() == "core"
        linked &= side[:, None] != side
    elif p != q:
        side = group["block"].to_numpy() == p
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    rows = np.flatnonzero(linked.any(axis=1))
    linked, nodes = linked[np.ix_(rows, rows)], nodes[rows]
    first = np.arange(len(rows))
    while len(rows):  # every vector takes over the first one that its partners know of
        known = np.minimum(np.where(linked, first, len(rows)).min(axis=1), first)
        known = known[known]
        if (known == first).all():
            break
        first = known
    return pa.table({"node": nodes, "links": linked @ copies[rows], "other": nodes[first]},
                    schema=pa.schema([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())]))


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_size: int = CELL_SIZE,
                    border: float = BORDER) -> DataFrame:
    """Group ``vectors(vec_id, label, vector)``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``min_cosine``.  ``n_links`` counts a vector's partners, ``component_id`` is the smallest
    id that links reach, and the row with that id is kept.  No link is wrong.  With
    ``border = sin(acos(min_cosine))`` none is missed either; the smaller default misses those
    that cross a border almost at a right angle, far below one in a hundred.

    Rows without a label, and vectors that are null, zero or of another length than most,
    have no links and stay.  Null ids are grouped like others but name a group only if it
    has no other ids.  Every input row gives one output row; other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "vector")
    usable = of_common_length(rows.where("label is not null and exists(vector, x -> x != 0)"), "vector")
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    if largest is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = matrix(distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"])
    centres = fit_centres(unit(sample), min(MOST_CELLS, math.ceil(largest / cell_size)))

    places = stored(placed(distinct, centres, min_cosine, border), "vector-cells")
    core = F.col("zone") == "core"
    sizes = places.groupBy("label", "cell").agg(
        F.count_if(core).alias("n_core"), F.count_if(~core).alias("n_other"), F.count_if(F.col("zone") == "near").alias("n_near"),
        F.sum(F.when(core, F.col("copies"))).alias("core_copies"), F.min(F.when(core, F.col("node"))).alias("core_node"))
    found = meetings(places, sizes).groupBy("label", "cell", "p", "q", "with_core").applyInArrow(
        lambda group: compare(group, min_cosine), "node long, links long, other long")
    in_core = places.where(core).join(sizes, ["label", "cell"]).select(
        "node", (F.col("core_copies") - F.col("copies")).alias("links"), F.col("core_node").alias("other"))
    links = stored(found.unionByName(in_core), "vector-links")

    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = (distinct.select("label", "vector", "first_id", "copies", "node")
               .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = counted.join(counted.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, compared within their labels."""
    table = read_table(spark, tables_dir, "embeddings")
    return near_duplicates(table.select("vec_id", "label", finite(F.col("embedding")).alias("vector")))
