"""Helpers shared by the text operators: table reading, durable intermediates, label folds."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import fresh_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``, to be read in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers at most 500 rows or 4 MB at a time, for this session.

    Spark's defaults of 10,000 rows and 64 MB suit narrow rows; as many documents take tens
    of megabytes in every worker, and more when some are very long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    The plan above starts from files that every executor can read, so a lost executor
    costs a re-read and never a recomputation that might come out differently.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(labels: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled documents of each class: ``doc_id, label, weight``.

    Held-out documents never enter.  Rows are chosen by a hash of the id, so the choice
    is the same on every run.  A document labelled twice counts once, with its larger
    label.  ``weight`` restores the share of the class among all labelled documents.  The
    result has at most ``2 * per_class`` rows and is safe to broadcast.
    """
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label")))
    sizes = rows.groupBy("label").agg(F.count("*").alias("n"))
    picks = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return picks[0].unionByName(picks[1]).join(F.broadcast(sizes), "label").select(
        "doc_id", "label", F.greatest(F.col("n") / per_class, F.lit(1.0)).alias("weight"))


def text_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, int]]:
    """Join incoming batches into tables of about ``size`` bytes of data, each with its
    number in the task; one longer text makes a larger table of its own."""
    held, nbytes, number = [], 0, 0
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = batch.num_rows - start
            while rows > 1 and batch.slice(start, rows).nbytes > size:
                rows = (rows + 1) // 2
            piece = batch.slice(start, rows)
            held.append(piece)
            nbytes += piece.nbytes
            start += rows
            if nbytes >= size:
                yield pa.Table.from_batches(held).combine_chunks(), number
                held, nbytes, number = [], 0, number + 1
    if held:
        yield pa.Table.from_batches(held).combine_chunks(), number


def pack(table: pa.Table, level: int = 3) -> bytes:
    """A compressed Arrow stream of ``table``, for moving many small values as one."""
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue()


def unpack(data: bytes) -> pa.Table:
    with pa.ipc.open_stream(data) as reader:
        return reader.read_all()
