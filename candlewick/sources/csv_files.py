"""Folders of plain CSV files with a header: many files in one Spark job, both ways.

Spark's CSV writer makes a folder of part files for every table.  People and other tools
that pick up a batch expect one file of a known name, so the lines of all files are written
at once, one part per file, and each part is then moved to its name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS, PRICE_LOADS


def quoted(cell: Column) -> Column:
    """A cell in double quotes; NULL is written as nothing at all."""
    text = F.replace(cell.cast("string"), F.lit('"'), F.lit('""'))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))


def write_csv_files(headers: DataFrame, rows: DataFrame, root: str) -> list[str]:
    """Write one CSV file per row of ``headers`` below ``root``, replacing earlier ones.

    Both tables have the columns ``file`` (relative path) and ``line``.  A file without
    ``rows`` holds its header only.  Returns the paths in order; only they pass through
    the driver, which moves each file to its name.
    """
    spark = headers.sparkSession
    files = sorted(r.file for r in headers.select("file").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(files)), "number int, file string")
    lines = headers.select("file", F.lit(0).alias("place"), "line").unionByName(
        rows.select("file", F.lit(1).alias("place"), "line"))
    staged = f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    (lines.join(numbers, "file").repartition("number").sortWithinPartitions("number", "place")
     .select("number", "line").write.partitionBy("number").text(staged))

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    store = hadoop.Path(staged).getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(store.makeQualified(hadoop.Path(staged)).toUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for number, file in enumerate(files):
        target = store.makeQualified(hadoop.Path(f"{root.rstrip('/')}/{file}"))
        store.mkdirs(target.getParent())
        for part in store.globStatus(hadoop.Path(f"{staged}/number={number}/part-*")):
            context.rename(part.getPath(), target, replace)
    store.delete(hadoop.Path(staged), True)
    return files


def folded_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def read_csv_folder(spark: SparkSession, folder: str, column_name: Callable[[Column], Column] = folded_name) -> DataFrame:
    """All CSV files below a folder as text: ``batch_file``, ``batch_date`` and the nine cells.

    Cells are found by header name, whatever its case and outer white space and whatever the
    order of columns; ``column_name`` can fold header names further.  Absent columns are NULL and others are dropped.  ``batch_file`` is the
    path below the folder and ``batch_date`` the YYYYMMDD in the file's name, NULL if there is
    none.  A folder without CSV files gives an empty table.
    """
    def files():
        return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")

    # No row has more cells than the line with the most commas allows.
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    most = files().text(folder).agg(F.max(commas)).first()[0]
    if most is None:
        return spark.createDataFrame([], PRICE_LOADS)
    cells = [f"_c{k}" for k in range(most + 1)]
    rows = files().schema(", ".join(f"{c} string" for c in cells)).csv(folder, multiLine=True, escape='"').select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"), F.array(*cells).alias("cells"))
    # Cells can hold line breaks, so one task reads a file from its start: its first row is the header.
    in_file = Window.partitionBy("path").orderBy("place")
    named = rows.select("path", "cells", F.row_number().over(in_file).alias("row"), F.first("cells").over(in_file).alias("header"))
    names = F.transform("header", column_name)
    data = named.where("row > 1").select("path", "cells", names.alias("names"))

    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/") + "/"
    below = F.substring("path", F.locate(root, F.col("path")) + len(root), F.length("path"))
    file = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    day = F.try_to_date(F.nullif(F.regexp_extract(file, r"([0-9]{8})[^/]*$", 1), F.lit("")), "yyyyMMdd")

    def cell(name: str) -> Column:
        at = F.array_position("names", name).cast("int")
        return F.when(at > 0, F.get("cells", at - 1)).alias(name)

    return data.select(file.alias("batch_file"), day.alias("batch_date"), *[cell(c) for c in BAR_COLUMNS])
