"""Delimited-text feeds bound by header name.

Files of one feed may order their columns differently, and the product feed
may spell ``id``/``name`` as ``productId``/``product``.  Spark's CSV reader
binds columns by position, so files are grouped by their header line (read
from the file system, one short read per file) and each group is read with
its own column order.  Every value is read as text (no inference, so leading
zeros and blanks survive) and cast by name to the feed's type; amounts go
straight from text to decimal, never through a binary float.  Quoted fields
may hold commas, doubled quotes and line breaks.

Files are read as lines, a large one by many tasks.  A line end closes a record
if the number of quotes before it is even; only the lines of records that hold
line ends are brought together.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.sequence import running_sum
from emporium.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED

PRODUCT_ALIASES = {"productId": "id", "product": "name"}
LINE_END = "\r\n"
FORMAT = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class MissingColumns(ValueError):
    """A file's header lacks columns the feed requires."""


def _list_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(root).isFile():
        return [root.toString()]
    files = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and status.getLen() > 0:
            files.append(status.getPath().toString())
    return sorted(files)


def _header(spark: SparkSession, file: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(file)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return next(csv.reader(io.StringIO(line.lstrip("﻿"))))


def split_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of delimited files as text (column ``value``), without the header lines.

    Each part of a file that one task reads is a block.  Counting quotes per
    block tells whether a block begins inside quotes.
    """
    lines = spark.read.option("lineSep", LINE_END).text(files).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), (F.length("value") - F.length(F.translate("value", '"', ""))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("_quotes")).select(
        "file", "block", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file", "block").orderBy("at")
    lines = lines.withColumns({"n": F.row_number().over(within), "until": F.sum("quotes").over(within)}).join(
        blocks, ["file", "block"]).withColumn("until", F.col("before") + F.col("until"))
    lines = lines.where("block > 0 or n > 1").withColumns({
        "starts": (F.col("until") - F.col("quotes") + 1) % 2, "ends": (F.col("until") + 1) % 2})
    whole = (F.col("starts") == 1) & (F.col("ends") == 1)
    numbered = running_sum(lines.where(~whole), "file", ["block", "n"], "starts", "record")
    pieces = F.array_sort(F.collect_list(F.struct("block", "n", "value")))
    joined = numbered.groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), LINE_END).alias("value"))
    return lines.where(whole & (F.col("value") != "")).select("value").unionByName(joined.select("value"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   aliases: dict[str, str] | None = None) -> DataFrame:
    """Read every file below ``path`` by header name into ``schema``'s columns and types."""
    aliases = aliases or {}
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in _list_files(spark, path):
        header = tuple(aliases.get(c, c) for c in _header(spark, file))
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise MissingColumns(f"{file}: header lacks {missing}")
        groups.setdefault(header, []).append(file)
    parts = []
    for header, files in groups.items():
        columns = F.from_csv("value", F.lit(", ".join(f"_c{i} string" for i in range(len(header)))), FORMAT)
        raw = split_records(spark, files).select(columns.alias("r"))
        named = raw.select(*[F.col(f"r._c{i}").alias(name) for i, name in enumerate(header)])
        parts.append(named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, CUSTOMER_FEED)


def read_product_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, PRODUCT_FEED, PRODUCT_ALIASES)


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, ORDER_FEED)


def write_delimited(df: DataFrame, path: str, header_names: dict[str, str] | None = None) -> None:
    """Write ``df`` as CSV in the feed format: header, CRLF, quotes doubled, null and empty text as an empty cell."""
    header_names = header_names or {}

    def cell(value: F.Column) -> F.Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike('[,"\\r\\n]'), quoted).otherwise(value), F.lit(""))

    record = F.concat_ws(",", *[cell(
        F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") if f.dataType.typeName().startswith("timestamp")
        else F.col(f.name).cast("string")) for f in df.schema.fields])
    header = ",".join(header_names.get(c, c) for c in df.columns)
    # The low 33 bits of this id count the rows of a partition, each of which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(first, F.concat(F.lit(header + LINE_END), record)).otherwise(record).alias("value")).write.mode(
        "overwrite").option("lineSep", LINE_END).text(path)
