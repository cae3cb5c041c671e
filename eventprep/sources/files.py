"""Files: declared-schema reads that fail loudly, and quarantine writes."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventprep.errors import EmptyInputError, MissingInputError, PublishError


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    require_rows: bool = True,
) -> DataFrame:
    """Read ``path`` with a declared schema (no inference), failing on a missing or empty input.

    CSV files are read by their header lines: each file's columns are matched by
    name, in any order, and columns that were not declared are left out.  A file that
    lacks a declared column raises.  The emptiness test reads at most one row.
    """
    try:
        if fmt == "csv" and str((options or {}).get("header", True)).lower() == "true":
            df = _read_csv(spark, path, schema, options or {})
        else:
            df = spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
    except AnalysisException as exc:
        raise MissingInputError(f"cannot read {fmt} input {path}: {exc}") from exc
    if require_rows:
        try:
            empty = df.isEmpty()
        except Exception as exc:
            raise MissingInputError(f"cannot read {fmt} input {path}: {exc}") from exc
        if empty:
            raise EmptyInputError(f"input {path} holds no rows")
    return df


def _header(spark: SparkSession, file: str, options: dict[str, str]) -> tuple[str, ...]:
    """Column names in the first line of a CSV file; none for an empty file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
    try:
        source = codec.createInputStream(stream) if codec is not None else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, options.get("encoding", "UTF-8"))).readLine()
    finally:
        stream.close()
    delimiter = options.get("sep", options.get("delimiter", ","))
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")], delimiter=delimiter), ()))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """Files grouped by their headers, each group read in its own column order."""
    given = {"header": "true", "enforceSchema": "false", **options}
    orders: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        name = unquote(file)
        if names := _header(spark, name, options):
            if missing := [c for c in schema.names if c not in names]:
                raise MissingInputError(f"csv input {name} lacks the columns {missing}")
            orders.setdefault(names, []).append(name)
    groups = []
    for names, files in orders.items():
        found = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in names])
        groups.append(spark.read.schema(found).options(**given).csv(files).select(*schema.names))
    return reduce(DataFrame.union, groups) if groups else spark.createDataFrame([], schema)


#: Options for text that must come back exactly as it was: spaces, quotes and line breaks included.
EXACT_CSV = {
    "multiLine": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_deliveries(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV deliveries whose files may differ in column order into one table of text.

    Values are kept exactly, but an empty one is NULL, whether it was quoted or not.
    """
    rows = read_declared(spark, path, schema, "csv", EXACT_CSV)
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in schema.names])


def write_files(df: DataFrame, path: str, fmt: str = "orc", mode: str = "append") -> None:
    """Write a batch DataFrame as files, raising :class:`PublishError` with the cause."""
    try:
        df.write.format(fmt).mode(mode).save(path)
    except Exception as exc:
        raise PublishError(f"writing {fmt} files to {path} failed: {exc}") from exc


def read_output(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a folder this package wrote, with its schema; a folder never created reads as empty.

    A streaming query that found nothing to process never creates its output
    folder, and a sink folder may hold only its commit log, so the schema is
    never inferred from the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, so a stream can watch it before the first file lands."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
