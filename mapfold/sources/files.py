"""Reading and writing files: Parquet tables, plain text lines and delimited text.

Text and delimited inputs are always read with a declared schema; nothing is
inferred, so a scan never needs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# ISO-8601 UTC with microseconds, e.g. 2026-03-04T10:22:31.123456Z.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_records(spark: SparkSession, path: str, format: str = "parquet", schema: StructType | str | None = None,
                 **options: str) -> DataFrame:
    """Loads text lines, delimited records or Parquet; text formats need ``schema``.

    A delimited record that does not fit the schema fails the load, whichever columns are used.
    """
    if format == "csv":
        options = {"mode": "FAILFAST", "enforceSchema": "false"} | options
    reader = spark.read.options(**options)
    if format in ("csv", "text", "json") and schema is None:
        raise ValueError(f"reading {format} needs a declared schema")
    if schema is not None:
        reader = reader.schema(schema)
    loaded = reader.format(format).load(path)
    return _every_column_parsed(loaded) if format == "csv" and options["mode"].upper() == "FAILFAST" else loaded


def _every_column_parsed(df: DataFrame) -> DataFrame:
    """The same rows behind a condition that always holds but needs every column.

    Spark parses only the columns in use, so a bad value in another one would go unnoticed.
    """
    return df.where(F.xxhash64(*df.columns) >= F.lit(-(2**63)))


def text_schema(column: str = "line") -> StructType:
    """The one-column schema of a plain text file: one string per line."""
    return StructType([StructField(column, StringType(), True)])


def read_text_lines(spark: SparkSession, path: str, column: str = "line", line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files at ``path``.

    Lines end at ``line_sep`` only (LF by default), so a carriage return inside
    or at the end of a line stays part of it.
    """
    return spark.read.schema(text_schema(column)).option("lineSep", line_sep).text(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists", line_sep: str = "\n") -> None:
    """Writes one column as UTF-8 text, one line per row ending in ``line_sep``."""
    df.select(column).write.mode(mode).option("lineSep", line_sep).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
                   sep: str = ",", timestamp_format: str = ISO_MICROS) -> DataFrame:
    """Delimited text read with a declared schema; any record that does not fit fails the load.

    The header line, when present, must name the declared columns in order.
    Empty fields are NULL.
    """
    return _every_column_parsed(
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("sep", sep)
        .option("nullValue", "")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .option("multiLine", "false")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True, sep: str = ",",
                    timestamp_format: str = ISO_MICROS) -> None:
    """Writes delimited UTF-8 text with a header, NULL as an empty field, timestamps in UTC."""
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("nullValue", "")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .csv(path)
    )


def write_files(df: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Saves a result as files; nothing is replaced unless ``mode`` asks for it."""
    writer = df.write.mode(mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
