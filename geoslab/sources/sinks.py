"""Writers for reports and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def write_report_csv(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Spreadsheet-friendly CSV: UTF-8 with a byte-order mark, a header,
    ``NA`` for nulls and RFC 4180 quoting (inner quotes doubled).

    The byte-order mark is carried by the first header field, so the file
    starts with it.  A report of one row per province and year is small, and
    one task writes it as one file; with ``one_file`` off, each task writes its own.
    """
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    ((out.coalesce(1) if one_file else out).write.mode("overwrite")
     .option("header", True).option("nullValue", "NA").option("emptyValue", "")
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report_csv` back with its types."""
    raw = (spark.read.option("header", True).option("nullValue", "NA").option("quote", '"')
           .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8")
           .schema(schema).csv(path))
    return raw


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write a layer as Parquet; a rerun replaces it (or only its partitions)."""
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
