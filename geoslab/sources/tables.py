"""Readers for the three polygon layers.

Each reader returns a lazy DataFrame; Catalyst pushes the snapshot filter and
the column selection into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONES = "zone_layers"
RELEASES = "release_parcels"
DISTRICTS = "district_bounds"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_zones(spark: SparkSession, data_dir: str, snapshot: int | None = None) -> DataFrame:
    """Zoning polygons; ``snapshot`` keeps one published year."""
    df = spark.read.parquet(table_path(data_dir, ZONES))
    if snapshot is not None:
        df = df.filter(F.col("snapshot_year") == snapshot)
    return df


def read_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release layer exactly as stored, repeated rows included."""
    return spark.read.parquet(table_path(data_dir, RELEASES))


def distinct_releases(rows: DataFrame) -> DataFrame:
    """One row per release_id.

    Rows sharing a release_id are copies of one another (the layer is
    appended from overlapping regional extracts), so any copy will do.
    """
    return rows.dropDuplicates(["release_id"])


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_releases(read_release_rows(spark, data_dir))


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, DISTRICTS))
