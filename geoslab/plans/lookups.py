"""Dimension tables every report joins to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.functions.attributes import area_type, estate_flag, island_of


def province_lookup(districts: DataFrame) -> DataFrame:
    """prov_code -> (prov, island).

    prov is the spelling most districts of the code carry, ties to the
    smallest name.  One row per province code, so the table is bounded by the
    code domain (two-digit codes) and safe to broadcast.
    """
    counts = districts.groupBy("prov_code", "prov").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("prov_code").orderBy(F.desc("n"), F.asc("prov"))
    return (counts.withColumn("rk", F.row_number().over(w)).filter("rk = 1")
            .select(F.col("prov_code").cast("int").alias("prov_code"), "prov",
                    island_of(F.col("prov_code")).alias("island")))


def join_lookup(df: DataFrame, lookup: DataFrame, code_col: str, cols=("prov", "island")) -> DataFrame:
    """Left join on a province code; a code absent from the lookup gives nulls."""
    right = lookup.select(F.col("prov_code").alias("_lk_code"), *cols)
    return (df.join(right, F.col(code_col).eqNullSafe(F.col("_lk_code")), "left")
            .drop("_lk_code"))


def classify_zones(zones: DataFrame) -> DataFrame:
    """Estate flag of the backcast and area type of the share report."""
    return zones.select("zone_id", "snapshot_year",
                        estate_flag(F.col("func_code")).alias("in_estate"),
                        area_type(F.col("func_code")).alias("area_type"))


def district_name_conflicts(districts: DataFrame) -> DataFrame:
    """Province codes whose districts spell the province name several ways."""
    return (districts.groupBy("prov_code")
            .agg(F.array_sort(F.collect_set("prov")).alias("names"),
                 F.count(F.lit(1)).alias("n_districts"))
            .filter(F.size("names") > 1)
            .select(F.col("prov_code").cast("int").alias("prov_code"), "names", "n_districts"))
