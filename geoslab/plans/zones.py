"""Zone-map reports that need no overlay: areas per function, decree
summaries and the estate share of the 2019 map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslab.functions import attributes as A
from geoslab.functions.geometry import GEOM_DDL, area_ha
from geoslab.plans.lookups import join_lookup
from geoslab.sources.shapefile import read_shapefiles

# Hectares are m^2 / 10,000.  The decree report once divided by 100,000;
# ``divisor`` reproduces that when comparing with old outputs.
M2_PER_HA = 10000.0


ZONE_SCHEMA = ("zone_id bigint, snapshot_year int, func_code int, prov_code int, decree_no string, "
               f"decree_date date, remark string, geom {GEOM_DDL}")


def load_zone_shapefile(spark: SparkSession, path: str) -> DataFrame:
    """The zone layer from all shapefile sets under ``path``, with each zone's polygons, holes and area."""
    zones = read_shapefiles(spark, path, ZONE_SCHEMA)
    return zones.select(*[c for c in zones.columns if c != "geom"], F.size("geom").alias("n_polygons"),
                        F.aggregate("geom", F.lit(0), lambda n, polygon: n + F.size(polygon) - 1).alias("n_holes"),
                        area_ha(F.col("geom")).alias("area_ha"), "geom")


def zone_area(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", "snapshot_year", area_ha(F.col("geom")).alias("area_ha"))


def zone_area_by_function(zones: DataFrame) -> DataFrame:
    return (zones.groupBy("snapshot_year", A.remap_province(F.col("prov_code")).alias("prov_code"), "func_code")
            .agg(F.count(F.lit(1)).alias("n_zones"), F.sum(area_ha(F.col("geom"))).alias("area_ha")))


def decree_summary(zones: DataFrame, lookup: DataFrame, divisor: float = M2_PER_HA) -> DataFrame:
    """Area of the zones per province, decree number, decree date and remark.

    Aggregates first and joins the small lookup afterwards, so the join sees
    one row per group instead of one per zone.
    """
    scale = M2_PER_HA / divisor
    agg = (zones.groupBy(A.remap_province(F.col("prov_code")).alias("prov_code"),
                         "decree_no", "decree_date", "remark")
           .agg((F.sum(area_ha(F.col("geom"))) * F.lit(scale)).alias("area_ha")))
    return (join_lookup(agg, lookup, "prov_code")
            .select("prov_code", "decree_no", "decree_date", "remark", "area_ha", "prov", "island",
                    F.year("decree_date").alias("year")))


def decree_count_approx(zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct decree numbers per province (HyperLogLog++)."""
    return (zones.groupBy(A.remap_province(F.col("prov_code")).alias("prov_code"))
            .agg(F.approx_count_distinct("decree_no", rsd).alias("n_decrees")))


def estate_area_by_province(zones: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estate ('KH') and other-use ('APL') hectares of a zone map per province."""
    z = zones.select(A.remap_province(F.col("prov_code")).alias("code"),
                     A.area_type(F.col("func_code")).alias("area_type"),
                     area_ha(F.col("geom")).alias("a")).filter(F.col("area_type").isNotNull())
    per_code = z.groupBy("code").agg(
        F.sum(F.when(F.col("area_type") == "KH", F.col("a")).otherwise(0.0)).alias("estate_ha"),
        F.sum(F.when(F.col("area_type") == "APL", F.col("a")).otherwise(0.0)).alias("other_ha"))
    per_prov = (join_lookup(per_code, lookup, "code", ("prov",)).groupBy("prov")
                .agg(F.sum("estate_ha").alias("estate_ha"), F.sum("other_ha").alias("other_ha")))
    return per_prov.select("prov", "estate_ha", "other_ha", share_pct("estate_ha", "other_ha"))


def share_pct(estate: str, other: str) -> F.Column:
    e, o = F.col(estate), F.col(other)
    return (F.try_divide(e, e + o) * F.lit(100.0)).alias("pct_estate")
