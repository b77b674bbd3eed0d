"""Release statistics: dates, classes, counts, areas and chart tables.

Every function takes the release layer as stored (repeated rows included)
and removes the copies itself.  Row-level filters run before the
de-duplication, which is valid because copies are identical and keeps the
shuffle on release_id small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.functions import attributes as A
from geoslab.functions.geometry import area_ha, project_geom
from geoslab.plans.lookups import join_lookup
from geoslab.sources.tables import distinct_releases

CHART_FIRST_YEAR = 1987
CHART_LAST_YEAR = 2019
COUNT_CHART_LIMIT = 75
AREA_CHART_LIMIT = 600000.0
BACKCAST_BASE_YEARS = (2018, 2019)


def with_dates(releases: DataFrame) -> DataFrame:
    d = A.parse_release_date(F.col("release_date"))
    return releases.withColumn("release_date_parsed", d).withColumn("year", F.year(d))


def parse_release_dates(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.select("release_id", "release_date"))
    d = A.parse_release_date(F.col("release_date"))
    return r.select("release_id", d.alias("release_date"), F.year(d).alias("year"))


def release_area(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.select("release_id", "geom"))
    return r.select("release_id", area_ha(F.col("geom")).alias("area_ha"))


def project_equal_area(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.filter(F.col("geom").isNotNull()).select("release_id", "geom"))
    return r.select("release_id", project_geom(F.col("geom")).alias("geom"))


def commodity_class(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.select("release_id", "commodity"))
    c = F.col("commodity")
    return r.select("release_id", A.is_palm(c).alias("is_palm"),
                    A.no_palm_mention(c).alias("no_palm_mention"), A.non_palm(c).alias("non_palm"))


def release_year_list(rows: DataFrame) -> DataFrame:
    """Distinct release years, ascending, without the backcast base years."""
    y = F.year(A.parse_release_date(F.col("release_date"))).alias("year")
    return (rows.select(y).filter(F.col("year").isNotNull() & ~F.col("year").isin(*BACKCAST_BASE_YEARS))
            .distinct().orderBy("year"))


def _counts(rows: DataFrame, lookup: DataFrame, predicate) -> DataFrame:
    r = distinct_releases(rows.filter(predicate(F.col("commodity")))
                          .select("release_id", "release_date", "prov_code"))
    r = r.select(F.year(A.parse_release_date(F.col("release_date"))).alias("year"),
                 A.remap_province(F.col("prov_code")).alias("prov_code"))
    counted = r.groupBy("year", "prov_code").agg(F.count(F.lit(1)).alias("n"))
    return (join_lookup(counted, lookup, "prov_code", ("island",))
            .select("year", "prov_code", "island", "n"))


def palm_release_counts(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Palm releases per release year and province (92 read as 94)."""
    return _counts(rows, lookup, A.is_palm)


def other_release_counts(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The two other-commodity count tables appended without summing again."""
    return (_counts(rows, lookup, A.no_palm_mention)
            .unionByName(_counts(rows, lookup, A.non_palm)))


def palm_release_areas(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per palm release: island (of the remapped code), year, area."""
    r = distinct_releases(rows.filter(A.is_palm(F.col("commodity")))
                          .select("release_id", "release_date", "prov_code", "geom"))
    r = r.select(F.year(A.parse_release_date(F.col("release_date"))).alias("year"),
                 A.remap_province(F.col("prov_code")).alias("code"),
                 F.coalesce(area_ha(F.col("geom")), F.lit(0.0)).alias("area"))
    return join_lookup(r, lookup, "code", ("island",)).select("island", "year", "area")


def palm_area_total(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.filter(A.is_palm(F.col("commodity"))).select("release_id", "geom"))
    return r.agg(F.coalesce(F.sum(area_ha(F.col("geom"))), F.lit(0.0)).alias("area_ha"))


def palm_area_by_island(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return (palm_release_areas(rows, lookup).groupBy("island")
            .agg(F.sum("area").alias("area_ha"))
            .orderBy(F.desc("area_ha"), F.asc_nulls_last("island")))


def palm_area_by_year(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.filter(A.is_palm(F.col("commodity")))
                          .select("release_id", "release_date", "geom"))
    return (r.groupBy(F.year(A.parse_release_date(F.col("release_date"))).alias("year"))
            .agg(F.sum(F.coalesce(area_ha(F.col("geom")), F.lit(0.0))).alias("area_ha"))
            .orderBy(F.desc("area_ha"), F.asc_nulls_last("year")))


def palm_area_by_island_year(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return (palm_release_areas(rows, lookup).groupBy("island", "year")
            .agg(F.sum("area").alias("area_ha"))
            .orderBy(F.desc("area_ha"), F.asc_nulls_last("island"), F.asc_nulls_last("year")))


def palm_area_cube(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Total, per island, per year and per island and year in one pass.

    ``cube`` computes all four groupings from one scan; ``grouping_id`` tells
    a rolled-up null from a real null group.  A zero row for the total is
    added so that the total exists even when nothing qualifies.
    """
    spark = rows.sparkSession
    cubed = (palm_release_areas(rows, lookup).cube("island", "year")
             .agg(F.grouping_id().cast("int").alias("level"), F.sum("area").alias("area_ha")))
    zero = spark.range(1).select(F.lit(3).alias("level"), F.lit(None).cast("string").alias("island"),
                                 F.lit(None).cast("int").alias("year"), F.lit(0.0).alias("area_ha"))
    return (cubed.select("level", "island", "year", "area_ha").unionByName(zero)
            .groupBy("level", "island", "year").agg(F.sum("area_ha").alias("area_ha")))


def _chart_rows(df: DataFrame, limit) -> DataFrame:
    y_min, y_max = A.stack_bounds(F.col("value"), "year", "island")
    return (df.filter(F.col("year").between(CHART_FIRST_YEAR, CHART_LAST_YEAR) & (F.col("value") > 0))
            .withColumn("y_min", y_min).withColumn("y_max", y_max)
            .withColumn("in_range", F.col("y_max") <= F.lit(limit)))


def release_count_series(counts: DataFrame) -> DataFrame:
    """Stacked-bar table of palm release counts per year and island."""
    per = counts.groupBy("year", "island").agg(F.sum("n").alias("value"))
    return _chart_rows(per, COUNT_CHART_LIMIT).select("year", "island", "value", "y_min", "y_max", "in_range")


def release_area_series(areas: DataFrame) -> DataFrame:
    """Stacked-bar table of palm release hectares per year and island."""
    per = areas.select("year", "island", F.bround("area_ha", 3).alias("value"))
    out = _chart_rows(per, AREA_CHART_LIMIT)
    return out.select("year", "island", "value", "y_min", "y_max", "in_range",
                      F.format_string("%.3f Mha", F.col("value") / F.lit(1e6)).alias("label"))


def release_area_by_class_year(rows: DataFrame) -> DataFrame:
    r = distinct_releases(rows.select("release_id", "release_date", "commodity", "geom"))
    return (r.groupBy(A.commodity_class(F.col("commodity")).alias("class"),
                      F.year(A.parse_release_date(F.col("release_date"))).alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.coalesce(area_ha(F.col("geom")), F.lit(0.0))).alias("area_ha")))


def release_duplicate_report(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("release_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def late_release_rows(rows: DataFrame, min_days: int = 365) -> DataFrame:
    """Releases registered more than ``min_days`` after their release date.

    The register date is taken in UTC from the instant itself, so the result
    does not depend on the session time zone.
    """
    r = distinct_releases(rows.select("release_id", "release_date", "recorded_at"))
    d = A.parse_release_date(F.col("release_date"))
    rec_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("recorded_at")) / 86400).cast("int"))
    return (r.select("release_id", d.alias("release_date"), "recorded_at",
                     F.datediff(rec_day, d).alias("delay_days"))
            .filter(F.col("delay_days") > min_days))


def release_area_quantiles(rows: DataFrame, lookup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of palm release size per island.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation runs before the shuffle and no group is collected whole.
    """
    r = distinct_releases(rows.filter(A.is_palm(F.col("commodity")) & F.col("geom").isNotNull())
                          .select("release_id", "prov_code", "geom"))
    r = r.select(A.remap_province(F.col("prov_code")).alias("code"), area_ha(F.col("geom")).alias("a"))
    r = join_lookup(r, lookup, "code", ("island",))
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("island").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("island", "n", F.col("q")[0].alias("p50_ha"), F.col("q")[1].alias("p90_ha"),
                    F.col("q")[2].alias("p99_ha")))
