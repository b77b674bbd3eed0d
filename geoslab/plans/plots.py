"""Land status of plots given as points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.functions.attributes import estate_flag, parse_release_date
from geoslab.operators.locate import locate_points

ZONE, RELEASE = 0, 1


def plot_estate_status(plots: DataFrame, zones: DataFrame, releases: DataFrame) -> DataFrame:
    """(plot_id, lon, lat, zone_id, in_estate, release_ids, first_year) for every row of ``plots`` (plot_id, lon, lat).

    ``zone_id`` is the zone that holds the plot, the smallest if several do, and ``in_estate`` its flag;
    both are null off the map.  ``release_ids`` lists the releases that hold the plot in ascending order,
    ``first_year`` is the earliest year among their dates.
    """
    def layer(number: int, rows: DataFrame, id_col: str) -> DataFrame:
        return rows.where("geom is not null").select(F.lit(number).alias("layer"), F.col(id_col).alias("fid"), "geom")

    features = layer(ZONE, zones, "zone_id").unionByName(layer(RELEASE, releases, "release_id"))
    held = locate_points(plots.select(F.col("plot_id").alias("point"), F.col("lon").alias("x"), F.col("lat").alias("y")), features)
    facts = (zones.select(F.lit(ZONE).alias("layer"), F.col("zone_id").alias("fid"), estate_flag(F.col("func_code")).alias("fact"))
             .unionByName(releases.select(F.lit(RELEASE).alias("layer"), F.col("release_id").alias("fid"),
                                          F.year(parse_release_date(F.col("release_date"))).alias("fact"))))
    status = held.join(facts, ["layer", "fid"]).groupBy("point").agg(
        F.min(F.when(F.col("layer") == ZONE, F.struct("fid", "fact"))).alias("zone"),
        F.array_sort(F.collect_set(F.when(F.col("layer") == RELEASE, F.col("fid")))).alias("release_ids"),
        F.min(F.when(F.col("layer") == RELEASE, F.col("fact"))).alias("first_year"))
    return (plots.join(status, F.col("plot_id") == F.col("point"), "left")
            .select("plot_id", "lon", "lat", F.col("zone.fid").alias("zone_id"), F.col("zone.fact").alias("in_estate"),
                    F.coalesce("release_ids", F.array().cast("array<bigint>")).alias("release_ids"), "first_year"))
