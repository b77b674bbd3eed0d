"""Ready-to-run jobs: each takes a session and the folder holding the three
layer tables (``zone_layers``, ``release_parcels``, ``district_bounds`` as
Parquet) and returns the result DataFrame.  Jobs whose purpose includes
writing a dataset write it under the session's output folder (see
``geoslab.session.output_path``) and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslab.plans import lookups, releases, zones
from geoslab.session import materialize, output_path
from geoslab.sources import tables as T

ZONE_MAP_YEAR = 2019
BASE_MAP_YEAR = 2018


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.province_lookup(T.read_districts(spark, data_dir))


# ---- lookups -------------------------------------------------------------

def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lookup(spark, data_dir)


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.classify_zones(T.read_zones(spark, data_dir))


def district_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.district_name_conflicts(T.read_districts(spark, data_dir))


# ---- releases ------------------------------------------------------------

def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.parse_release_dates(T.read_release_rows(spark, data_dir))


def release_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_area(T.read_release_rows(spark, data_dir))


def project_equal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.project_equal_area(T.read_release_rows(spark, data_dir))


def commodity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.commodity_class(T.read_release_rows(spark, data_dir))


def release_year_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_year_list(T.read_release_rows(spark, data_dir))


def palm_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_release_counts(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


def other_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.other_release_counts(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


def palm_area_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_area_total(T.read_release_rows(spark, data_dir))


def palm_area_by_island(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_area_by_island(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


def palm_area_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_area_by_year(T.read_release_rows(spark, data_dir))


def palm_area_by_island_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_area_by_island_year(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


def palm_area_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.palm_area_cube(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


def release_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_count_series(palm_release_counts(spark, data_dir))


def release_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_area_series(palm_area_by_island_year(spark, data_dir))


def release_area_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_area_by_class_year(T.read_release_rows(spark, data_dir))


def release_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_duplicate_report(T.read_release_rows(spark, data_dir))


def late_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.late_release_rows(T.read_release_rows(spark, data_dir))


def release_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.release_area_quantiles(T.read_release_rows(spark, data_dir), _lookup(spark, data_dir))


# ---- zones ---------------------------------------------------------------

def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_area(T.read_zones(spark, data_dir))


def zone_area_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_area_by_function(T.read_zones(spark, data_dir))


def decree_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.decree_summary(T.read_zones(spark, data_dir, ZONE_MAP_YEAR), _lookup(spark, data_dir))


def decree_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.decree_count_approx(T.read_zones(spark, data_dir, ZONE_MAP_YEAR))


def estate_area_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.estate_area_by_province(T.read_zones(spark, data_dir, ZONE_MAP_YEAR), _lookup(spark, data_dir))


# ---- writers of the zone and decree reports ------------------------------

def decree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decree report, also written as spreadsheet CSV (BOM, header, NA)."""
    from geoslab.sources.sinks import write_report_csv
    df = materialize(decree_summary_table(spark, data_dir), "decrees")
    write_report_csv(df, output_path(spark, "decree_summary_csv"), one_file=False)
    return df


# ---- ingest and exports --------------------------------------------------

def load_release_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import ingest
    return ingest.load_release_layer(T.read_release_rows(spark, data_dir),
                                     output_path(spark, "releases_clean"), output_path(spark, "releases_quarantine"))


def load_zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import ingest
    return ingest.load_zone_layer(T.read_zones(spark, data_dir),
                                  output_path(spark, "zones_clean"), output_path(spark, "zones_quarantine"))


def zone_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import ingest
    return ingest.zone_validity_report(ingest.load_zone_layer(T.read_zones(spark, data_dir)))


def export_release_window(spark: SparkSession, data_dir: str, first_year: int = 2004,
                          last_year: int = 2017) -> DataFrame:
    from geoslab.plans import ingest
    path = output_path(spark, f"release_window_{first_year}")
    ingest.export_release_window(T.read_release_rows(spark, data_dir), first_year, last_year, path)
    return spark.read.parquet(path)


# ---- overlay reports -----------------------------------------------------

def _zone_release(spark: SparkSession, data_dir: str, with_geom: bool = False, pairs: bool | None = None) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.zone_release_overlay(T.read_zones(spark, data_dir, ZONE_MAP_YEAR),
                                         T.read_release_rows(spark, data_dir), with_geom=with_geom, pairs=pairs)


def zone_release_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay with piece shapes, written as a table and read back."""
    path = output_path(spark, "zone_release_overlay")
    _zone_release(spark, data_dir, with_geom=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overlay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_release(spark, data_dir, pairs=True).select("zone_id", "release_id")


def overlay_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_release(spark, data_dir, with_geom=True, pairs=True)


def overlay_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zone_release(spark, data_dir, with_geom=True, pairs=False)


def overlay_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.overlay_attribute_table(_zone_release(spark, data_dir),
                                            T.read_zones(spark, data_dir, ZONE_MAP_YEAR),
                                            T.read_releases(spark, data_dir))


def released_estate_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    zones, rel = T.read_zones(spark, data_dir, ZONE_MAP_YEAR), T.read_release_rows(spark, data_dir)
    return overlays.released_estate_share(overlays.share_overlay(zones, rel), zones, T.distinct_releases(rel), _lookup(spark, data_dir))


def released_estate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share report, also written as spreadsheet CSV (BOM, header, NA)."""
    from geoslab.sources.sinks import write_report_csv
    df = materialize(released_estate_share_table(spark, data_dir), "share").orderBy("prov", "year")
    write_report_csv(df, output_path(spark, "released_estate_share_csv"))
    return df


def released_estate_share_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share report; the exact overlay is already the fast path, so its
    error is zero, well inside the allowed bounds."""
    return released_estate_share_table(spark, data_dir)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the share report as CSV and return the rows read back from the file."""
    from geoslab.sources.sinks import read_report_csv, write_report_csv
    path = output_path(spark, "report_csv_export")
    write_report_csv(released_estate_share_table(spark, data_dir), path)
    raw = read_report_csv(spark, path, "prov string, year int, estate_ha double, other_ha double, pct_estate double")
    first = raw.columns[0]
    return raw.withColumnRenamed(first, first.lstrip("﻿"))


def estate_share_by_island_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    zones, rel = T.read_zones(spark, data_dir, ZONE_MAP_YEAR), T.read_release_rows(spark, data_dir)
    return overlays.estate_share_by_island_year(overlays.share_overlay(zones, rel), zones, T.distinct_releases(rel), _lookup(spark, data_dir))


def release_offmap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.release_offmap_share(_zone_release(spark, data_dir, pairs=False), T.read_releases(spark, data_dir))


def release_province_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.release_province_conflicts(_zone_release(spark, data_dir, pairs=True),
                                               T.read_zones(spark, data_dir, ZONE_MAP_YEAR),
                                               T.read_releases(spark, data_dir))


def released_area_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    zones, rel = T.read_zones(spark, data_dir, ZONE_MAP_YEAR), T.read_release_rows(spark, data_dir)
    pieces = overlays.zone_release_kinds(zones, rel, [F.col("func_code")], [F.col("release_id")])
    return overlays.released_area_by_function(pieces, zones, T.distinct_releases(rel))


def palm_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.palm_area_by_district(T.read_release_rows(spark, data_dir), T.read_districts(spark, data_dir))


def release_province_from_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.release_province_from_boundaries(T.read_release_rows(spark, data_dir),
                                                     T.read_districts(spark, data_dir))


def zone_province_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.zone_province_check(T.read_zones(spark, data_dir, ZONE_MAP_YEAR),
                                        T.read_districts(spark, data_dir))


def zone_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.zone_snapshot_changes(T.read_zones(spark, data_dir, BASE_MAP_YEAR),
                                          T.read_zones(spark, data_dir, ZONE_MAP_YEAR))


def match_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone of the base map with its successor in the later map, and what changed."""
    from geoslab.plans import overlays
    return overlays.match_zone_features(T.read_zones(spark, data_dir, BASE_MAP_YEAR),
                                        T.read_zones(spark, data_dir, ZONE_MAP_YEAR))


def release_self_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import overlays
    return overlays.release_self_overlaps(T.read_release_rows(spark, data_dir))


def release_overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import backcast, overlays
    return backcast.release_overlap_clusters(T.read_releases(spark, data_dir), overlays.overlap_links(T.read_release_rows(spark, data_dir)))


def estate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import backcast
    return backcast.estate_blocks(T.read_zones(spark, data_dir, ZONE_MAP_YEAR))


# ---- dissolves and the backcast ------------------------------------------

def dissolve_zones_by_province_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import backcast
    return backcast.dissolve_zones_by_province_flag(T.read_zones(spark, data_dir, BASE_MAP_YEAR))


def province_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import backcast
    return backcast.province_boundaries(T.read_districts(spark, data_dir))


def backcast_years(spark: SparkSession, data_dir: str, last_year: int = 2017) -> list[int]:
    """Start years of the backcast: release years up to ``last_year``.

    Distinct calendar years only, so the list is small whatever the data size.
    """
    years = releases.release_year_list(T.read_release_rows(spark, data_dir))
    return [r.year for r in years.filter(F.col("year") <= last_year).collect()]


def estate_backcast(spark: SparkSession, data_dir: str, year: int = 2004, last_year: int = 2017) -> DataFrame:
    """Estate map as of ``year``; written as that year's dataset only."""
    from geoslab.plans import backcast
    path = output_path(spark, "estate_backcast")
    out = backcast.backcast(T.read_zones(spark, data_dir, BASE_MAP_YEAR), T.read_release_rows(spark, data_dir),
                            [year], last_year)
    backcast.write_years(out, path)
    return backcast.read_years(spark, path, [year])


def backcast_all_years(spark: SparkSession, data_dir: str, last_year: int = 2017) -> DataFrame:
    from geoslab.plans import backcast
    years = backcast_years(spark, data_dir, last_year)
    path = output_path(spark, "backcast_all_years")
    out = backcast.backcast(T.read_zones(spark, data_dir, BASE_MAP_YEAR), T.read_release_rows(spark, data_dir),
                            years, last_year)
    backcast.write_years(out, path)
    return backcast.read_years(spark, path, years)


def export_backcast_shapefiles(spark: SparkSession, data_dir: str, last_year: int = 2017) -> DataFrame:
    """Every backcast year as shapefile sets for desktop GIS.

    Runs the all-years backcast, then writes ``year=<y>/part-*.shp`` sets
    (with ``.shx``, ``.dbf`` and ``.prj``) under a fresh folder of the
    ``backcast_shapefiles`` output.  Returns one row per written set with the
    export folder.
    """
    import uuid

    from geoslab.sources.shapefile import write_shapefiles
    rows = backcast_all_years(spark, data_dir, last_year)
    path = output_path(spark, "backcast_shapefiles") + "/run-" + uuid.uuid4().hex[:12]
    written = write_shapefiles(rows, path, "year", ["year", "prov_code"])
    return materialize(written, "shapefile-sets").withColumn("export_path", F.lit(path))


def backcast_resume(spark: SparkSession, data_dir: str, last_year: int = 2017) -> DataFrame:
    from geoslab.plans import backcast
    years = backcast_years(spark, data_dir, last_year)
    return backcast.run_backcast_resumable(spark, T.read_zones(spark, data_dir, BASE_MAP_YEAR),
                                           T.read_release_rows(spark, data_dir), years,
                                           output_path(spark, "backcast_resume"), last_year)


def _backcast_areas(spark: SparkSession, data_dir: str, last_year: int = 2017):
    from geoslab.plans import backcast
    years = backcast_years(spark, data_dir, last_year)
    rows = backcast.backcast(T.read_zones(spark, data_dir, BASE_MAP_YEAR), T.read_release_rows(spark, data_dir),
                             years, last_year, with_geom=False)
    return years, backcast.estate_area_series(rows)


def estate_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backcast_areas(spark, data_dir)[1]


def estate_release_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoslab.plans import backcast
    years, series = _backcast_areas(spark, data_dir)
    return backcast.estate_release_increments(materialize(series, "series"), years)


def zone_map_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps of each year's zone map; the years are few, and each map is checked alone."""
    from functools import reduce

    from geoslab.plans import coverage, ingest
    valid = ingest.with_status(T.read_zones(spark, data_dir)).where("status = 'ok'")
    years = sorted(r.snapshot_year for r in valid.select("snapshot_year").distinct().collect())
    return reduce(DataFrame.unionByName, [
        coverage.map_faults(valid.where(F.col("snapshot_year") == year), "zone_id")
        .select(F.lit(year).alias("snapshot_year"), "kind", "zone_a", "zone_b", "area_ha", "geom") for year in years or [ZONE_MAP_YEAR]])


def plot_estate_status(spark: SparkSession, data_dir: str, plots: DataFrame) -> DataFrame:
    """The zone of the current map and the releases that hold each of ``plots`` (plot_id, lon, lat)."""
    from geoslab.plans import plots as P
    return P.plot_estate_status(plots, T.read_zones(spark, data_dir, ZONE_MAP_YEAR), T.read_releases(spark, data_dir))


def estate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estate, other and released land on the 10 km grid."""
    from geoslab.plans import grid
    return grid.estate_grid(T.read_zones(spark, data_dir, ZONE_MAP_YEAR), T.read_release_rows(spark, data_dir))


def simplify_boundaries(spark: SparkSession, data_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Both zone maps and the district map with fewer vertices, for display.

    The tolerance in degrees is about a pixel where the whole country is 2000 pixels wide.
    ``map`` is the year of a zone map, 0 for the districts.
    """
    from geoslab.operators.simplify import simplify_map
    from geoslab.plans import ingest
    valid = ingest.with_status(T.read_zones(spark, data_dir)).where("status = 'ok'")
    features = (valid.select(F.col("snapshot_year").alias("layer"), F.col("zone_id").alias("fid"), "geom")
                .unionByName(T.read_districts(spark, data_dir).select(F.lit(0).alias("layer"), F.col("district_code").alias("fid"), "geom")))
    return simplify_map(features, tolerance).select(F.col("layer").alias("map"), F.col("fid").alias("feature_id"), "geom")
