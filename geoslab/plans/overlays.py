"""Reports built on the overlay of two layers: zone-release pieces, shares
of released land, province checks, snapshot changes and self-overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslab.functions import attributes as A
from geoslab.functions.geometry import SQ_M_PER_HA, area_ha
from geoslab.operators import overlay as O
from geoslab.operators.shapes import group_shapes
from geoslab.operators.slabs import Decomposition
from geoslab.plans.lookups import join_lookup
from geoslab.plans.zones import share_pct
from geoslab.session import materialize

NO_ID = -1


def two_layer_overlay(left: DataFrame, left_id: str, right: DataFrame, right_id: str,
                      tile_size: float | None = None, shared_only: bool = False, areas_only: bool = True) -> Decomposition:
    """Decomposition of two layers: layer 0 = ``left``, layer 1 = ``right``.

    With ``shared_only``, rows for ground under one layer alone are incomplete; read pairs only."""
    return O.decompose_layers([O.planar_layer(left, 0, left_id), O.planar_layer(right, 1, right_id)],
                              tile_size, shared_only, areas_only)


def overlay_table(d: Decomposition, left_name: str, right_name: str, pairs: bool | None = None) -> DataFrame:
    """(left id, right id, area_ha); -1 on the side that is absent."""
    return (O.overlay_areas(d, pairs)
            .select(F.col("a_id").alias(left_name), F.col("b_id").alias(right_name), "area_ha"))


def is_pair(left: str, right: str) -> Column:
    """Whether an overlay row is ground under both layers."""
    return (F.col(left) >= 0) & (F.col(right) >= 0)


def overlay_shapes(d: Decomposition, left_name: str, right_name: str, pairs: bool | None = None) -> DataFrame:
    """Overlay rows with the shape of every piece in degrees.

    ``pairs`` keeps only the rows under both layers (True) or under one (False), before shapes are built."""
    wanted = F.lit(True) if pairs is None else O.under_both("a_ids", "b_ids") == F.lit(pairs)
    none = F.array(F.lit(NO_ID).cast("long"))
    mem = (d.cover.groupBy("cx", "cy", "k", "t")
           .agg(F.collect_list(F.when(F.col("layer") == 0, F.col("fid"))).alias("a_ids"),
                F.collect_list(F.when(F.col("layer") == 1, F.col("fid"))).alias("b_ids"))
           .filter(wanted))
    mem = (mem.select("cx", "cy", "k", "t",
                      F.explode(F.when(F.size("a_ids") > 0, F.col("a_ids")).otherwise(none)).alias("a"), "b_ids")
           .select("cx", "cy", "k", "t", "a",
                   F.explode(F.when(F.size("b_ids") > 0, F.col("b_ids")).otherwise(none)).alias("b"))
           .filter((F.col("a") >= 0) | (F.col("b") >= 0))
           .select("cx", "cy", "k", "t", F.struct("a", "b").alias("g")))
    shapes = group_shapes(mem, d).select(F.col("g.a").alias(left_name), F.col("g.b").alias(right_name), "geom")
    return overlay_table(d, left_name, right_name, pairs).join(shapes, [left_name, right_name], "left")


def zone_release_overlay(zones: DataFrame, releases: DataFrame, with_geom: bool = True,
                         tile_size: float | None = None, pairs: bool | None = None) -> DataFrame:
    """The 2019 zones overlaid with the releases (zones on the left), without slivers from rounding.

    ``pairs`` keeps ground under both layers (True) or under one of them (False)."""
    d = two_layer_overlay(zones, "zone_id", releases, "release_id", tile_size, shared_only=pairs is True, areas_only=not with_geom)
    large_enough = F.col("area_ha") >= O.MIN_PIECE_HA
    if with_geom:
        return (overlay_shapes(d, "zone_id", "release_id", pairs).filter(large_enough)
                .select("zone_id", "release_id", "area_ha", "geom"))
    return overlay_table(d, "zone_id", "release_id", pairs).filter(large_enough)


def overlay_by_kind(d: Decomposition, left: DataFrame, left_id: str, left_kind: list[Column],
                    right: DataFrame, right_id: str, right_kind: list[Column], least_ha: float = O.MIN_PIECE_HA) -> DataFrame:
    """Areas of the pairs of an overlay, summed by the kinds of their features: (a_id, b_id, area_ha).

    Features are of one kind when they are equal in the given columns; the least id of a kind stands for it, so
    reports on these columns read the result like the overlay itself.  Where many features lie on one another,
    their pairs grow with the square of their number; here each feature is counted by itself.  Only pairs that
    share nothing but slivers are listed, as those of less than ``least_ha`` don't count.
    """
    def kinds(layer: int, features: DataFrame, id_col: str, kind: list[Column]) -> DataFrame:
        of = features.select(F.lit(layer).alias("layer"), F.col(id_col).cast("long").alias("fid"), F.struct(*kind).alias("traits")).distinct()
        return of.join(of.groupBy("traits").agg(F.min("fid").alias("kind")), "traits").select("layer", "fid", "kind")

    a_kinds, b_kinds = kinds(0, left, left_id, left_kind), kinds(1, right, right_id, right_kind)
    ground = materialize(O.ground_members(d).where(O.under_both("a_ids", "b_ids"))
                         .withColumn("spot", F.monotonically_increasing_id()), "shared-ground")
    enough = F.col("area") >= F.lit(least_ha * SQ_M_PER_HA)
    slivers = (O.pair_pieces(ground.where(~enough)).groupBy("a_id", "b_id").agg(F.sum("area").alias("area")).where(enough)
               .join(a_kinds.select(F.col("fid").alias("a_id"), F.col("kind").alias("a")), "a_id")
               .join(b_kinds.select(F.col("fid").alias("b_id"), F.col("kind").alias("b")), "b_id").select("a", "b", "area"))
    members = [ground.where(enough).select("spot", "area", F.lit(layer).alias("layer"), F.explode(ids).alias("fid"))
               .join(of, ["layer", "fid"]) for layer, ids, of in ((0, "a_ids", a_kinds), (1, "b_ids", b_kinds))]
    times = members[0].unionByName(members[1]).groupBy("spot", "area", "layer", "kind").agg(F.count("*").alias("n"))
    sides = times.groupBy("spot", "area").agg(*[
        F.collect_list(F.when(F.col("layer") == layer, F.struct("kind", "n"))).alias(name) for layer, name in ((0, "a"), (1, "b"))])
    pieces = (sides.select("area", F.explode("a").alias("a"), "b").select("area", "a", F.explode("b").alias("b"))
              .select(F.col("a.kind").alias("a"), F.col("b.kind").alias("b"), (F.col("area") * F.col("a.n") * F.col("b.n")).alias("area")))
    return (pieces.unionByName(slivers).groupBy(F.col("a").alias("a_id"), F.col("b").alias("b_id"))
            .agg((F.sum("area") / F.lit(SQ_M_PER_HA)).alias("area_ha")))


def zone_release_kinds(zones: DataFrame, releases: DataFrame, zone_kind: list[Column], release_kind: list[Column],
                       tile_size: float | None = None) -> DataFrame:
    """The pairs of :func:`zone_release_overlay`, summed by kind (see :func:`overlay_by_kind`)."""
    d = two_layer_overlay(zones, "zone_id", releases, "release_id", tile_size, shared_only=True)
    return (overlay_by_kind(d, zones, "zone_id", zone_kind, releases, "release_id", release_kind)
            .withColumnsRenamed({"a_id": "zone_id", "b_id": "release_id"}))


def share_overlay(zones: DataFrame, releases: DataFrame, tile_size: float | None = None) -> DataFrame:
    """What the share reports need of the overlay: areas by province and type of the zone and year of the release."""
    return zone_release_kinds(zones, releases, [A.remap_province(F.col("prov_code")), A.area_type(F.col("func_code"))],
                              [F.year(A.parse_release_date(F.col("release_date")))], tile_size)


def overlay_attribute_table(overlay: DataFrame, zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Overlay rows with both layers' attributes; clashing release names get
    ``_1`` and the absent side gets 0, '' or null as its type allows."""
    z = zones.select("zone_id", "func_code", "prov_code", "decree_no", "decree_date", "remark")
    r = releases.select("release_id", F.col("prov_code").alias("prov_code_1"), "release_date", "commodity",
                        F.col("decree_no").alias("decree_no_1"), "recorded_at")
    # Most rows lack a release.  They look for an id of their own that no release has, so that they spread over tasks.
    own_key = F.when(F.col("release_id") == NO_ID, -F.col("zone_id") - 2).otherwise(F.col("release_id"))
    j = (overlay.select("zone_id", F.col("release_id").alias("overlay_release"), "area_ha", own_key.alias("release_id"))
         .join(z, "zone_id", "left").join(r, "release_id", "left")
         .drop("release_id").withColumnRenamed("overlay_release", "release_id"))
    zone_absent = F.col("zone_id") == NO_ID
    rel_absent = F.col("release_id") == NO_ID

    def fill(c, absent, default):
        return F.when(absent, default).otherwise(F.col(c)).alias(c)

    return j.select(
        "zone_id", "release_id",
        fill("func_code", zone_absent, F.lit(0)), fill("prov_code", zone_absent, F.lit(0)),
        fill("decree_no", zone_absent, F.lit("")), fill("decree_date", zone_absent, F.lit(None).cast("date")),
        fill("remark", zone_absent, F.lit("")),
        fill("prov_code_1", rel_absent, F.lit(0)), fill("release_date", rel_absent, F.lit("")),
        fill("commodity", rel_absent, F.lit("")), fill("decree_no_1", rel_absent, F.lit("")),
        fill("recorded_at", rel_absent, F.lit(None).cast("timestamp")),
        "area_ha")


def _pairs(overlay: DataFrame) -> DataFrame:
    return overlay.filter((F.col("zone_id") >= 0) & (F.col("release_id") >= 0))


def share_pieces(overlay: DataFrame, zones: DataFrame, releases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pair pieces with zone province (92 read as 94), area type and release year."""
    z = zones.select("zone_id", A.remap_province(F.col("prov_code")).alias("code"),
                     A.area_type(F.col("func_code")).alias("area_type"))
    r = releases.select("release_id", F.year(A.parse_release_date(F.col("release_date"))).alias("year"))
    p = _pairs(overlay).select("zone_id", "release_id", "area_ha").join(z, "zone_id").join(r, "release_id")
    return join_lookup(p, lookup, "code")


def _share(pieces: DataFrame, keys: list[str]) -> DataFrame:
    agg = pieces.groupBy(*keys).agg(
        F.sum(F.when(F.col("area_type") == "KH", F.col("area_ha")).otherwise(0.0)).alias("estate_ha"),
        F.sum(F.when(F.col("area_type") == "APL", F.col("area_ha")).otherwise(0.0)).alias("other_ha"))
    return agg.select(*keys, "estate_ha", "other_ha", share_pct("estate_ha", "other_ha"))


def released_estate_share(overlay, zones, releases, lookup) -> DataFrame:
    """Hectares of released land mapped as estate and other use per province and year."""
    p = (share_pieces(overlay, zones, releases, lookup)
         .filter(F.col("prov").isNotNull() & F.col("year").isNotNull() & F.col("area_type").isNotNull()))
    return _share(p, ["prov", "year"]).orderBy(F.asc_nulls_last("prov"), F.asc_nulls_last("year"))


def estate_share_by_island_year(overlay, zones, releases, lookup) -> DataFrame:
    p = (share_pieces(overlay, zones, releases, lookup)
         .filter(F.col("prov").isNotNull() & F.col("year").isNotNull() & F.col("area_type").isNotNull()))
    return _share(p, ["island", "year"])


def release_offmap_share(overlay: DataFrame, releases: DataFrame) -> DataFrame:
    """Area of each release outside the zone map, absolute and in percent."""
    r = releases.filter(F.col("geom").isNotNull()).select("release_id", area_ha(F.col("geom")).alias("area_ha"))
    off = (overlay.filter(F.col("zone_id") == NO_ID)
           .select("release_id", F.col("area_ha").alias("offmap_ha")))
    j = r.join(off, "release_id", "left").withColumn("offmap_ha", F.coalesce("offmap_ha", F.lit(0.0)))
    return j.select("release_id", "area_ha", "offmap_ha",
                    F.when(F.col("area_ha") != 0, F.col("offmap_ha") / F.col("area_ha") * 100.0).alias("offmap_pct"))


def release_province_conflicts(overlay: DataFrame, zones: DataFrame, releases: DataFrame) -> DataFrame:
    z = zones.select("zone_id", A.remap_province(F.col("prov_code")).alias("zone_prov"))
    r = releases.select("release_id", A.remap_province(F.col("prov_code")).alias("release_prov"))
    return (_pairs(overlay).join(z, "zone_id").join(r, "release_id")
            .filter((F.col("zone_prov") != 0) & (F.col("release_prov") != 0)
                    & (F.col("zone_prov") != F.col("release_prov")))
            .select("zone_id", "release_id", "zone_prov", "release_prov", "area_ha"))


def released_area_by_function(overlay: DataFrame, zones: DataFrame, releases: DataFrame) -> DataFrame:
    z = zones.select("zone_id", "func_code")
    r = releases.select("release_id", F.year(A.parse_release_date(F.col("release_date"))).alias("year"))
    return (_pairs(overlay).join(z, "zone_id").join(r, "release_id")
            .groupBy("func_code", "year")
            .agg(F.sum("area_ha").alias("area_ha"), F.countDistinct("release_id").alias("n_releases")))


def located_province(overlay: DataFrame, districts: DataFrame, feature_id: str) -> DataFrame:
    """Province code sharing the largest area with each feature (ties to the smaller code).

    ``overlay``: (district_code, feature id, area_ha) pairs of a feature layer
    with the district layer.  Districts tile the map without overlapping, so
    summing per code equals the overlap with the merged province.
    """
    from pyspark.sql import Window
    dist = districts.select("district_code", F.col("prov_code").alias("located_prov"))
    per = (overlay.filter((F.col("district_code") >= 0) & (F.col(feature_id) >= 0))
           .join(dist, "district_code")
           .groupBy(feature_id, "located_prov").agg(F.sum("area_ha").alias("a")))
    w = Window.partitionBy(feature_id).orderBy(F.desc("a"), F.asc("located_prov"))
    return per.withColumn("rk", F.row_number().over(w)).filter("rk = 1").select(feature_id, "located_prov")


def release_province_from_boundaries(releases: DataFrame, districts: DataFrame,
                                     tile_size: float | None = None) -> DataFrame:
    r = releases.filter(F.col("geom").isNotNull())
    d = two_layer_overlay(districts, "district_code", r, "release_id", tile_size, shared_only=True)
    loc = located_province(overlay_table(d, "district_code", "release_id"), districts, "release_id")
    out = r.select("release_id", "prov_code").dropDuplicates(["release_id"]).join(loc, "release_id", "left")
    a, b = A.remap_province(F.col("prov_code")), A.remap_province(F.col("located_prov"))
    agrees = F.coalesce((a == b) & (a != 0) & (b != 0), F.lit(False))
    return out.select("release_id", "prov_code", "located_prov", agrees.alias("agrees"))


def zone_province_check(zones: DataFrame, districts: DataFrame, tile_size: float | None = None) -> DataFrame:
    d = two_layer_overlay(districts, "district_code", zones, "zone_id", tile_size, shared_only=True)
    loc = located_province(overlay_table(d, "district_code", "zone_id"), districts, "zone_id")
    out = zones.select("zone_id", "prov_code").join(loc, "zone_id", "left")
    a, b = A.remap_province(F.col("prov_code")), A.remap_province(F.col("located_prov"))
    agrees = F.coalesce((a == b) & (a != 0), F.lit(False))
    return out.select("zone_id", "prov_code", "located_prov", agrees.alias("agrees"))


def palm_area_by_district(releases: DataFrame, districts: DataFrame, tile_size: float | None = None) -> DataFrame:
    """Palm release area cut along district boundaries.

    A release counts for a district from a hundredth of a square metre on; districts without any are left out.
    """
    palm = releases.filter(A.is_palm(F.col("commodity")) & F.col("geom").isNotNull())
    d = two_layer_overlay(districts, "district_code", palm, "release_id", tile_size, shared_only=True)
    pairs = overlay_table(d, "district_code", "release_id").filter(
        (F.col("district_code") >= 0) & (F.col("release_id") >= 0))
    agg = (pairs.groupBy("district_code").agg(F.sum("area_ha").alias("palm_ha"),
                                              F.count_if(F.col("area_ha") >= O.MIN_PIECE_HA).alias("n_releases"))
           .filter("n_releases > 0"))
    return (agg.join(districts.select("district_code", "prov_code"), "district_code")
            .select("district_code", "prov_code", "palm_ha", "n_releases"))


def zone_snapshot_changes(zones_before: DataFrame, zones_after: DataFrame,
                          tile_size: float | None = None) -> DataFrame:
    """Area per province whose estate flag differs between two zone maps."""
    d = two_layer_overlay(zones_before, "zone_id", zones_after, "zone_id", tile_size, shared_only=True)
    flag = A.estate_flag(F.col("func_code"))
    pairs = (overlay_by_kind(d, zones_before, "zone_id", [flag], zones_after, "zone_id", [F.col("prov_code"), flag], least_ha=0.0)
             .withColumnsRenamed({"a_id": "before_id", "b_id": "after_id"}))
    b = zones_before.select(F.col("zone_id").alias("before_id"), A.estate_flag(F.col("func_code")).alias("flag_2018"))
    a = zones_after.select(F.col("zone_id").alias("after_id"), "prov_code",
                           A.estate_flag(F.col("func_code")).alias("flag_2019"))
    return (pairs.join(b, "before_id").join(a, "after_id")
            .groupBy("prov_code", "flag_2018", "flag_2019").agg(F.sum("area_ha").alias("area_ha"))
            .filter(F.col("area_ha") > 0))


def release_self_overlaps(releases: DataFrame, tile_size: float | None = None) -> DataFrame:
    """Pairs of distinct releases sharing area, with the shared hectares.

    Ground is summed by the releases covering it, listed by id; their pairs are
    real overlaps, so what is emitted is the answer itself, spread over pieces.
    """
    return _overlapping(_shared_ground(releases, tile_size))


def _shared_ground(releases: DataFrame, tile_size: float | None) -> DataFrame:
    d = O.decompose_layers([O.planar_layer(releases, 0, "release_id")], tile_size, areas_only=True)
    return O.ground_members(d).where(F.size("a_ids") > 1).select("area", "a_ids")


def _overlapping(ground: DataFrame) -> DataFrame:
    ids = ground.select("area", "a_ids", F.posexplode("a_ids").alias("at", "release_a"))
    return (ids.select("area", "release_a", F.explode(F.slice("a_ids", F.col("at") + 2, F.size("a_ids"))).alias("release_b"))
            .groupBy("release_a", "release_b").agg((F.sum("area") / F.lit(SQ_M_PER_HA)).alias("shared_ha"))
            .filter(F.col("shared_ha") >= O.MIN_PIECE_HA))


def overlap_links(releases: DataFrame, tile_size: float | None = None) -> DataFrame:
    """(release_a, release_b): pairs of :func:`release_self_overlaps` that connect the same releases as all of them.

    Releases over one piece of ground are each linked with the first of them.  Pieces too small to count are
    summed by pair, as they may add up.
    """
    ground = materialize(_shared_ground(releases, tile_size), "shared-ground")
    enough = F.col("area") / F.lit(SQ_M_PER_HA) >= O.MIN_PIECE_HA
    links = ground.where(enough).select(F.col("a_ids")[0].alias("release_a"), F.explode(F.slice("a_ids", 2, F.size("a_ids"))).alias("release_b"))
    return links.unionByName(_overlapping(ground.where(~enough)).select("release_a", "release_b")).distinct()


ZONE_ATTRIBUTES = ("func_code", "prov_code", "decree_no", "decree_date", "remark")


def match_zone_features(before: DataFrame, after: DataFrame, tile_size: float | None = None) -> DataFrame:
    """Follow zones from one map to the next by where they lie, as their ids change.

    Two zones match when they share more than half of the ground that either covers.  Returns one row per
    match with the names of the attributes that changed, and one per zone without a match, where the
    other id, the overlap and the changes are null.
    """
    d = two_layer_overlay(before, "zone_id", after, "zone_id", tile_size, shared_only=True)
    pairs = overlay_table(d, "zone_2018", "zone_2019").filter(is_pair("zone_2018", "zone_2019"))

    def side(zones: DataFrame, name: str) -> DataFrame:
        return zones.select(F.col("zone_id").alias(name), area_ha(F.col("geom")).alias(name + "_ha"),
                            F.struct(*ZONE_ATTRIBUTES).alias(name + "_is"))

    share = F.col("area_ha") / (F.col("zone_2018_ha") + F.col("zone_2019_ha") - F.col("area_ha"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("zone_2018_is")[c].eqNullSafe(F.col("zone_2019_is")[c]), F.lit(c)) for c in ZONE_ATTRIBUTES]))
    matches = materialize(
        pairs.join(side(before, "zone_2018"), "zone_2018").join(side(after, "zone_2019"), "zone_2019")
        .filter(share > 0.5).select("zone_2018", "zone_2019", (share * 100.0).alias("overlap_pct"), changed.alias("changed")),
        "zone-matches")
    gone = before.select(F.col("zone_id").alias("zone_2018")).join(matches, "zone_2018", "left_anti")
    new = after.select(F.col("zone_id").alias("zone_2019")).join(matches, "zone_2019", "left_anti")
    return matches.unionByName(gone, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
