"""Spatial reports: points to zones, zone totals, queen weights, Moran statistics and hot spots.

Complaint points are reduced to distinct point texts first, so the heaviest point costs one row.
Zone-level work runs on units: the features of each zoning that received complaints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators import spatial as G
from blotter.operators.nearest_zones import nearest_zones
from blotter.operators.reshape import backfill_lookup
from blotter.operators.zones import locate_points
from blotter.plans.counts import fixed_ymd
from blotter.session import output_path, stage
from blotter.sources.complaints import complaints, table
from blotter.sources.zones import write_zones

ZONINGS = {"postal": ("postal_zone", presets.POSTAL_NOT_FOUND), "tract": ("tract", presets.TRACT_NOT_FOUND)}


def points_of(counts: DataFrame) -> DataFrame:
    """Parses (lat_lon, n) rows into points, keeping texts that hold two numbers '(lat, lon)'."""
    lat, lon = (F.regexp_extract("lat_lon", P.POINT_NUMBERS, i).try_cast("double") for i in (1, 2))
    return counts.filter(F.col("lat_lon").rlike(P.POINT_NUMBERS)).select("lat_lon", lat.alias("lat"), lon.alias("lon"), "n")


def distinct_points(df: DataFrame) -> DataFrame:
    """Rows per point text that holds two numbers '(lat, lon)', with the parsed point.

    The text to parse depends on the count, which is never 0, and not on the grouping key alone: a filter
    on the key would be pushed below the aggregation and parse every row instead of every distinct text.
    The count is the only aggregate, so that rows are grouped by hash and not sorted.
    """
    counts = df.groupBy(P.blank_to_null("lat_lon").alias("_key")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return points_of(counts.select(F.when(F.col("n") > 0, F.col("_key")).alias("lat_lon"), "n"))


def point_density(spark: SparkSession, data_dir: str, cap: int = 75) -> DataFrame:
    """Complaints per map point with intensity capped at ``cap``, for heat maps."""
    pts = distinct_points(complaints(spark, data_dir))
    return pts.select("lat_lon", "lat", "lon", "n", F.least(F.col("n"), F.lit(cap)).cast("long").alias("intensity"))


def zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal zone and census tract of every distinct complaint point."""
    pts = distinct_points(complaints(spark, data_dir))
    out = locate_points(pts, table(spark, data_dir, "zones"), "lat_lon", ZONINGS)
    return out.select("lat_lon", "lat", "lon", "n", "postal_zone", "tract")


def _zone_entries() -> Column:
    """One (zoning, zone_id, missing) entry per zoning of an assigned point, so that one pass serves all."""
    return F.array(*[
        F.struct(F.lit(zoning).alias("zoning"), F.col(col).alias("zone_id"), F.lit(missing).alias("missing"))
        for zoning, (col, missing) in ZONINGS.items()
    ])


def unmatched_point_repair(spark: SparkSession, data_dir: str, limit: float = 1000.0, lookup_dir: str | None = None,
                           totals_dir: str | None = None) -> DataFrame:
    """The nearest zone of complaint points in no zone, if it is at most ``limit`` metres away.

    Also writes the zones of all points with these labels in place, and the complaints per zone that follow.
    """
    assigned = stage(zone_assignment(spark, data_dir), "assigned_points")
    unmatched = assigned.select("lat_lon", "lat", "lon", "n", F.inline(_zone_entries())).filter("zone_id = missing")
    nearest = nearest_zones(unmatched, table(spark, data_dir, "zones"), "lat_lon").withColumnRenamed("zone_id", "nearest")
    repaired = stage(unmatched.join(nearest, ["zoning", "lat_lon"]).select(
        "zoning", "lat_lon", "n", F.when(F.col("distance") <= limit, F.col("nearest")).otherwise(F.col("missing")).alias("zone_id"),
        F.floor("distance").alias("distance_m")), "repaired_points")

    lookup = assigned
    for zoning, (col, missing) in ZONINGS.items():
        retry = repaired.filter(F.col("zoning") == zoning).select("lat_lon", F.col("zone_id").alias(col))
        lookup = backfill_lookup(lookup, retry, ["lat_lon"], col, [missing])
    lookup_dir = lookup_dir or output_path(spark, "point_zones")
    lookup.write.mode("overwrite").parquet(lookup_dir)
    assigned_totals(spark.read.parquet(lookup_dir)).write.mode("overwrite").parquet(totals_dir or output_path(spark, "repaired_zone_totals"))
    return repaired


def postal_zone_years(spark: SparkSession, data_dir: str, year: Column) -> DataFrame:
    """Complaints per postal zone and ``year``, an expression over the start date text ``d``.

    The complaints are read once: the distinct points come from the same counts.
    """
    raw = complaints(spark, data_dir).groupBy(P.blank_to_null("lat_lon").alias("lat_lon"), F.col("cmplnt_fr_dt").alias("d")).agg(
        F.count("*").alias("_n"))
    rows = stage(raw.groupBy("lat_lon", year.alias("year")).agg(F.sum("_n").alias("_n")), "point_year_rows")
    points = points_of(rows.groupBy("lat_lon").agg(F.sum("_n").alias("n")))
    postal = table(spark, data_dir, "zones").filter(F.col("zoning") == "postal")
    located = locate_points(points, postal, "lat_lon", {"postal": ("zone_id", presets.POSTAL_NOT_FOUND)})
    located = located.filter(F.col("zone_id") != presets.POSTAL_NOT_FOUND).select("lat_lon", "zone_id")
    return rows.join(located, "lat_lon").groupBy("zone_id", "year").agg(F.sum("_n").cast("long").alias("incidents"))


def zone_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per resident for every postal zone and start year; the rate is NULL without residents."""
    year, _, _ = fixed_ymd("d")
    incidents = postal_zone_years(spark, data_dir, year).filter("year != 0")
    residents = table(spark, data_dir, "zone_population").filter("zoning = 'postal'").groupBy("zone_id").agg(
        F.max("population").alias("population"))
    rate = F.when(F.col("population") > 0, F.try_divide(F.col("incidents").cast("double"), "population"))
    return incidents.join(residents, "zone_id", "left").select("zone_id", "year", "incidents", "population", rate.alias("rate"))


def assigned_totals(assigned: DataFrame) -> DataFrame:
    """Complaint totals per (zoning, zone_id) of assigned points; those in no zone are dropped."""
    long = assigned.select("n", F.inline(_zone_entries())).filter(F.col("zone_id") != F.col("missing"))
    totals = long.groupBy("zoning", "zone_id").agg(F.sum("n").cast("long").alias("incidents"))
    return totals.filter(F.col("incidents") > 0)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint totals per (zoning, zone_id); unmatched points are dropped."""
    return assigned_totals(zone_assignment(spark, data_dir))


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone features of each zoning with a complaint total, as (zoning, feature_no, zone_id, borough,
    geometry, value). Materialised once, since every statistic joins it several times."""
    totals = zone_totals(spark, data_dir)
    zones = table(spark, data_dir, "zones")
    units = zones.join(totals, ["zoning", "zone_id"], "inner").withColumnRenamed("incidents", "value")
    return stage(units.select("zoning", "feature_no", "zone_id", "borough", "geometry", "value"), "zone_units")


def zone_layer_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every zone feature with its complaint total, written as one GeoJSON-lines layer per zoning."""
    units = _units(spark, data_dir)
    layer = units.select("zoning", "zone_id", "feature_no", "borough", F.col("value").alias("incidents"), "geometry")
    write_zones(layer, out_dir or output_path(spark, "zone_layer"))
    return layer.drop("geometry")


def _weights(units: DataFrame) -> DataFrame:
    return stage(G.row_standardize(G.queen_neighbors(units)), "queen_weights")


def queen_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queen-contiguity edges between units with row-standardised weights."""
    return _weights(_units(spark, data_dir)).select("zoning", "src", "dst", "w")


def spatial_lag_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial lag of each unit's complaint total and its decile class within its zoning."""
    units = _units(spark, data_dir)
    lagged = G.spatial_lag(units.drop("geometry"), _weights(units), "value")
    classed = G.quantile_classes(lagged, "lag")
    return classed.select("zoning", "feature_no", "value", "lag", "klass")


def moran_scatter_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of spatial lag on complaint total per zoning, with both means."""
    units = _units(spark, data_dir)
    lagged = G.spatial_lag(units.drop("geometry"), _weights(units), "value")
    return lagged.groupBy("zoning").agg(
        F.avg("value").alias("mean_value"), F.avg("lag").alias("mean_lag"),
        F.expr("regr_slope(lag, value)").alias("slope"), F.expr("regr_intercept(lag, value)").alias("intercept"),
    )


def global_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global Moran's I of unit complaint totals under row-standardised queen weights."""
    units = _units(spark, data_dir)
    return G.global_moran(units.drop("geometry"), _weights(units), "value")


def global_moran_test(spark: SparkSession, data_dir: str, permutations: int = 999, seed: int = 12345) -> DataFrame:
    """Permutation test of global Moran's I with ``permutations`` reallocations of unit values."""
    units = _units(spark, data_dir)
    return G.global_moran_test(units.drop("geometry"), _weights(units), "value", permutations, seed)


def local_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local Moran statistic and scatter-plot quadrant of every unit."""
    units = _units(spark, data_dir)
    lm = G.local_moran(units.drop("geometry"), _weights(units), "value")
    return lm.select("zoning", "feature_no", "zone_id", "borough", "local_i", "quadrant")


def local_moran_hot_spots(spark: SparkSession, data_dir: str, permutations: int = 999, seed: int = 12345,
                          out_dir: str | None = None) -> DataFrame:
    """Hot (1) and cold (2) spot units from conditional-permutation local Moran tests.

    Also writes the number of units per (zoning, borough, spot).
    """
    units = _units(spark, data_dir)
    tested = G.local_moran_test(units.drop("geometry"), _weights(units), "value", permutations, seed)
    spots = G.hot_cold_spots(tested).select("zoning", "feature_no", "borough", "p_sim", "spot")
    spots = stage(spots, "local_moran_spots")
    counts = spots.groupBy("zoning", "borough", "spot").agg(F.count(F.lit(1)).cast("long").alias("n"))
    counts.write.mode("overwrite").parquet(out_dir or output_path(spark, "local_moran_spot_counts"))
    return spots


def high_high_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of neighbouring high-high units; cluster = smallest feature_no in the group."""
    units = _units(spark, data_dir)
    weights = _weights(units)
    lm = G.local_moran(units.drop("geometry"), weights, "value")
    hh = stage(lm.filter(F.col("quadrant") == 1).select("zoning", F.col("feature_no").alias("node")), "high_high_units")
    edges = weights.join(hh.withColumnRenamed("node", "src"), ["zoning", "src"], "left_semi").join(
        hh.withColumnRenamed("node", "dst"), ["zoning", "dst"], "left_semi"
    )
    labels = G.connected_components(hh, edges)
    sizes = labels.groupBy("zoning", "label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, ["zoning", "label"]).select(
        "zoning", F.col("node").cast("int").alias("feature_no"), F.col("label").cast("int").alias("cluster"), "size"
    )
