"""Transit ridership: parsing pasted ridership lines, matching stations, locating them in postal
zones, and relating ridership change to complaint change per zone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators.names import near_names, plain_name
from blotter.operators.reshape import duplicate_keys
from blotter.operators.series import period_change
from blotter.operators.stats import linear_fit, pearson_test
from blotter.operators.text import clean_count, fold_row_pairs, split_station_label
from blotter.operators.zones import locate_points
from blotter.plans.counts import fixed_ymd
from blotter.plans.geo import points_of, postal_zone_years
from blotter.session import stage
from blotter.sources.complaints import complaints, table

YEARS = list(range(2010, 2016))
EARTH_METRES = 6_371_000.0


def parse_ridership(raw: DataFrame) -> DataFrame:
    """(station_no, station, routes, year, riders) from alternating label and number lines."""
    year_cols = [f"y{y}" for y in YEARS]
    pairs = fold_row_pairs(raw, "line_no", "y2010", year_cols)
    station, routes = split_station_label(F.col("label"))
    parsed = pairs.select(F.col("pair_no").alias("station_no"), station.alias("station"), routes.alias("routes"), *year_cols)
    long = parsed.select(
        "station_no", "station", "routes",
        F.explode(F.array(*[F.struct(F.lit(y).alias("year"), clean_count(f"y{y}").alias("riders")) for y in YEARS])).alias("r"),
    )
    return long.select("station_no", "station", "routes", "r.year", "r.riders")


def ridership_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station name, route list and yearly riders of every pasted ridership station."""
    return parse_ridership(table(spark, data_dir, "ridership_raw"))


def station_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names found in ridership, in entrances, or both, compared as exact text."""
    rid = ridership_parse(spark, data_dir).select("station_no", "station").distinct().groupBy("station").agg(
        F.count(F.lit(1)).cast("long").alias("n_ridership")
    )
    ent = table(spark, data_dir, "entrances").select("station", "line").distinct().groupBy("station").agg(
        F.count(F.lit(1)).cast("long").alias("n_entrances")
    )
    both = rid.join(ent, "station", "full")
    return both.select(
        "station",
        F.col("n_ridership").isNotNull().alias("in_ridership"),
        F.col("n_entrances").isNotNull().alias("in_entrances"),
        F.coalesce("n_ridership", F.lit(0)).cast("long").alias("n_ridership"),
        F.coalesce("n_entrances", F.lit(0)).cast("long").alias("n_entrances"),
    )


def locate_stations(entrances: DataFrame, zones: DataFrame) -> DataFrame:
    """Postal zone of each distinct (station, line), placed at its entrance with the smallest
    latitude, then longitude."""
    first = entrances.groupBy("station", "line").agg(F.min(F.struct("lat", "lon")).alias("_p"))
    pts = first.select(
        F.concat_ws("\u0001", "station", "line").alias("_key"), "station", "line", "_p.lat", "_p.lon"
    )
    postal = zones.filter(F.col("zoning") == "postal")
    located = locate_points(pts, postal, "_key", {"postal": ("zone_id", presets.POSTAL_NOT_FOUND)})
    return located.select("station", "line", "lat", "lon", "zone_id")


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal zone of every distinct station and line."""
    return locate_stations(table(spark, data_dir, "entrances"), table(spark, data_dir, "zones"))


def station_match_candidates(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """The station entrances that each ridership station most likely belongs to, despite spelling differences.

    The best candidate has the fewest edits, then the most routes in common, then the first name and line.
    """
    stations = parse_ridership(table(spark, data_dir, "ridership_raw")).filter(F.col("year") == YEARS[0])
    stations = stage(stations.select("station_no", "station", "routes", plain_name(F.col("station")).alias("name")), "ridership_stations")
    entrances = table(spark, data_dir, "entrances")
    # An entrance without routes still makes a candidate.
    lines = entrances.groupBy("station", "line").agg(F.array_distinct(F.flatten(F.collect_list("routes"))).alias("line_routes"))
    lines = stage(lines.select(F.col("station").alias("match_station"), F.col("line").alias("match_line"), "line_routes", plain_name(F.col("station")).alias("match_name")), "station_lines")

    near = near_names(stations.select("name").filter("name IS NOT NULL"), lines.select(F.col("match_name").alias("name")), edits)
    shared = F.size(F.array_remove(F.array_intersect("routes", "line_routes"), "0"))
    pairs = stations.join(near, F.col("name") == F.col("left")).join(lines, F.col("right") == F.col("match_name"))
    best = pairs.groupBy("station_no").agg(F.min(F.struct("edits", (-shared).alias("fewer"), "match_station", "match_line")).alias("best"))
    zones = locate_stations(entrances, table(spark, data_dir, "zones")).select(
        F.col("station").alias("match_station"), F.col("line").alias("match_line"), "zone_id")
    matched = best.select("station_no", "best.match_station", "best.match_line", "best.edits", (-F.col("best.fewer")).alias("shared_routes"))
    matched = matched.join(zones, ["match_station", "match_line"], "left")
    return stations.select("station_no", "station").join(matched, "station_no", "left").select(
        "station_no", "station", "match_station", "match_line", "edits", "shared_routes", "zone_id")


def zone_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per postal zone and start year, for the years that ridership covers."""
    years = postal_zone_years(spark, data_dir, P.fixed_year("d"))
    return stage(years.filter(F.col("year").between(YEARS[0], YEARS[-1])), "zone_years")


def zone_panel(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Per postal zone and year 2010-2015: riders of uniquely matched stations and complaint totals,
    with their year-on-year fractional changes. ``incidents`` are those of ``zone_years`` if at hand."""
    incidents = incidents or zone_years(spark, data_dir)
    stations = station_zones(spark, data_dir)
    unique = stations.groupBy("station").agg(
        F.count(F.lit(1)).alias("_pairs"), F.first("zone_id").alias("zone_id")
    ).filter((F.col("_pairs") == 1) & (F.col("zone_id") != presets.POSTAL_NOT_FOUND))
    riders = ridership_parse(spark, data_dir).join(unique.select("station", "zone_id"), "station").groupBy(
        "zone_id", "year"
    ).agg(F.sum("riders").cast("long").alias("riders"))

    panel = riders.filter(F.col("riders").isNotNull() & F.col("year").between(YEARS[0], YEARS[-1])).join(
        incidents, ["zone_id", "year"], "left"
    ).withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("long"))
    panel = period_change(panel, "zone_id", "year", "riders", "rider_change")
    panel = period_change(panel, "zone_id", "year", "incidents", "incident_change")
    return stage(
        panel.select("zone_id", F.col("year").cast("int"), "riders", "incidents", "rider_change", "incident_change"),
        "zone_panel",
    )


def zone_ridership_incident_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal zone and year, ridership and complaint totals with year-on-year changes."""
    return zone_panel(spark, data_dir)


def ridership_incident_regression(
    spark: SparkSession, data_dir: str, limit: float = 0.25, busy_share: float = 0.5, lag: int = 1,
) -> DataFrame:
    """Regresses ridership change on complaint change per zone and year in three models.

    'all': every zone-year with both changes strictly under ``limit`` in absolute value.
    'busy': the same for zones whose total complaints are at or above the ``busy_share`` quantile.
    'busy_lagged': busy zones, complaint change in year t against ridership change in year t + lag.
    Each row holds Pearson r with its p-value and the least-squares fit with its statistics.
    """
    panel = zone_panel(spark, data_dir)
    totals = panel.groupBy("zone_id").agg(F.sum("incidents").alias("_total"))
    # One row per postal zone, so the cut is a window over a table bounded by the zone layer.
    cut = F.percentile("_total", busy_share).over(Window.partitionBy())
    busy = totals.withColumn("_cut", cut).filter(F.col("_total") >= F.col("_cut")).select("zone_id")
    trimmed = panel.filter((F.abs("rider_change") < limit) & (F.abs("incident_change") < limit)).select(
        "zone_id", "year", "rider_change", "incident_change"
    )
    lead = panel.select("zone_id", (F.col("year") - lag).alias("year"), F.col("rider_change").alias("rider_change_next"))
    lagged = panel.join(busy, "zone_id", "left_semi").join(lead, ["zone_id", "year"]).filter(
        (F.abs("rider_change_next") < limit) & (F.abs("incident_change") < limit)
    ).select("zone_id", "year", F.col("rider_change_next").alias("rider_change"), "incident_change")
    models = (
        trimmed.withColumn("model", F.lit("all"))
        .unionByName(trimmed.join(busy, "zone_id", "left_semi").withColumn("model", F.lit("busy")))
        .unionByName(lagged.withColumn("model", F.lit("busy_lagged")).select(*trimmed.columns, "model"))
    )
    corr = pearson_test(models, "incident_change", "rider_change", ["model"]).select(
        "model", "n", "r", F.col("p_value").alias("r_p_value")
    )
    fit = linear_fit(models, "rider_change", "incident_change", ["model"]).drop("n")
    return corr.join(fit, "model", "left")


def ridership_lead_lag_study(
    spark: SparkSession, data_dir: str, min_totals: tuple[int, ...] = (0, 1000), lags: tuple[int, ...] = (-1, 0, 1), limit: float = 0.25,
) -> DataFrame:
    """Relates ridership change in a year to complaint change ``lag`` years later, per postal zone.

    Each of ``min_totals`` keeps the zones with at least so many complaints in all years. Changes of
    ``limit`` or more take no part. There is a row for each total and lag, also without pairs.
    """
    incidents = zone_years(spark, data_dir)
    panel = zone_panel(spark, data_dir, incidents)
    totals = incidents.groupBy("zone_id").agg(F.sum("incidents").alias("total"))
    small = lambda df, c: df.filter(F.abs(c) < limit).select("zone_id", "year", c)
    each = lambda values: F.explode(F.array(*[F.lit(v) for v in values]))
    riders = small(panel, "rider_change").withColumn("lag", each(lags)).withColumn("year", F.col("year") + F.col("lag"))
    pairs = riders.join(small(panel, "incident_change"), ["zone_id", "year"]).join(totals, "zone_id", "left").fillna(0, ["total"])
    pairs = stage(pairs.withColumn("min_total", each(min_totals)).filter("total >= min_total"), "change_pairs")

    keys = ["min_total", "lag"]
    fit = linear_fit(pairs, "rider_change", "incident_change", keys).select(*keys, "slope", "intercept")
    test = pearson_test(pairs, "incident_change", "rider_change", keys).select(*keys, "n", "r", "p_value")
    rows = spark.range(1).select(each(min_totals).alias("min_total")).select("min_total", each(lags).alias("lag"))
    out = rows.join(test, keys, "left").join(fit, keys, "left").fillna(0, ["n"])
    return out.select(*keys, "n", "slope", "intercept", "r", "p_value")


def near_stations(points: DataFrame, entrances: DataFrame, metres: float, cell: float = 0.0025) -> DataFrame:
    """Distinct (station, lat_lon) of ``points`` (lat_lon, lat, lon) at most ``metres`` from an entrance.

    Entrances list the grid cells that their circle can touch and points fall in one, so both meet in an
    equi-join. Distances follow a sphere.
    """
    reach = math.degrees(metres / EARTH_METRES) * 1.001
    # Meridians draw together towards the poles, so a circle spans more degrees of longitude there.
    wide = F.least(F.lit(180.0), F.try_divide(F.lit(reach), F.cos(F.radians(F.least(F.abs("e_lat") + reach, F.lit(89.9))))))
    cells = lambda c, r: F.explode(F.sequence(F.floor((F.col(c) - r) / cell).cast("long"), F.floor((F.col(c) + r) / cell).cast("long")))
    doors = entrances.select("station", F.col("lat").alias("e_lat"), F.col("lon").alias("e_lon")).distinct()
    doors = doors.withColumn("cx", cells("e_lon", wide)).withColumn("cy", cells("e_lat", F.lit(reach)))
    placed = points.filter("abs(lat) <= 90 AND abs(lon) <= 180").select("lat_lon", "lat", "lon",
        F.floor(F.col("lon") / cell).cast("long").alias("cx"), F.floor(F.col("lat") / cell).cast("long").alias("cy"))
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "e_lat") + F.cos(F.radians("lat")) * F.cos(F.radians("e_lat")) * half("lon", "e_lon")
    distance = 2 * EARTH_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return placed.join(doors, ["cx", "cy"]).filter(distance <= metres).select("station", "lat_lon").distinct()


def station_incident_rates(spark: SparkSession, data_dir: str, metres: float = 250.0) -> DataFrame:
    """Complaints within ``metres`` of each station's entrances per year, and per million riders.

    A complaint counts once for every station it is near. Riders are NULL for names that the ridership
    table has not exactly once.
    """
    year, _, _ = fixed_ymd("d")
    raw = complaints(spark, data_dir).groupBy(P.blank_to_null("lat_lon").alias("lat_lon"), F.col("cmplnt_fr_dt").alias("d")).agg(
        F.count("*").alias("_n"))
    rows = raw.groupBy("lat_lon", year.alias("year")).agg(F.sum("_n").alias("_n")).filter(F.col("year").between(YEARS[0], YEARS[-1]))
    rows = stage(rows, "point_year_rows")
    entrances = table(spark, data_dir, "entrances")
    near = near_stations(points_of(rows.groupBy("lat_lon").agg(F.sum("_n").alias("n"))), entrances, metres)
    incidents = near.join(rows, "lat_lon").groupBy("station", "year").agg(F.sum("_n").alias("incidents"))

    riders = ridership_parse(spark, data_dir).groupBy("station", "year").agg(
        F.count_distinct("station_no").alias("_stations"), F.max("riders").alias("riders")).filter("_stations = 1")
    grid = entrances.select("station").distinct().select("station", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("year"))
    out = grid.join(incidents, ["station", "year"], "left").join(riders, ["station", "year"], "left").fillna(0, ["incidents"])
    rate = F.try_divide(1e6 * F.col("incidents"), F.col("riders"))
    return out.select("station", "year", "incidents", "riders", rate.alias("per_million"))


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names shared by several (station, line) pairs of the entrances.

    Ridership rows with such names cannot be placed in one zone, so the panel leaves them out;
    this lists them for review.
    """
    pairs = table(spark, data_dir, "entrances").select("station", "line").distinct()
    return duplicate_keys(pairs, ["station"]).withColumnRenamed("n", "n_lines")


DUPLICATE_STATION_NAMES_SQL = """SELECT station, count(*) AS n_lines FROM (SELECT DISTINCT station, line FROM entrances)
GROUP BY 1 HAVING count(*) > 1"""
