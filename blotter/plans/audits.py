"""Audits of dates and coordinates.

The date audits flag rows whose dates are out of order; each writes the flagged rows as a
listing and returns the count per flag. The coordinate audits check points against the city
box, the island box and each borough's box from ``area_bounds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators.audits import area_box, date_order_flag
from blotter.operators.counts import count_by
from blotter.plans.sql import CLEAN, sql_blank, sql_double, sql_fixed_date
from blotter.session import output_path
from blotter.sources.complaints import complaints, table


def _date_audit(
    spark: SparkSession, data_dir: str, earlier: str, later: str, range_col: str,
    both_in_range: bool, name: str, listing_dir: str | None,
) -> DataFrame:
    years = presets.OCCURRENCE_YEARS
    flag = date_order_flag(earlier, later, range_col, years[0], years[1], both_in_range)
    # The flags are counted while the listing is written, so the complaints are read once.
    counts = Observation()
    flagged = complaints(spark, data_dir).withColumn("flag", flag).observe(counts, *(F.count_if(F.col("flag") == x).alias(x) for x in "NY"))
    listing = flagged.filter("flag = 'Y'").select(
        "cmplnt_num",
        P.fixed_real_date(later).alias(f"{later}_date"),
        P.fixed_real_date(earlier).alias(f"{earlier}_date"),
        F.col(later).alias(later),
        F.col(earlier).alias(earlier),
    )
    listing.write.mode("overwrite").parquet(listing_dir or output_path(spark, f"{name}_listing"))
    return spark.createDataFrame([(x, n) for x, n in counts.get.items() if n], "flag string, n long")


def report_before_start_audit(spark: SparkSession, data_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Complaints reported strictly before they started; writes the flagged rows."""
    return _date_audit(spark, data_dir, "rpt_dt", "cmplnt_fr_dt", "cmplnt_fr_dt", False,
                       "report_before_start", listing_dir)


def report_before_end_audit(spark: SparkSession, data_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Complaints reported strictly before they ended; writes the flagged rows."""
    return _date_audit(spark, data_dir, "rpt_dt", "cmplnt_to_dt", "cmplnt_to_dt", False,
                       "report_before_end", listing_dir)


def end_before_start_audit(spark: SparkSession, data_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Complaints whose end date is strictly before their start date; writes the flagged rows."""
    return _date_audit(spark, data_dir, "cmplnt_to_dt", "cmplnt_fr_dt", "cmplnt_fr_dt", True,
                       "end_before_start", listing_dir)


def _sql_order(earlier: str, later: str, range_col: str, both: bool) -> str:
    e, l, r = sql_fixed_date(earlier), sql_fixed_date(later), sql_fixed_date(range_col)
    cond = f"{e} IS NOT NULL AND {l} IS NOT NULL AND year({r}) BETWEEN 1965 AND 2015"
    if both:
        cond += f" AND year({e}) BETWEEN 1965 AND 2015 AND year({l}) BETWEEN 1965 AND 2015"
    return f"""WITH {CLEAN}
SELECT CASE WHEN {cond} AND {e} < {l} THEN 'Y' ELSE 'N' END AS flag, count(*) AS n FROM c GROUP BY 1"""


REPORT_BEFORE_START_AUDIT_SQL = _sql_order("rpt_dt", "cmplnt_fr_dt", "cmplnt_fr_dt", False)
REPORT_BEFORE_END_AUDIT_SQL = _sql_order("rpt_dt", "cmplnt_to_dt", "cmplnt_to_dt", False)
END_BEFORE_START_AUDIT_SQL = _sql_order("cmplnt_to_dt", "cmplnt_fr_dt", "cmplnt_fr_dt", True)


def _points(df: DataFrame) -> DataFrame:
    """Complaints with their point. Flags are counted as the rows are read, so no point is shuffled."""
    return df.withColumn("lat", P.to_double("latitude")).withColumn("lon", P.to_double("longitude"))


def city_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points inside the city box ('NYC', edges inside), outside ('NOT NYC') or unparseable ('N/A')."""
    city = area_box(table(spark, data_dir, "area_bounds"), "CITY")
    pts = _points(complaints(spark, data_dir))
    lat, lon = F.col("lat"), F.col("lon")
    flag = (
        F.when(lat.isNull() | lon.isNull(), "N/A")
        .when(city.contains(lat, lon), "NYC")
        .otherwise("NOT NYC")
    )
    return pts.groupBy(flag.alias("flag")).agg(F.count("*").alias("n"))


_LAT, _LON = sql_double("latitude"), sql_double("longitude")
CITY_BOUNDS_AUDIT_SQL = f"""WITH {CLEAN}, b AS (SELECT * FROM area_bounds WHERE area = 'CITY')
SELECT CASE WHEN {_LAT} IS NULL OR {_LON} IS NULL THEN 'N/A'
WHEN {_LAT} BETWEEN b.lat_min AND b.lat_max AND {_LON} BETWEEN b.lon_min AND b.lon_max THEN 'NYC'
ELSE 'NOT NYC' END AS flag, count(*) AS n FROM c, b GROUP BY 1"""


def area_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points checked against their borough's box, with the island box reported apart.

    In order: 'N/A' unparseable; 'RIKERS' inside the island box (edges inside); 'INVALID <borough>'
    on or outside the named borough's box; else 'VALID', unknown and blank boroughs included.
    """
    bounds = table(spark, data_dir, "area_bounds")
    rikers = area_box(bounds, "RIKERS")
    boroughs = bounds.filter(F.col("pct_min").isNotNull() & F.col("pct_max").isNotNull()).select(
        F.col("area").alias("boro_nm"), "lat_min", "lat_max", "lon_min", "lon_max"
    )
    pts = _points(complaints(spark, data_dir)).join(boroughs, "boro_nm", "left")
    lat, lon = F.col("lat"), F.col("lon")
    outside = (
        (lat <= F.col("lat_min")) | (lat >= F.col("lat_max"))
        | (lon <= F.col("lon_min")) | (lon >= F.col("lon_max"))
    )
    flag = (
        F.when(lat.isNull() | lon.isNull(), "N/A")
        .when(rikers.contains(lat, lon), "RIKERS")
        .when(F.col("lat_min").isNotNull() & outside, F.concat(F.lit("INVALID "), F.col("boro_nm")))
        .otherwise("VALID")
    )
    return pts.groupBy(flag.alias("flag")).agg(F.count("*").alias("n"))


AREA_BOUNDS_AUDIT_SQL = f"""WITH {CLEAN}, r AS (SELECT * FROM area_bounds WHERE area = 'RIKERS'),
b AS (SELECT * FROM area_bounds WHERE pct_min IS NOT NULL AND pct_max IS NOT NULL),
p AS (SELECT {_LAT} AS lat, {_LON} AS lon, boro_nm FROM c)
SELECT CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN 'N/A'
WHEN p.lat BETWEEN r.lat_min AND r.lat_max AND p.lon BETWEEN r.lon_min AND r.lon_max THEN 'RIKERS'
WHEN b.area IS NOT NULL AND (p.lat <= b.lat_min OR p.lat >= b.lat_max OR p.lon <= b.lon_min OR p.lon >= b.lon_max)
THEN 'INVALID ' || b.area ELSE 'VALID' END AS flag, count(*) AS n
FROM p CROSS JOIN r LEFT JOIN b ON p.boro_nm = b.area GROUP BY 1"""


def rikers_precinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per precinct text, split into strictly inside the island box, other, and unparseable."""
    rikers = area_box(table(spark, data_dir, "area_bounds"), "RIKERS")
    pts = _points(complaints(spark, data_dir))
    lat, lon = F.col("lat"), F.col("lon")
    location = (
        F.when(lat.isNull() | lon.isNull(), "Other (Invalid)")
        .when(rikers.strictly_contains(lat, lon), "RIKERS ISLAND")
        .otherwise("Other")
    )
    return pts.groupBy(
        location.alias("location"), P.blank_to_null("addr_pct_cd").alias("precinct")
    ).agg(F.count("*").alias("n"))


RIKERS_PRECINCT_COUNTS_SQL = f"""WITH {CLEAN}, r AS (SELECT * FROM area_bounds WHERE area = 'RIKERS')
SELECT CASE WHEN {_LAT} IS NULL OR {_LON} IS NULL THEN 'Other (Invalid)'
WHEN {_LAT} > r.lat_min AND {_LAT} < r.lat_max AND {_LON} > r.lon_min AND {_LON} < r.lon_max THEN 'RIKERS ISLAND'
ELSE 'Other' END AS location, {sql_blank('addr_pct_cd')} AS precinct, count(*) AS n FROM c, r GROUP BY 1, 2"""
