"""Cross-column audits: date order and coordinate boxes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse as P


@dataclass(frozen=True)
class Box:
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """Edges inside."""
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)

    def strictly_contains(self, lat: Column, lon: Column) -> Column:
        """Edges outside."""
        return (
            (lat > self.lat_min) & (lat < self.lat_max) & (lon > self.lon_min) & (lon < self.lon_max)
        )


def area_box(bounds: DataFrame, area: str) -> Box:
    """The box of one named area. Areas are unique, so this reads a single row."""
    rows = bounds.filter(F.col("area") == area).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"area_bounds must hold exactly one row for {area!r}, found {len(rows)}")
    r = rows[0]
    return Box(r["lat_min"], r["lat_max"], r["lon_min"], r["lon_max"])


def date_order_flag(
    earlier: str, later: str, range_col: str, first_year: int, last_year: int,
    both_in_range: bool = False,
) -> Column:
    """'Y' when the ``earlier`` column's date is strictly before the ``later`` column's date.

    Both dates use the fixed-position parse and must be real days; the year of ``range_col``
    (and of the other column when ``both_in_range``) must lie in the inclusive range, else 'N'.
    """
    years = list(range(first_year, last_year + 1))
    d_early = P.fixed_real_date(earlier)
    d_late = P.fixed_real_date(later)
    # A NULL date makes the comparison NULL, which counts as 'N'.
    ok = F.year(P.fixed_real_date(range_col)).isin(years)
    if both_in_range:
        other = earlier if range_col == later else later
        ok = ok & F.year(P.fixed_real_date(other)).isin(years)
    return F.when(ok & (d_early < d_late), F.lit("Y")).otherwise(F.lit("N"))
