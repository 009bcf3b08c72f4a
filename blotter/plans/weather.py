"""Weather covariates: extraction from stored daily pages and rank correlation with daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.stats import t_test_p_value
from blotter.operators.stats import partial_effects, spearman_test
from blotter.operators.text import cell_after_label, latest_per_key, value_after_label
from blotter.plans.series import daily_borough_panel
from blotter.session import stage
from blotter.sources.complaints import table

# Page labels of the five daily measures.
MEASURE_LABELS = {
    "temp": "Mean Temperature",
    "humidity": "Average Humidity",
    "precipitation": "Precipitation",
    "snowfall": "Snow",
    "max_wind": "Max Wind Speed",
}


def extract_weather(pages: DataFrame) -> DataFrame:
    """Daily measures from the latest fetch of each day's page; missing or non-numeric values are NULL."""
    latest = latest_per_key(pages.select("page_date", "html", "fetched_at"), "page_date", "fetched_at")
    html = F.col("html")
    measures = {
        name: cell_after_label(html, label) if name == "humidity" else value_after_label(html, label)
        for name, label in MEASURE_LABELS.items()
    }
    return latest.select(F.col("page_date").alias("date"), *[c.alias(n) for n, c in measures.items()])


def weather_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature, humidity, precipitation, snowfall and wind from the stored weather pages."""
    return extract_weather(table(spark, data_dir, "weather_pages"))


def weather_count_correlation(
    spark: SparkSession, data_dir: str, measures: tuple[str, ...] = ("temp", "humidity", "precipitation", "max_wind"),
) -> DataFrame:
    """Spearman correlation of each daily complaint series with each weather measure."""
    panel = daily_borough_panel(spark, data_dir)
    weather = weather_extract(spark, data_dir)
    joined = panel.join(weather, "date", "inner")
    long = joined.select(
        "series", "date", F.col("n").cast("double").alias("x"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("y")) for m in measures])).alias("m"),
    ).select("series", "date", "x", "m.measure", "m.y")
    long = stage(long, "series_weather")
    tested = spearman_test(long, "x", "y", ["series", "measure"])
    return tested.select("series", "measure", "n", "rho", "p_value")


def snowfall_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of each daily complaint series with snowfall."""
    return weather_count_correlation(spark, data_dir, ("snowfall",)).select("series", "n", "rho", "p_value")


def weather_effect_model(spark: SparkSession, data_dir: str, measures: tuple[str, ...] = ("temp", "humidity", "snowfall", "max_wind")) -> DataFrame:
    """How many more complaints a day brings per unit of each weather measure, with weekday, month and year held fixed."""
    panel = stage(daily_borough_panel(spark, data_dir), "daily_panel")
    days = panel.join(weather_extract(spark, data_dir), "date").withColumns({"weekday": F.weekday("date"), "month": F.month("date"), "year": F.year("date")})
    fits = partial_effects(days, "n", measures, ["weekday", "month", "year"], "series")
    every = panel.select("series").distinct().withColumn("measure", F.explode(F.array(*map(F.lit, measures))))
    t = F.try_divide("effect", "std_error")
    return every.join(fits, ["series", "measure"], "left").select(
        "series", "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n_days"), "effect", "std_error", t.alias("t"), t_test_p_value(t, F.col("df")).alias("p_value"))
