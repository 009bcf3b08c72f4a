"""Zone layers: GeoJSON in, GeoJSON lines out.

Zones are rows (zone_id, zoning, feature_no, borough, geometry) where geometry is always the
multi-polygon nesting: parts, rings, vertices ``[x, y]``. Polygon features become one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_COLLECTION = T.StructType([T.StructField("features", T.ArrayType(_FEATURE))])


def read_zones(spark: SparkSession, path: str, zoning: str, id_property: str,
               borough_property: str | None = None) -> DataFrame:
    """Polygon and MultiPolygon features of a GeoJSON FeatureCollection, numbered in file order.

    Coordinates are read as text and decoded by geometry type, so both kinds share one schema.
    Property values are kept as text, so ids keep their leading zeros.
    """
    raw = spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("feature_no", "f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    geometry = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    )
    borough = F.col("f.properties")[borough_property] if borough_property else F.lit(None).cast("string")
    return feats.select(
        F.col("f.properties")[id_property].alias("zone_id"),
        F.lit(zoning).alias("zoning"),
        F.col("feature_no").cast("int"),
        borough.alias("borough"),
        geometry.alias("geometry"),
    ).filter(F.col("geometry").isNotNull())


def geojson_lines(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature per row as a ``value`` text column; other columns become properties."""
    props = [c for c in df.columns if c != geometry]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col(geometry).alias("coordinates")).alias("geometry"),
    )
    return df.select(F.to_json(feature).alias("value"))


def write_zones(df: DataFrame, path: str, partition_by: str | None = "zoning") -> None:
    """Writes GeoJSON lines, one folder per ``partition_by`` value; replaces earlier output."""
    if partition_by:
        lines = geojson_lines(df).withColumn(partition_by, F.get_json_object("value", f"$.properties.{partition_by}"))
        lines.write.mode("overwrite").partitionBy(partition_by).text(path)
    else:
        geojson_lines(df).write.mode("overwrite").text(path)
