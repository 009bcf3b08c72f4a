"""Mixing document sources to target weights.

Every document gets a hash-random key. Within a source, documents are taken in order of the key, whole
passes first, then up to the exact word where the source's target is reached. Keys are cut into ranges;
sums of sizes over ranges, then within the one range that holds the cut, give every prefix sum that is
needed without ordering a source in one task. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import stage

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2.0
#: Documents in one range of keys, about.
RANGE_ROWS = 50_000
#: Most sources whose plan is sent to all tasks; a row is a name and six numbers.
BROADCAST_SOURCES = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each.

    Sources by code point, null last, take ``weights`` in turn, repeating. Together they get ``share``
    of all sizes; none gets more than ``most_passes`` times its size, and what a source cannot take goes
    to the others by weight. There is one row for each source name, so one task can order them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_passes))
    # Sources fill up in order of most / weight. With the first k full, the others would get `level` words
    # for each unit of weight; that grows as long as full sources leave words over, so the largest is right.
    filling = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", turn).withColumn("most", most).withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def _key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.lit("mix"), F.col(id_column).cast("string"), F.col(text_column).cast("string"))


def _range(bits: int) -> Column:
    return F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, most_passes: float, range_rows: int) -> DataFrame:
    """How much of each source is taken: its target, whole ``passes``, and where the last pass ends.

    The last pass takes documents with a key below ``cut`` whole, and ``cut_words`` of each with that key.
    """
    bits = max(0, (sized.count() // range_rows).bit_length())
    sums = stage(sized.groupBy("source", _range(bits).alias("range")).agg(F.sum("size").alias("size")), "ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_passes)
    words = F.round("target").cast("long")
    targets = stage(targets.withColumn("passes", F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0)).cast("long"))
                    .withColumn("rest", words - F.col("passes") * F.col("source_size")), "targets")

    def crossing(rows: DataFrame, place: str, keys: list[str]) -> DataFrame:
        """The row in which the running sum of sizes passes what is still to take."""
        up_to = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        taken = rows.withColumn("before", F.coalesce(F.sum("size").over(up_to), F.lit(0)))
        return taken.filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))

    same = F.col("source").eqNullSafe(F.col("name"))
    left = targets.select(F.col("source").alias("name"), "rest").filter("rest > 0")
    edge = crossing(sums.join(left, same), "range", ["source"])
    edge = edge.select("name", F.col("range").alias("edge"), (F.col("rest") - F.col("before")).alias("rest"))
    near = sized.join(edge, same & (_range(bits) == F.col("edge")))
    near = near.groupBy("source", "key", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    cut = crossing(near, "key", ["source"]).select(
        F.col("source").alias("name"), F.col("key").alias("cut"),
        F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    plan = targets.join(cut, same, "left").select(F.col("source").alias("name"), "source_size", "target", "passes", "cut", "cut_words")
    plan = stage(plan, "plan")
    # A source can hold a third of all documents. Sent to all tasks, the plan leaves them where they are;
    # with very many sources, the join is left to the planner.
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _last_pass() -> tuple[Column, Column]:
    """Whether the last pass takes a document whole, and how many of its words it takes otherwise."""
    return F.coalesce(F.col("key") < F.col("cut"), F.lit(False)), F.when(F.col("key") == F.col("cut"), F.col("cut_words")).otherwise(0)


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"),
                       _key(id_column, text_column).alias("key"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_passes: float = MOST_PASSES,
             range_rows: int = RANGE_ROWS, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """How many words of each document a mix takes.

    One row per document: its id, ``size`` (words), its source's ``source_size`` and ``target``, and
    ``taken``, the words taken over all passes. The words taken of a source add up to its target, rounded.
    Rows that repeat an id and text share a cut evenly. Null texts and texts without words have size 0
    and are taken 0; a null source is a source of its own. Reruns give the same mix.
    """
    sized = stage(_sized(docs, id_column, text_column, source_column), "sizes")
    plan = _plan(sized, weights, share, most_passes, range_rows)
    whole, words = _last_pass()
    return sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.when(whole, F.col("size")).otherwise(words)).cast("long").alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_passes: float = MOST_PASSES,
        range_rows: int = RANGE_ROWS, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """The mixed documents: rows of ``docs``, once for each pass that takes them, with the same columns.

    The document at which a source's target is reached ends there; its text keeps its first words.
    Documents without words cannot count towards a target and stay once.
    """
    sized = stage(_sized(docs, id_column, text_column, source_column), "sizes")
    plan = _plan(sized, weights, share, most_passes, range_rows)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), _key(id_column, text_column).alias("key"),
                       (~F.coalesce(F.col(text_column).cast("string").rlike(WORD), F.lit(False))).alias("wordless"))
    whole, words = _last_pass()
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
    passes = F.when(F.col("wordless"), 1).otherwise(F.col("passes") + whole.cast("long")).cast("int")
    part = F.when(F.col("wordless"), 0).otherwise(words).cast("int")
    # Zero stands for a whole document, other numbers for the words of the cut one.
    takes = F.concat(F.array_repeat(F.lit(0), passes), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    taken = rows.withColumn("words", F.explode(takes))
    text = F.col("row").getField(text_column)
    first = F.array_join(F.slice(F.regexp_extract_all(text.cast("string"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("words")), "")
    return taken.select(*[
        F.when(F.col("words") == 0, text).otherwise(first).alias(c) if c == text_column else F.col("row").getField(c).alias(c)
        for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of each of the ``documents``."""
    return mix_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
