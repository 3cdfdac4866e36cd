"""Column profiles of log-structured tables from the statistics in their commit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators import deltalog as L
from lakescope.operators.joins import join_dimension

SCHEMA_TEXT = "fields array<struct<name string, type string>>"
STATS_TEXT = "numRecords long, minValues map<string, string>, maxValues map<string, string>, nullCount map<string, string>"
#: Column types whose least and greatest values are reported.
WHOLE_NUMBERS = ("byte", "short", "integer", "long")


def table_columns(log: DataFrame) -> DataFrame:
    """Top-level columns of each table's newest schema: (tablePath, position, column, type)."""
    newest = L.newest_per_root(log, "metaData", ["schemaString"])
    fields = newest.select("tablePath", F.posexplode(F.from_json("schemaString", SCHEMA_TEXT)["fields"]).alias("position", "field"))
    nested = F.get_json_object("field.type", "$.type")  # nested types are JSON objects themselves
    return fields.select(
        "tablePath", "position", F.col("field.name").alias("column"), F.coalesce(nested, "field.type").alias("type")
    )


def current_statistics(log: DataFrame) -> DataFrame:
    """The parsed statistics of each table's current files, one row per file: (tablePath, stats)."""
    acts = L.with_root_version(log).where("add IS NOT NULL OR remove IS NOT NULL")
    acts = acts.select(
        "tablePath",
        P.decode_log_path(F.coalesce("add.path", "remove.path")).alias("path"),
        (F.col("version") * 2 + F.col("add").isNotNull().cast("int")).alias("_order"),
        F.struct("add.stats").alias("_add"),
    )
    newest = acts.groupBy("tablePath", "path").agg(F.max("_order").alias("_order"), F.max_by("_add", "_order").alias("_add"))
    return newest.where("_order % 2 = 1").select("tablePath", F.from_json("_add.stats", STATS_TEXT).alias("stats"))


def column_profile(log: DataFrame) -> DataFrame:
    """Every column of every table with its records, nulls and value range, without reading table data.

    ``files`` says how many current files state a null count for the column;
    ``records`` and ``nulls`` are sums over these.
    """
    stats = current_statistics(log)
    named = F.array_distinct(F.flatten(F.array_compact(F.array(*(F.map_keys(f"stats.{m}") for m in ("nullCount", "minValues", "maxValues"))))))
    each = stats.select("tablePath", "stats", F.explode(named).alias("column"))

    def entry(of: str) -> F.Column:
        return F.try_element_at(f"stats.{of}", F.col("column")).try_cast("long")

    known = (
        each.select(
            "tablePath", "column", F.col("stats.numRecords").alias("n"),
            entry("nullCount").alias("nulls"), entry("minValues").alias("low"), entry("maxValues").alias("high"),
        )
        .groupBy("tablePath", "column")
        .agg(
            F.count("nulls").alias("files"),
            F.sum(F.when(F.col("nulls").isNotNull(), F.col("n"))).alias("records"),
            F.sum("nulls").alias("nulls"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    whole = F.col("type").isin(*WHOLE_NUMBERS)
    return (
        table_columns(log)
        .join(known, ["tablePath", "column"], "left")
        .select(
            "tablePath", "position", "column", "type",
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "records", "nulls")),
            F.when(whole, F.col("low")).alias("min_value"),
            F.when(whole, F.col("high")).alias("max_value"),
        )
    )


def lookup_cost(log: DataFrame, cuts: int = 200) -> DataFrame:
    """How many of a table's current files a lookup of one value must read, for every whole-number column.

    A file must be read for the values from its least to its greatest one.
    ``most_read`` is the largest number of files that hold one same value in this
    sense, found by counting range starts and ends in order of their value; the
    values of a column are cut into ``cuts`` stretches of about as many starts and
    ends, so that no task counts through a whole table. ``avg_share`` is the mean
    share of files to read over all whole numbers from ``low`` to ``high``.
    """
    named = F.explode(F.map_keys("stats.minValues")).alias("column")
    low, high = (F.try_element_at(f"stats.{of}", F.col("column")).try_cast("long").alias(name) for of, name in (("minValues", "low"), ("maxValues", "high")))
    ranges = current_statistics(log).select("tablePath", "stats", named).select("tablePath", "column", low, high).where("low <= high")
    whole = table_columns(log).where(F.col("type").isin(*WHOLE_NUMBERS)).select("tablePath", "column").distinct()
    key = ["tablePath", "column"]
    ranges = join_dimension(ranges, whole, key, "left_semi", salt_by="low")
    width = F.col("high").cast("decimal(20,0)") - F.col("low") + 1
    totals = ranges.groupBy(*key).agg(F.count("*").alias("files"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum(width).alias("held"))
    ends = F.explode(F.array(F.struct(F.col("low").alias("value"), F.lit(0).alias("is_end")), F.struct(F.col("high").alias("value"), F.lit(1).alias("is_end"))))
    ends = ranges.select(*key, ends.alias("end")).select(*key, "end.*")
    steps = ends.groupBy(*key, "value", "is_end").agg(F.sum(1 - 2 * F.col("is_end")).alias("step"))
    bounds = steps.groupBy(*key).agg(F.percentile_approx("value", [k / cuts for k in range(1, cuts)]).alias("bounds"))
    steps = join_dimension(steps, bounds, key, salt_by="value").withColumn("part", F.expr("size(filter(bounds, b -> b < value))")).drop("bounds")
    in_order = Window.partitionBy(*key, "part").orderBy("value", "is_end")
    parts = steps.withColumn("open", F.sum("step").over(in_order)).groupBy(*key, "part").agg(F.sum("step").alias("step"), F.max("open").alias("most"))
    earlier = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("most", F.col("most") + F.coalesce(F.sum("step").over(earlier), F.lit(0)))
    share = F.col("held").cast("double") / F.col("files") / (F.col("high").cast("decimal(20,0)") - F.col("low") + 1).cast("double")
    most = parts.groupBy(*key).agg(F.max("most").alias("most_read"))
    return totals.join(most, key).select(*key, "files", "low", "high", "most_read", share.alias("avg_share"))
