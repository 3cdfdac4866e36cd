"""Replay the commit logs of log-structured tables as Spark aggregations.

Input rows are action lines of commit files (``lakescope.schemas.LOG_ACTIONS``):
a ``commit_path`` naming ``<root>/_delta_log/<20-digit version>.json`` and one
action struct. Rows may arrive in any order and repeat. The current state of
every table is a grouped ``max`` over (root, file path) of (version, is_add):
the newest action decides and, within one version, an add beats a remove.
That is one shuffle keyed on the file path, so a hot table spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakescope.functions import paths as P

VERSION_BLOCK = 1 << 16
#: Reader features that change which files and rows are current, or where the log lists them, in ways followed here.
KNOWN_FEATURES = ("deletionVectors", "v2Checkpoint")


def with_root_version(log: DataFrame) -> DataFrame:
    return log.withColumn("tablePath", P.log_root()).withColumn("version", P.log_version())


def file_actions(log: DataFrame) -> DataFrame:
    """Adds and removes as (tablePath, rel, path, version, is_add, size, ...).

    Each action line holds one action, so adds and removes come from one scan
    of the log. ``rel`` is the decoded path relative to the root and ``path``
    the full path. Exact repeats collapse later in the grouped max, so no
    de-duplication shuffle is needed here.
    """
    base = with_root_version(log).where(F.col("add").isNotNull() | F.col("remove").isNotNull())
    is_add = F.col("add").isNotNull()
    acts = base.select(
        "tablePath",
        "version",
        P.decode_log_path(F.when(is_add, F.col("add.path")).otherwise(F.col("remove.path"))).alias("rel"),
        F.when(is_add, F.lit(1)).otherwise(F.lit(0)).alias("is_add"),
        F.when(is_add, F.col("add.size")).otherwise(F.col("remove.size")).alias("size"),
        F.when(is_add, F.lit(None).cast("long")).otherwise(F.col("remove.deletionTimestamp")).alias(
            "deletionTimestamp"
        ),
    )
    return acts.withColumn("path", F.concat(F.col("tablePath"), F.lit("/"), F.col("rel")))


def deciding_actions(log: DataFrame) -> DataFrame:
    """The action that decides each (table, file): highest version, add over remove.

    The order is one long, version * 2 + is_add, so the grouped max and the
    max_by of the deciding action's size stay in fixed-width hash aggregation
    buffers. Columns: tablePath, path, version, is_add, size, deletionTimestamp.
    """
    acts = file_actions(log).withColumn("_order", F.col("version") * 2 + F.col("is_add"))
    decided = acts.groupBy("tablePath", "path").agg(
        F.max("_order").alias("_order"),
        F.max_by("size", "_order").alias("size"),
        F.max_by("deletionTimestamp", "_order").alias("deletionTimestamp"),
    )
    return decided.select(
        "tablePath",
        "path",
        F.floor(F.col("_order") / 2).cast("long").alias("version"),
        (F.col("_order") % 2).cast("int").alias("is_add"),
        "size",
        "deletionTimestamp",
    )


def live_files(log: DataFrame) -> DataFrame:
    """Files of each table's current version: (tablePath, path, size, version)."""
    return deciding_actions(log).where(F.col("is_add") == 1).select("tablePath", "path", "size", "version")


def hidden_rows(log: DataFrame) -> DataFrame:
    """Current files with the number of rows that a deletion vector hides: (tablePath, path, deleted_rows).

    ``log`` is read from storage; exports do not hold deletion vectors.
    """
    acts = with_root_version(log).where("add IS NOT NULL OR remove IS NOT NULL")
    acts = acts.select(
        "tablePath",
        F.concat("tablePath", F.lit("/"), P.decode_log_path(F.coalesce("add.path", "remove.path"))).alias("path"),
        (F.col("version") * 2 + F.col("add").isNotNull().cast("int")).alias("_order"),
        F.coalesce("add.deletionVector.cardinality", F.lit(0)).alias("_hidden"),
    )
    newest = acts.groupBy("tablePath", "path").agg(F.max("_order").alias("_order"), F.max_by("_hidden", "_order").alias("deleted_rows"))
    return newest.where("_order % 2 = 1").select("tablePath", "path", "deleted_rows")


def live_totals(log: DataFrame) -> DataFrame:
    """Live file count and bytes per table root."""
    return live_files(log).groupBy("tablePath").agg(
        F.count(F.lit(1)).alias("log_files"), F.sum("size").alias("log_bytes")
    )


def newest_per_root(log: DataFrame, action: str, fields: list[str]) -> DataFrame:
    """Fields of the highest-version action of one kind per root (max_by)."""
    base = with_root_version(log).where(F.col(action).isNotNull())
    latest = F.max_by(F.struct(*[F.col(f"{action}.{f}").alias(f) for f in fields]), F.col("version"))
    return base.groupBy("tablePath").agg(latest.alias("_n")).select(
        "tablePath", *[F.col(f"_n.{f}").alias(f) for f in fields]
    )


def detail_from_log(log: DataFrame) -> DataFrame:
    """Describe each table from its log alone (no storage listing, no connector).

    Three aggregations: per-root scalars (version, last commit time, newest
    protocol and creation time) in one fixed-width hash aggregate over the
    whole log; the newest partition columns over metaData rows only; and the
    live-file replay.
    """
    base = with_root_version(log)
    proto_version = F.when(F.col("protocol").isNotNull(), F.col("version"))
    meta_version = F.when(F.col("metaData").isNotNull(), F.col("version"))
    per_root = base.groupBy("tablePath").agg(
        F.max("version").alias("version"),
        F.max("commitInfo.timestamp").alias("lastModified"),
        F.max_by("protocol.minReaderVersion", proto_version).alias("minReaderVersion"),
        F.max_by("protocol.minWriterVersion", proto_version).alias("minWriterVersion"),
        F.max_by("metaData.createdTime", meta_version).alias("createdAt"),
    )
    partitioning = newest_per_root(log, "metaData", ["partitionColumns"])
    live = live_files(log).groupBy("tablePath").agg(
        F.count(F.lit(1)).alias("numFiles"), F.sum("size").alias("sizeInBytes")
    )
    return (
        per_root.join(live, "tablePath", "left")
        .join(partitioning, "tablePath", "left")
        .select(
            F.col("tablePath").alias("location"),
            "version",
            F.coalesce("numFiles", F.lit(0)).alias("numFiles"),
            F.coalesce("sizeInBytes", F.lit(0)).alias("sizeInBytes"),
            "partitionColumns",
            "minReaderVersion",
            "minWriterVersion",
            "createdAt",
            "lastModified",
        )
    )


def version_gaps(log: DataFrame) -> DataFrame:
    """Versions missing between each root's first and last version read.

    Gaps inside a block of 2^16 versions are found with a window over that
    (root, block); gaps between blocks with a window over per-block bounds,
    so no task ever holds all versions of one table.
    """
    present = (
        with_root_version(log)
        .where(F.col("version").isNotNull())
        .select("tablePath", "version")
        .distinct()
        .withColumn("_block", F.floor(F.col("version") / F.lit(VERSION_BLOCK)))
    )
    w_in = Window.partitionBy("tablePath", "_block").orderBy("version")
    inner = present.withColumn("_prev", F.lag("version").over(w_in)).select(
        "tablePath", (F.col("_prev") + 1).alias("lo"), (F.col("version") - 1).alias("hi")
    )
    bounds = present.groupBy("tablePath", "_block").agg(
        F.min("version").alias("_min"), F.max("version").alias("_max")
    )
    w_blocks = Window.partitionBy("tablePath").orderBy("_block")
    across = bounds.withColumn("_prev_max", F.lag("_max").over(w_blocks)).select(
        "tablePath", (F.col("_prev_max") + 1).alias("lo"), (F.col("_min") - 1).alias("hi")
    )
    gaps = inner.unionByName(across).where(F.col("lo") <= F.col("hi"))
    return gaps.select("tablePath", F.explode(F.sequence("lo", "hi")).alias("missing_version"))


def log_errors(log: DataFrame) -> DataFrame:
    """Problems that make a log's replay untrustworthy, as (object, stage, message):
    missing versions, and reader protocol versions above 1, unless the log names
    their features and a replay understands them all."""
    gaps = version_gaps(log).select(
        F.col("tablePath").alias("object"),
        F.lit("log").alias("stage"),
        F.concat(F.lit("commit version "), F.col("missing_version").cast("string"), F.lit(" is missing")).alias(
            "message"
        ),
    )
    proto = newest_per_root(log, "protocol", log.schema["protocol"].dataType.names)
    unknown = F.col("minReaderVersion") > 1
    if "readerFeatures" in proto.columns:
        unknown &= ~F.coalesce(F.size(F.array_except("readerFeatures", F.array(*map(F.lit, KNOWN_FEATURES)))) == 0, F.lit(False))
    unsupported = proto.where(unknown).select(
        F.col("tablePath").alias("object"),
        F.lit("log").alias("stage"),
        F.concat(
            F.lit("reader protocol version "), F.col("minReaderVersion").cast("string"), F.lit(" is not supported")
        ).alias("message"),
    )
    return gaps.unionByName(unsupported)


def describe_from_log(log: DataFrame) -> dict[str, DataFrame]:
    """Details of every table from its log, and the errors that qualify them."""
    return {"details": detail_from_log(log), "errors": log_errors(log)}


def protocol_summary(log: DataFrame) -> DataFrame:
    """Tables per (reader, writer) protocol pair; readers above 1 are unsupported."""
    proto = newest_per_root(log, "protocol", ["minReaderVersion", "minWriterVersion"])
    return proto.groupBy("minReaderVersion", "minWriterVersion").agg(
        F.count(F.lit(1)).alias("tables"),
    ).withColumn("supported", F.coalesce(F.col("minReaderVersion") == 1, F.lit(False)))


def commit_activity(log: DataFrame) -> DataFrame:
    """Commits per table and operation, with first and last commit time."""
    info = with_root_version(log).where(F.col("commitInfo").isNotNull())
    return info.groupBy("tablePath", F.col("commitInfo.operation").alias("operation")).agg(
        F.count_distinct("version").alias("commits"),
        F.min("commitInfo.timestamp").alias("first_ts"),
        F.max("commitInfo.timestamp").alias("last_ts"),
    )


def table_growth_by_day(log: DataFrame) -> DataFrame:
    """Files and bytes added and files removed per table and UTC commit day.

    Each commit's day comes from its commitInfo timestamp; exact repeats of an
    action line count once. Repeats are found on the action's fields with the
    long file statistics text replaced by its 64-bit hash, which keeps the
    de-duplication shuffle narrow.
    """
    base = with_root_version(log)
    day = F.date_from_unix_date(F.floor(F.col("commitInfo.timestamp") / F.lit(86_400_000)).cast("int"))
    days = (
        base.where(F.col("commitInfo").isNotNull())
        .groupBy("tablePath", "version")
        .agg(F.max(day).alias("day"))
    )
    add_key = F.when(
        F.col("add").isNotNull(),
        F.struct(
            "add.path", "add.size", "add.modificationTime", "add.dataChange", F.xxhash64("add.stats").alias("stats")
        ),
    )
    changes = (
        log.where(F.col("add").isNotNull() | F.col("remove").isNotNull())
        .select("commit_path", add_key.alias("_add"), F.col("remove").alias("_remove"))
        .distinct()
    )
    per_version = with_root_version(changes).groupBy("tablePath", "version").agg(
        F.count("_add").alias("added_files"),
        F.sum("_add.size").alias("added_bytes"),
        F.count("_remove").alias("removed_files"),
    )
    return (
        per_version.join(days, ["tablePath", "version"], "left")
        .groupBy("tablePath", "day")
        .agg(
            F.sum("added_files").alias("added_files"),
            F.sum("added_bytes").alias("added_bytes"),
            F.sum("removed_files").alias("removed_files"),
        )
    )
