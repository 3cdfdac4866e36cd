"""Operators over catalog listings: databases, tables and their descriptions.

Listings have one row per database or table, so these relations are small
next to file inventories; they still stay DataFrames end to end so that a
catalog of hundreds of thousands of tables never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators.stats import distinct_details, short_name


def databases_of(databases: DataFrame, catalog: str) -> DataFrame:
    """Databases of one catalog, each tagged with the catalog name."""
    return databases.where(F.col("catalogName") == catalog).select("databaseName", "catalogName")


def persistent_only(tables: DataFrame) -> DataFrame:
    """Drop session views: temporary entries, which carry an empty database name."""
    return tables.where(~F.col("isTemporary") & (F.col("namespace") != ""))


def tables_of(tables: DataFrame, database: str, catalog: str | None = None) -> DataFrame:
    """Persistent tables and views of one database as (database, tableName)."""
    rows = persistent_only(tables).where(F.col("namespace") == database)
    if catalog is not None:
        rows = rows.where(F.col("catalogName") == catalog)
    return rows.select(F.col("namespace").alias("database"), "tableName").distinct()


def all_catalog_tables(tables: DataFrame) -> DataFrame:
    """Persistent tables of every database of every catalog, catalog kept."""
    return persistent_only(tables).select(
        "catalogName", F.col("namespace").alias("database"), "tableName"
    ).distinct()


def stored_table_pairs(tables: DataFrame, catalog: str | None = None) -> DataFrame:
    """(database, tableName) pairs to keep in the table bookkeeping table."""
    rows = persistent_only(tables)
    if catalog is not None:
        rows = rows.where(F.col("catalogName") == catalog)
    return rows.select(F.col("namespace").alias("database"), "tableName").distinct()


def namesake_collisions(tables: DataFrame) -> DataFrame:
    """(database, table) names listed under more than one catalog."""
    return (
        all_catalog_tables(tables)
        .groupBy("database", "tableName")
        .agg(F.array_sort(F.collect_set("catalogName")).alias("catalogs"))
        .where(F.size("catalogs") > 1)
    )


def catalog_storage_summary(databases: DataFrame, tables: DataFrame, details: DataFrame) -> DataFrame:
    """Per catalog: databases, persistent tables listed, and how many are described."""
    dbs = databases.groupBy("catalogName").agg(F.count_distinct("databaseName").alias("databases"))
    described = details.select(
        F.col("dbname").alias("database"), short_name().alias("tableName"), F.lit(1).alias("_d")
    ).distinct()
    listed = all_catalog_tables(tables).join(described, ["database", "tableName"], "left")
    per_catalog = listed.groupBy("catalogName").agg(
        F.count(F.lit(1)).alias("tables"), F.count("_d").alias("described")
    )
    return dbs.join(per_catalog, "catalogName", "left").select(
        "catalogName",
        "databases",
        F.coalesce("tables", F.lit(0)).cast("long").alias("tables"),
        F.coalesce("described", F.lit(0)).cast("long").alias("described"),
    )


def stale_bookkeeping_rows(stored_tables: DataFrame, tables: DataFrame) -> DataFrame:
    """Stored (database, tableName) rows that no catalog lists any more."""
    listed = tables.where(~F.col("isTemporary")).select(
        F.col("namespace").alias("database"), "tableName"
    )
    return stored_tables.select("database", "tableName").distinct().join(
        listed, ["database", "tableName"], "left_anti"
    )


def _largest_per_key(stats: DataFrame) -> DataFrame:
    """One row per (dbname, table_name): the largest sizeInBytes, NULL lowest."""
    best = F.max_by(
        F.struct("sizeInBytes", "numFiles"),
        F.struct(F.coalesce(F.col("sizeInBytes").isNotNull(), F.lit(False)), F.col("sizeInBytes")),
    )
    return stats.groupBy("dbname", "table_name").agg(best.alias("_b")).select(
        "dbname", "table_name", F.col("_b.sizeInBytes").alias("sizeInBytes"), F.col("_b.numFiles").alias("numFiles")
    )


def table_stats_change(stored: DataFrame, details: DataFrame) -> DataFrame:
    """New, dropped, changed and unchanged tables between a stored and a current run."""
    current = _largest_per_key(
        distinct_details(details).select("dbname", short_name().alias("table_name"), "sizeInBytes", "numFiles")
    )
    old = _largest_per_key(stored.where(F.col("table_name").isNotNull()))
    o = old.select(
        "dbname", "table_name", F.col("sizeInBytes").alias("old_bytes"), F.col("numFiles").alias("_old_n"), F.lit(1).alias("_o")
    )
    c = current.select(
        "dbname", "table_name", F.col("sizeInBytes").alias("new_bytes"), F.col("numFiles").alias("_new_n"), F.lit(1).alias("_c")
    )
    both = o.join(c, ["dbname", "table_name"], "full_outer")
    status = (
        F.when(F.col("_o").isNull(), F.lit("new"))
        .when(F.col("_c").isNull(), F.lit("dropped"))
        .when(
            ~F.col("old_bytes").eqNullSafe(F.col("new_bytes")) | ~F.col("_old_n").eqNullSafe(F.col("_new_n")),
            F.lit("changed"),
        )
        .otherwise(F.lit("same"))
    )
    return both.select(
        "dbname",
        "table_name",
        status.alias("status"),
        "old_bytes",
        "new_bytes",
        (F.col("new_bytes") - F.col("old_bytes")).alias("delta_bytes"),
    )


def table_locations(details: DataFrame) -> DataFrame:
    """Distinct table roots to list, in one spelling (no trailing '/')."""
    return details.select(P.trim_slash("location").alias("tablePath")).where(
        F.col("tablePath").isNotNull()
    ).distinct()


def database_details(details: DataFrame) -> DataFrame:
    """One detail row per described table of every database."""
    return distinct_details(details).select(
        "dbname",
        short_name().alias("table_name"),
        "format",
        P.trim_slash("location").alias("location"),
        "numFiles",
        "sizeInBytes",
        "partitionColumns",
    )


def retention_settings(details: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(location, property, value) for each retention property a table sets."""
    entries = details.select("location", F.explode(F.map_entries("properties")).alias("e"))
    return (
        entries.where(F.col("e.key").isin(*keys))
        .select("location", F.col("e.key").alias("property"), F.col("e.value").alias("value"))
        .distinct()
    )
