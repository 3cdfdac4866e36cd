"""Read lake metadata exported as Parquet, one folder holding one file or
directory per relation (``<folder>/<relation>.parquet``).

An export is what a profiling run sees of a lake: catalog listings
(``catalog_databases``, ``catalog_tables``), table descriptions
(``table_details``), a recursive storage listing (``fs_listing``), the commit
log actions of log-structured tables (``log_actions``) and the bookkeeping
tables of an earlier run (``stored_table_stats``, ``stored_databases``,
``stored_tables``). Each relation is read with its fixed schema so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope import schemas

RELATIONS = {
    "catalog_databases": schemas.DATABASES,
    "catalog_tables": schemas.CATALOG_TABLES,
    "table_details": schemas.DETAILS,
    "fs_listing": schemas.FILES,
    "fs_listing_later": schemas.FILES,
    "log_actions": schemas.LOG_ACTIONS,
    "file_blocks": schemas.FILE_BLOCKS,
    "stored_table_stats": schemas.TABLE_STATS,
    "stored_databases": schemas.DB_DETAILS,
    "stored_tables": schemas.TABLES,
}


def relation_path(folder: str, relation: str) -> str:
    return f"{folder.rstrip('/')}/{relation}.parquet"


def read_relation(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """Read one exported relation with its declared schema."""
    return spark.read.schema(RELATIONS[relation]).parquet(relation_path(folder, relation))


class LakeExport:
    """Typed access to the relations of one metadata export folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, relation: str) -> DataFrame:
        return read_relation(self.spark, self.folder, relation)

    def path(self, relation: str) -> str:
        return relation_path(self.folder, relation)

    @property
    def databases(self) -> DataFrame:
        return self.read("catalog_databases")

    @property
    def catalog_tables(self) -> DataFrame:
        return self.read("catalog_tables")

    @property
    def details(self) -> DataFrame:
        return self.read("table_details")

    @property
    def listing(self) -> DataFrame:
        return self.read("fs_listing")

    @property
    def later_listing(self) -> DataFrame:
        """A second listing of some of the table roots."""
        return self.read("fs_listing_later")

    @property
    def log_actions(self) -> DataFrame:
        return self.read("log_actions")

    @property
    def file_blocks(self) -> DataFrame:
        return self.read("file_blocks")

    @property
    def stored_table_stats(self) -> DataFrame:
        return self.read("stored_table_stats")

    @property
    def stored_databases(self) -> DataFrame:
        return self.read("stored_databases")

    @property
    def stored_tables(self) -> DataFrame:
        return self.read("stored_tables")
