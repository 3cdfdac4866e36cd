"""Small DataFrame helpers shared by the profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_scope(df: DataFrame, **constants: object) -> DataFrame:
    """Tag rows with constant columns, such as the database or catalog they came from."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def combine(spark: SparkSession, frames: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Union-all of per-database or per-table results, aligned by name.

    Starts from a typed empty frame, so no input still yields the full schema.
    Duplicates stay.
    """
    out = spark.createDataFrame([], schema)
    for frame in frames:
        out = out.unionByName(frame.select(*schema.fieldNames()))
    return out
