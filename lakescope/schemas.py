"""Fixed schemas of the relations the profiler reads, derives and stores.

Every reader passes one of these explicitly, so no job infers a schema from
the data and a malformed export fails loudly instead of silently drifting.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per database of a catalog (SHOW NAMESPACES, tagged with the catalog).
DATABASES = _struct(("databaseName", StringType()), ("catalogName", StringType()))

# One row per listed table or view (SHOW TABLES, tagged with the catalog).
CATALOG_TABLES = _struct(
    ("namespace", StringType()),
    ("tableName", StringType()),
    ("isTemporary", BooleanType()),
    ("catalogName", StringType()),
)

# Persistent tables of a database, as the profiler keeps them.
TABLES = _struct(("database", StringType()), ("tableName", StringType()))

# One row per described table: the columns of a table description.
DETAILS = _struct(
    ("format", StringType()),
    ("id", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("location", StringType()),
    ("createdAt", TimestampType()),
    ("lastModified", TimestampType()),
    ("partitionColumns", ArrayType(StringType())),
    ("numFiles", LongType()),
    ("sizeInBytes", LongType()),
    ("properties", MapType(StringType(), StringType())),
    ("minReaderVersion", IntegerType()),
    ("minWriterVersion", IntegerType()),
    ("dbname", StringType()),
)

# One row per storage entry below a table root. Directories end in '/'.
FILES = _struct(
    ("path", StringType()),
    ("name", StringType()),
    ("size", LongType()),
    ("modificationTime", LongType()),
    ("tablePath", StringType()),
)

_ADD = _struct(
    ("path", StringType()),
    ("size", LongType()),
    ("modificationTime", LongType()),
    ("dataChange", BooleanType()),
    ("stats", StringType()),
)
_REMOVE = _struct(
    ("path", StringType()),
    ("deletionTimestamp", LongType()),
    ("dataChange", BooleanType()),
    ("size", LongType()),
)
_METADATA = _struct(
    ("id", StringType()),
    ("schemaString", StringType()),
    ("partitionColumns", ArrayType(StringType())),
    ("createdTime", LongType()),
)
_PROTOCOL = _struct(("minReaderVersion", IntegerType()), ("minWriterVersion", IntegerType()))
_COMMIT_INFO = _struct(
    ("timestamp", LongType()),
    ("operation", StringType()),
    ("isBlindAppend", BooleanType()),
)

# One action line of a commit file. The JSON reader uses LOG_LINE; the
# commit file path is attached from the file metadata.
LOG_LINE = _struct(
    ("add", _ADD),
    ("remove", _REMOVE),
    ("metaData", _METADATA),
    ("protocol", _PROTOCOL),
    ("commitInfo", _COMMIT_INFO),
)
# An action line as storage holds it: file entries with the rows that a deletion vector hides
# from them, the features a reader must know, and the sidecar files of a checkpoint.
_DELETION_VECTOR = _struct(("storageType", StringType()), ("pathOrInlineDv", StringType()), ("cardinality", LongType()))
STORED_LOG_LINE = _struct(
    ("add", StructType([*_ADD.fields, StructField("deletionVector", _DELETION_VECTOR)])),
    ("remove", _REMOVE),
    ("metaData", _METADATA),
    ("protocol", StructType([*_PROTOCOL.fields, StructField("readerFeatures", ArrayType(StringType()))])),
    ("commitInfo", _COMMIT_INFO),
    ("sidecar", _struct(("path", StringType()), ("sizeInBytes", LongType()))),
)
# Readable blocks of data files with their row counts.
FILE_BLOCKS = _struct(("path", StringType()), ("block_start", LongType()), ("num_rows", LongType()))
LOG_ACTIONS = StructType([StructField("commit_path", StringType(), True), *LOG_LINE.fields])

# Per-table statistics: the table statistics report and its bookkeeping table.
TABLE_STATS = _struct(
    ("dbname", StringType()),
    ("format", StringType()),
    ("table_name", StringType()),
    ("location", StringType()),
    ("sizeInBytes", LongType()),
    ("numFiles", LongType()),
    ("sizeInGB", DoubleType()),
    ("avgFileSizeInMB", DoubleType()),
    ("partitionColumns", StringType()),
    ("partitionFlag", IntegerType()),
)

# Per-database bookkeeping rows.
DB_DETAILS = _struct(
    ("catalogName", StringType()),
    ("databaseName", StringType()),
    ("processedFlag", IntegerType()),
)

# Per-file statistics: the file details report and its bookkeeping table.
FILE_STATS = _struct(
    ("tablePath", StringType()),
    ("path", StringType()),
    ("size", LongType()),
    ("subPath", StringType()),
    ("partitionDir", IntegerType()),
    ("deltaLogDir", IntegerType()),
)

# A clean file inventory, as written by the inventory loader.
INVENTORY = _struct(
    ("tablePath", StringType()),
    ("path", StringType()),
    ("name", StringType()),
    ("size", LongType()),
    ("modificationTime", LongType()),
    ("subPath", StringType()),
    ("partitionDir", IntegerType()),
    ("deltaLogDir", IntegerType()),
)

# Objects a profile could not handle.
ERRORS = _struct(("object", StringType()), ("stage", StringType()), ("message", StringType()))

__all__ = [
    "CATALOG_TABLES",
    "DATABASES",
    "DB_DETAILS",
    "DETAILS",
    "ERRORS",
    "FILES",
    "FILE_STATS",
    "INVENTORY",
    "LOG_ACTIONS",
    "LOG_LINE",
    "STORED_LOG_LINE",
    "TABLES",
    "TABLE_STATS",
]
