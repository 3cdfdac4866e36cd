"""Column expressions over storage paths and commit-log file names.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_DIR = "_delta_log"

def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_slash(c: Column | str) -> Column:
    """Drop one trailing '/', so 'a/b/' and 'a/b' name the same root."""
    return F.regexp_replace(col(c), "/$", "")


def is_file(size: Column | str = "size", name: Column | str = "name") -> Column:
    """A listing entry is a file if it has bytes or its name lacks a trailing '/'.

    Zero-byte files therefore count, while directory entries do not.
    """
    return (col(size) > 0) | ~col(name).endswith("/")


def under(path: Column | str, root: Column | str) -> Column:
    """True when path lies strictly below root (exact, case-sensitive prefix)."""
    return col(path).startswith(F.concat(col(root), F.lit("/")))


def rest_below(path: Column | str, root: Column | str) -> Column:
    """The part of path after root + '/', or NULL if path is not below root."""
    p, r = col(path), col(root)
    return F.when(under(p, r), p.substr(F.length(r) + 2, F.length(p)))


def first_segment(rest: Column | str) -> Column:
    """First '/'-separated segment: the first-level directory, or the file name."""
    return F.substring_index(col(rest), "/", 1)


def sub_path(path: Column | str = "path", root: Column | str = "tablePath") -> Column:
    return first_segment(rest_below(path, root))


def partition_dir(sub: Column | str = "subPath") -> Column:
    """1 unless the first segment ends in 'parquet' or is the log directory.

    This is the lenient rule: marker files, checksum files and change-data
    directories all count as partitions, which is what the table profile has
    always reported.
    """
    s = col(sub)
    return F.when(s.endswith("parquet") | (s == LOG_DIR), F.lit(0)).otherwise(F.lit(1))


def partition_dir_strict(rest: Column | str) -> Column:
    """1 only for a file inside a first-level key=value directory."""
    r = col(rest)
    seg = first_segment(r)
    return F.when(
        r.contains("/") & seg.contains("=") & (seg != LOG_DIR), F.lit(1)
    ).otherwise(F.lit(0))


def delta_log_dir(sub: Column | str = "subPath") -> Column:
    return F.when(col(sub) == LOG_DIR, F.lit(1)).otherwise(F.lit(0))


def log_root(commit_path: Column | str = "commit_path") -> Column:
    """Table root of a commit file: everything before '/_delta_log/'."""
    return F.substring_index(col(commit_path), f"/{LOG_DIR}/", 1)


def log_version(commit_path: Column | str = "commit_path") -> Column:
    """Version of a commit file named by 20 digits + '.json'; NULL otherwise."""
    digits = F.regexp_extract(col(commit_path), r"/_delta_log/(\d{20})\.json$", 1)
    return F.when(digits != "", digits.cast("long"))


def decode_log_path(c: Column | str) -> Column:
    """Decode every percent escape of a relative path in a table log, once.

    '+' is left alone: it is a literal plus in a path, not a space. A path
    that is not validly escaped is taken as it is.
    """
    plus_kept = F.replace(col(c), F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(plus_kept), col(c))


def first_level_partition_key(rest: Column | str) -> Column:
    """Text before '=' of a first-level key=value directory, else NULL."""
    r = col(rest)
    seg = first_segment(r)
    return F.when(r.contains("/") & seg.contains("="), F.substring_index(seg, "=", 1))
