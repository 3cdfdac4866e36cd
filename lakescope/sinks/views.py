"""Expose a profile's reports to SQL under session view names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(results: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each named report as a temporary view; return the view names."""
    names = []
    for name, df in results.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
