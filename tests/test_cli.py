"""The command line lists the reports and writes a report's full result."""

from __future__ import annotations

import os

from lakescope.__main__ import main


def test_writes_a_report(spark, small_dir, scratch):
    out = os.path.join(scratch, "totals")
    main(["storage_totals", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["tablePath", "sizeInGB", "numFiles"]
    assert written.count() > 0


def test_age_depends_on_the_given_time(spark, small_dir, scratch):
    for day in ("2027-12-01", "2028-11-30"):
        main(["stale_tables", small_dir, "--as-of", day, "--out", f"{scratch}/{day}"])
    now, later = (spark.read.parquet(f"{scratch}/{day}") for day in ("2027-12-01", "2028-11-30"))
    grown = now.join(later, "tablePath").where(later.idle_days == now.idle_days + 365)
    assert later.count() >= now.count() == grown.count() > 0
