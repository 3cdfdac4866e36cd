"""Row counts and compaction plans."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lakescope.plans import maintenance as M
from tests.sqlcheck import assert_same

MB = 1 << 20


CASES = [
    (M.table_row_counts, M.TABLE_ROW_COUNTS_SQL),
    (M.table_version_history, M.TABLE_VERSION_HISTORY_SQL),
    (M.column_profile, M.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_batches_are_full_but_not_too_large(spark):
    # made-up files: a large directory, a small one, a single small file, and large files
    files = [("t", "a", f"t/a/{i}", (i * 7 % 16) * MB) for i in range(2000)]
    files += [("t", "b", "t/b/1", MB), ("t", "b", "t/b/2", 0), ("t", "c", "t/c/1", MB), ("t", "a", "t/a/x", 16 * MB)]
    rows = M.plan_batches(spark.createDataFrame(files, "tablePath string, dir string, path string, size long")).collect()
    assert {r.path for r in rows} == {p for _, d, p, s in files if d != "c" and s < 16 * MB}
    size = defaultdict(int)
    for r in rows:
        size[r.dir, r.batch] += r["size"]
    assert max(size.values()) <= 128 * MB
    for folder in "ab":
        batches = [s for (d, _), s in size.items() if d == folder]
        assert len(batches) <= 2 * sum(batches) / (128 * MB) + 1
