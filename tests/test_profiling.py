import pytest

from tabsynth.jobs import profiling
from tests.oracle import assert_matches

CASES = [
    (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.column_roles, profiling.COLUMN_ROLES_SQL),
    (profiling.group_rows, profiling.GROUP_ROWS_SQL),
    (profiling.groups_by_size, profiling.GROUPS_BY_SIZE_SQL),
    (profiling.group_size_bands, profiling.GROUP_SIZE_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiling_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)
