import pytest

from tabsynth.jobs import segments as sj
from tests.oracle import assert_matches

CASES = [
    (sj.cluster_sizes, sj.CLUSTER_SIZES_SQL),
    (sj.segment_labels, sj.SEGMENT_LABELS_SQL),
    (sj.segment_profile, sj.SEGMENT_PROFILE_SQL),
    (sj.noise_vs_core, sj.NOISE_VS_CORE_SQL),
    (sj.binned_crosstab, sj.BINNED_CROSSTAB_SQL),
    (sj.risk_bands, sj.RISK_BANDS_SQL),
    (sj.top_values_per_segment, sj.TOP_VALUES_PER_SEGMENT_SQL),
    (sj.top_rows_per_segment, sj.TOP_ROWS_PER_SEGMENT_SQL),
    (sj.category_spread, sj.CATEGORY_SPREAD_SQL),
    (sj.extreme_rows, sj.EXTREME_ROWS_SQL),
    (sj.davies_bouldin, sj.DAVIES_BOULDIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_segments_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)
