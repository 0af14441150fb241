import json
import os
import tempfile

import duckdb
import pytest

from tabsynth.jobs import trials as tj
from tabsynth.streaming.trial_log import _versions, ingest_trial_log
from tests.oracle import assert_matches

CASES = [
    (tj.trial_leaderboard, tj.TRIAL_LEADERBOARD_SQL),
    (tj.targets_min_fill, tj.TARGETS_MIN_FILL_SQL),
    (tj.targets_proportional, tj.TARGETS_PROPORTIONAL_SQL),
    (tj.generation_failures, tj.GENERATION_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trials_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def _expected(root):
    rows = duckdb.sql(
        f"""SELECT DISTINCT trial_id, study, trial, state, score, error, started_at, completed_at, logged_at,
            map_keys(params) AS k, map_values(params) AS v FROM '{root}/tuning_trials.parquet'"""
    ).fetchall()
    best = {}
    for r in rows:
        key = (r[8], r[7] is not None, r[7])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    out = {}
    for tid, (_, r) in best.items():
        params = dict(sorted(zip(r[9], r[10])))
        out[tid] = (r[1], r[2], r[3], r[4], r[5].strip() if r[5] is not None else None, params)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trial_log_stream_keeps_current_record(spark, request, which):
    root = request.getfixturevalue(which)
    work = "file://" + tempfile.mkdtemp(prefix="trial-log-")
    table, ckpt = os.path.join(work, "t"), os.path.join(work, "c")
    got = ingest_trial_log(spark, root, table, ckpt).collect()
    want = _expected(root)
    assert len(got) == len(want)
    for r in got:
        w = want[r["trial_id"]]
        assert (r["study"], r["trial"], r["state"], r["error"]) == (w[0], w[1], w[2], w[4])
        assert json.loads(r["params_json"]) == w[5]
        assert list(json.loads(r["params_json"])) == sorted(w[5])
    before = _versions(spark, table)
    again = ingest_trial_log(spark, root, table, ckpt)
    assert _versions(spark, table) == before
    assert again.count() == len(want)


def test_trial_log_in_a_folder_of_files(spark, sf001):
    root = "file://" + tempfile.mkdtemp(prefix="trial-log-")
    log = spark.read.parquet(f"{sf001}/tuning_trials.parquet")
    log.repartition(3).write.parquet(f"{root}/tuning_trials.parquet")
    got = ingest_trial_log(spark, root, f"{root}/t", f"{root}/c", files_per_batch=2)
    want = ingest_trial_log(spark, sf001, f"{root}/t1", f"{root}/c1")
    assert len(_versions(spark, f"{root}/t")) == 2
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
