"""Check that every job with a reference SQL query returns the same result as that query."""

from tallyworks.jobs import all_jobs
from tests.support import (
    SYNTHETIC_DATASET,
    SAMPLE_DATASET,
    assert_matches_sql,
    parametrize_runs,
    get_sql_path,
)


@parametrize_runs(
    *[job for job in all_jobs().values() if get_sql_path(job).exists()],
    on=(SYNTHETIC_DATASET, SAMPLE_DATASET)
)
def test_job_matches_reference_sql(run):
    assert_matches_sql(
        run.table, get_sql_path(run.job).read_text(encoding="utf-8"), run.data_dir
    )
