"""Compare each job with its reference SQL on sample, edge-case (with every hot key split) and empty tables."""

import pytest

from crewledger.jobs import get_all_jobs
from tests.support.results import as_multiset, prefetch_results
from tests.support.tables import write_tables

JOBS = get_all_jobs()
# Approximate, ML and open-ended jobs are tested separately against error bounds, accuracy or a brute-force baseline.
JOBS_WITHOUT_SQL = {
    *(
        "approx_monthly_headcount",
        "approx_rolling_headcount",
        "approx_assignment_lengths",
    ),
    *(
        "early_exit_risk",
        "headcount_forecast",
        "department_from_title",
        "match_contractors_to_staff",
    ),
}


@pytest.fixture(scope="module")
def job_runs(request, spark, splitting_spark, samples, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since stage overhead dominates a job's runtime on tiny tables."""
    scenarios = {
        "sample": (spark, str(samples / "sf0.001")),
        "awkward": (splitting_spark, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def run_job(name, data):
        session, data_dir = scenarios[data]
        result_df = JOBS[name](session, data_dir)
        return data_dir, result_df.columns, as_multiset(result_df)

    yield from prefetch_results(request, run_job)


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
