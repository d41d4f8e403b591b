"""Run each built-in job on sample, edge-case and empty tables, checking any reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from quayside.plans.registry import discover_jobs, get_reference_sql
from tests.building import large_data_paths
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables

# These jobs sum doubles, so floating-point rounding depends on row order.
APPROXIMATE_JOBS = {"load_duration_model"}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark, sample_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Check the selected jobs concurrently, since query planning dominates on small tables."""
    scenario = request.param
    data_dir = sample_dir
    if scenario != "sample":
        data_dir = write_tables(
            tmp_path_factory.mktemp(scenario), 1 if scenario == "odd" else None
        )

    def check_job(name: str) -> None:
        job = discover_jobs()[name]
        result_df = job(spark, data_dir)
        sql = get_reference_sql(job)
        if sql:
            assert_matches_sql(
                result_df, data_dir, sql, exact=name not in APPROXIMATE_JOBS
            )
        else:
            result_df.toArrow()

    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    job_names = [
        params["name"] for params in test_params if params["checks"] == scenario
    ]
    config_context = large_data_paths(spark) if scenario == "odd" else nullcontext()
    with config_context, ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_jobs())
def test_job(checks, name):
    checks[name].result()
