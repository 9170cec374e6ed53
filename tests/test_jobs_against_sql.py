"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from cdcmart import jobs
from cdcmart.sql_statements import list_sql_jobs, load_job_sql
from tests.compare import assert_matches_sql
from tests.samples import load_timestamp, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs on tiny tables are mostly idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            getattr(jobs, name)(spark, data_dir), data_dir, load_job_sql(name)
        )

    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, name, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
@pytest.mark.parametrize("tables", ["odd", "small", "empty"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) - set(list_sql_jobs())))
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "check_mart_constraints":
        assert {row.violations for row in rows} == {0}
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name", ["source_snapshot_diff", "history_lyrics_with_reverts"]
)
def test_load_comparison_spans_multiple_bitmap_words(spark, tmp_path, name):
    rng = random.Random(8)
    rows = [
        ("T", rng.choice("ab"), rng.choice("123x"), load_timestamp(n))
        for n in list(range(150)) * 3
    ]
    data_dir = write_tables(tmp_path, src_lyrics=rows)
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, load_job_sql(name)
    )
