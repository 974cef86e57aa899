"""Check that approximate aggregates are within their error bounds of the exact values."""

from collections import defaultdict

import pytest

from gridflow.plans import audits, history, profiles
from gridflow.plans import sql_parts as sql
from tests.comparing import run_sql

pytestmark = pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def query_grouped_values(data_dir: str, query: str) -> dict:
    groups = defaultdict(list)
    for key, value in zip(
        *(column.to_pylist() for column in run_sql(data_dir, query).columns)
    ):
        groups[key].append(value)
    return groups


def assert_within_rank_error(
    estimate: float, values: list, quantile: float, rank_error: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1 - quantile + rank_error) * len(values) + 1
    )


def test_estimate_column_medians(spark, data_dir):
    query = f"WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE} SELECT column_name, value FROM cells WHERE value IS NOT NULL"
    values_by_column = query_grouped_values(data_dir, query)
    estimates = history.estimate_column_medians(spark, data_dir).collect()
    assert len(estimates) == len(values_by_column) == 29
    for name, n_values, median in estimates:
        assert n_values == len(values_by_column[name])
        assert_within_rank_error(median, values_by_column[name], 0.5, 0.001)


def test_estimate_load_quantiles(spark, data_dir):
    loads_by_region = query_grouped_values(
        data_dir,
        f"""WITH {sql.HISTORY_CTE}
        SELECT region_code, consumption_mw FROM (FROM appended UNION ALL BY NAME FROM feed_readings)
        WHERE region_code IS NOT NULL AND consumption_mw IS NOT NULL""",
    )
    estimates = profiles.estimate_load_quantiles(spark, data_dir).collect()
    expected_keys = [
        (region, percentile)
        for region in sorted(loads_by_region)
        for percentile in (5, 50, 95, 99)
    ]
    assert sorted(row[:2] for row in estimates) == expected_keys
    for region, percentile, n_values, load in estimates:
        assert n_values == len(loads_by_region[region])
        assert_within_rank_error(load, loads_by_region[region], percentile / 100, 0.005)


def test_estimate_time_coverage(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""WITH {sql.HISTORY_CTE}, everything AS (
            SELECT region_code, {sql.TS_EXPR} AS ts
            FROM (FROM appended UNION ALL BY NAME FROM feed_readings UNION ALL BY NAME FROM feed_refresh)
        )
        SELECT region_code, year(ts) AS year, count(*) AS n_rows, count(DISTINCT ts) AS n_times
        FROM everything WHERE {sql.HAS_REGION_AND_TS} GROUP BY region_code, ROLLUP (year)""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in audits.estimate_time_coverage(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["region_code"], row["year"]]
        assert estimate["n_rows"] == row["n_rows"]
        assert abs(estimate["approx_times"] - row["n_times"]) <= max(
            2, 0.05 * row["n_times"]
        )
