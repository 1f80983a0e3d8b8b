"""Compare each deterministic query with its reference SQL on realistic and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from datetime import date
from pathlib import Path

import pytest

from covermart.jobs.statements import BACKFILLED_MONTHS_SQL, RESTATED_VALUES_SQL
from covermart.plain_sql import has_statement, build_statement
from covermart.plans.audits.statements import SOURCE_QUALITY_SQL, STALE_MONTHS_SQL
from covermart.plans.portfolio.statements import CHANGED_CONTRACTS_SQL
from covermart.registry import QUERIES
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    "monthly_backfill": BACKFILLED_MONTHS_SQL,
    "month_restatement": RESTATED_VALUES_SQL,
    "contract_changes": CHANGED_CONTRACTS_SQL,
    "source_load_report": SOURCE_QUALITY_SQL,
    "stale_customer_months": STALE_MONTHS_SQL,
    **{name: build_statement(name) for name in QUERIES if has_statement(name)},
}


def get_pinned_columns(name: str) -> list[tuple[str, ...]]:
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    return [tuple(column.split(":")) for column in config["columns"][name].split()]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium, tangled):
    """Run the selected comparisons on four threads, since query planning dominates runtime on small tables."""
    folders = {"medium": medium, "tangled": tangled}

    def compare(name: str, tables: str) -> int:
        result_df = QUERIES[name](spark, folders[tables])
        assert result_df.dtypes == get_pinned_columns(name)
        return assert_matches_sql(result_df, SQL_BY_QUERY[name], folders[tables])

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys()))
def test_query_without_reference_sql_matches_pinned_schema(spark, small, name):
    assert QUERIES[name](spark, small).dtypes == get_pinned_columns(name)


def test_only_sampling_approximate_and_ml_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_BY_QUERY.keys() == {
        "key_sample",
        "heavy_join_keys",
        "approx_distinct_numbers",
        "approx_premium_quantiles",
        "lapse_propensity",
        "arrears_propensity",
        "customer_segments",
    }
