"""CLI tests, run in-process using the shared Spark session."""

import pytest

from covermart.cli import main
from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement
from covermart.plans.audits.statements import SOURCE_QUALITY_SQL
from covermart.registry import QUERIES
from covermart.sources.schemas import SOURCES_BY_TABLE
from tests.support import assert_matches_sql, row_multiset


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_output_for_as_of_date(spark, small, tmp_path):
    output_path = f"{tmp_path}/claims"
    options = ["--sources", small, "--as-of", "2025-05-31", "--output", output_path]
    assert main(["query", "recent_claims", *options]) == 0
    expected_sql = build_statement("recent_claims", DEFAULT_PERIOD.shifted(1))
    assert assert_matches_sql(spark.read.parquet(output_path), expected_sql, small) > 0


def test_query_reads_catalog_tables(spark, small, tmp_path):
    for name in SOURCES_BY_TABLE:
        spark.read.parquet(f"{small}/{name}.parquet").createOrReplaceGlobalTempView(
            name
        )
    options = [
        "--sources",
        "global_temp",
        "--format",
        "catalog",
        "--output",
        f"{tmp_path}/report",
    ]
    assert main(["query", "source_load_report", *options]) == 0
    assert (
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/report"), SOURCE_QUALITY_SQL, small
        )
        == 33
    )


def test_query_accepts_numeric_parameters(spark, small, tmp_path):
    month_options = ["--set", "first-month=202503", "--set", "last-month=202503"]
    options = ["--sources", small, *month_options, "--output", f"{tmp_path}/out"]
    assert main(["query", "stale_customer_months", *options]) == 0
    assert set(
        row_multiset(spark.read.parquet(f"{tmp_path}/out").select("month_id"))
    ) == {(202503,)}


def test_column_tokenization_round_trip(spark, small, tmp_path):
    # Dummy secret used only by this test.
    (tmp_path / "secret").write_text("not a real secret\n")
    paths = [
        f"{small}/reminder.parquet",
        f"{tmp_path}/protected",
        f"{tmp_path}/recovered",
    ]
    for action, input_path, output_path in zip(
        ("protect", "unprotect"), paths, paths[1:]
    ):
        options = ["--input", input_path, "--output", output_path, "--column", "cpz"]
        assert (
            main(["tokens", action, *options, "--secret-file", f"{tmp_path}/secret"])
            == 0
        )
    original, protected, recovered = (
        row_multiset(spark.read.parquet(path)) for path in paths
    )
    assert original == recovered != protected


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["query", "source_load_report"], "table party cannot be read"),
        (
            ["query", "key_sample", "--as-of", "2025-04-30"],
            "key_sample takes no period",
        ),
        (["query", "key_sample", "--set", "buckets=4"], "key_sample takes no buckets"),
        (
            ["query", "stream_claim_totals", "--format", "orc"],
            "takes no format or secret",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    assert main([*arguments, "--sources", str(tmp_path)]) == 2
    assert message in capsys.readouterr().err
