"""Tests for source schema enforcement and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from covermart.operators.copies import explode_copies
from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement
from covermart.plans.contracts.staging import stage_contracts
from covermart.plans.contracts.versions import statuses_as_of
from covermart.sources import catalog
from covermart.sources.catalog import SourceError, Sources
from covermart.sources.schemas import FEEDS, SCHEMAS
from covermart.sources.scratch import ScratchSpace, get_shared_folder, store
from tests.support import (
    Tables,
    assert_matches_sql,
    row_multiset,
    make_df,
    physical_plan,
    settings,
)


def test_every_source_matches_declared_schema(spark, small):
    sources = Sources.from_folder(spark, small)
    assert (len(SCHEMAS), len(FEEDS)) == (33, 10)
    for name, schema in SCHEMAS.items():
        assert sources[name].dtypes == list(schema.columns.items())


def test_schema_enforcement_ignores_case_casts_types_and_drops_extra_columns(spark):
    raw_df = make_df(
        spark, [("x", "202504", 7)], note="string", MONTH_ID="string", CustomerId="int"
    )
    customers_df = Sources.from_frames({"customer_base": raw_df})["customer_base"]
    assert customers_df.dtypes == [("customerid", "bigint"), ("month_id", "int")]
    assert list(row_multiset(customers_df)) == [(7, 202504)]


def test_validate_reports_all_missing_tables_and_columns_in_one_error(spark, tmp_path):
    for table in ("party", "claim"):
        spark.createDataFrame([], "party_id long, cpz string").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    with pytest.raises(SourceError) as exc_info:
        Sources.from_folder(spark, str(tmp_path)).validate()
    errors = str(exc_info.value).splitlines()
    assert len(errors) == 12
    assert (
        errors[0]
        == "table party lacks the column(s) src_syst_cd, party_subtp_cd, party_src_val"
    )
    assert errors[1].startswith("table party_version cannot be read")


def test_missing_and_unknown_sources_are_reported_by_name(spark):
    with pytest.raises(SourceError, match="no source named clam"):
        Sources.from_frames({"clam": spark.range(1)})
    with pytest.raises(SourceError, match="card, card_service"):
        Sources.from_frames({})["card"]


def test_per_source_dataframes_stage_same_contracts_as_shared_tables(spark, tangled):
    folder_sources = Sources.from_folder(spark, tangled)
    frame_sources = Sources.from_frames(
        {name: folder_sources[name] for name in SCHEMAS}
    )
    frame_sources.validate()
    staged_df = explode_copies(stage_contracts(frame_sources, DEFAULT_PERIOD))
    assert (
        assert_matches_sql(staged_df, build_statement("staged_contracts"), tangled) > 0
    )


def test_orc_and_parquet_sources_return_same_rows(spark, small, tmp_path):
    claims_df = Sources.from_folder(spark, small)["claim"]
    claims_df.write.orc(f"{tmp_path}/claim.orc")
    assert row_multiset(
        Sources.from_folder(spark, str(tmp_path), "orc")["claim"]
    ) == row_multiset(claims_df)


def test_lookup_table_is_broadcast_only_within_row_limit(spark, small, monkeypatch):
    def run_status_query():
        df = statuses_as_of(Sources.from_folder(spark, small), DEFAULT_PERIOD.as_of)
        return row_multiset(df), "Broadcast" in physical_plan(df)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows, is_broadcast = run_status_query()
        monkeypatch.setattr(catalog, "BROADCAST_ROW_LIMIT", 100)
        assert is_broadcast and run_status_query() == (rows, False)


def test_arrived_by_excludes_late_arriving_rows(spark, tmp_path):
    tables = Tables()
    for source in ("claim", "reminder", "policy_register"):
        tables.add(source, cpz="on time", load_dt="2025-04-30")
        tables.add(source, cpz="late", load_dt="2025-05-01")
    as_of_sources = Sources.from_folder(spark, tables.write(tmp_path)).arrived_by(
        DEFAULT_PERIOD.as_of
    )
    assert row_multiset(as_of_sources.stack(FEEDS, ["cpz"]).select("cpz")) == {
        ("on time",): 3
    }


def test_scratch_space_uses_shared_folder_and_removes_only_its_own_tables(spark):
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    unrelated_df = store(spark.range(3), "kept")
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(
            urlparse(scratch.store(spark.range(3), "rows").inputFiles()[0]).path
        )
        assert shared_folder in scratch_file.parents and scratch_file.exists()
    assert not scratch_file.exists()
    assert unrelated_df.count() == 3


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_session_without_checkpoint_dir_reuses_one_temp_folder():
    session = make_stub_session("local[2]", {})
    assert Path(get_shared_folder(session)).is_dir() and get_shared_folder(
        session
    ) == get_shared_folder(session)
