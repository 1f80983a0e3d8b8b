"""Check that streaming results are independent of arrival order, micro-batch size and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from covermart.plain_sql import build_statement
from covermart.registry import QUERIES
from covermart.sources.catalog import SourceError
from covermart.sources.schemas import table_columns
from covermart.streaming import claims, feeds
from covermart.streaming.upsert import PartitionedTable
from tests.support import Tables, make_arrow_table, assert_matches_sql

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
STREAMED_TABLES = ("claim", "reminder", "cancellation")


class ShuffledFileSource:
    """A copy of the source tables, with each streamed table shuffled into three files written on demand."""

    def __init__(self, source: str, folder: Path) -> None:
        self.folder, self.pending = str(folder), []
        shutil.copytree(
            source,
            folder,
            ignore=shutil.ignore_patterns(*(f"{t}.*" for t in STREAMED_TABLES)),
        )
        for table in STREAMED_TABLES:
            rows = pq.read_table(f"{source}/{table}.parquet")
            shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
            (folder / f"{table}.parquet").mkdir()
            self.pending += [
                (part, table, rows.take(shuffled_indices[part::3])) for part in range(3)
            ]

    def deliver(self, *parts: int) -> str:
        for part, table, rows in self.pending:
            if part in parts:
                pq.write_table(
                    rows, f"{self.folder}/{table}.parquet/delivery-{part}.parquet"
                )
        return self.folder


@pytest.fixture
def deliveries(tangled, tmp_path):
    return ShuffledFileSource(tangled, tmp_path / "sources")


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_new_files_are_processed_exactly_once_across_restarts(
    spark, deliveries, tmp_path, name
):
    for parts in [(2,), (), (0, 1)]:
        folder = deliveries.deliver(*parts)
        result_df = QUERIES[name](spark, folder, target=f"{tmp_path}/out")
        row_count = assert_matches_sql(result_df, build_statement(name), folder)
    assert row_count > 0


@pytest.mark.parametrize(
    "name",
    ["stream_claim_totals", "stream_cancellation_upsert", "stream_reminder_arrears"],
)
def test_recovers_from_interrupted_partition_overwrite(
    spark, deliveries, tmp_path, monkeypatch, name
):
    def run_query():
        return QUERIES[name](spark, deliveries.folder, target=f"{tmp_path}/out")

    def fail_after_partial_write(table, df):
        original_replace(table, df.limit(1))
        raise OSError("stopped")

    original_replace = PartitionedTable.replace
    deliveries.deliver(0, 1)
    run_query()
    deliveries.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(PartitionedTable, "replace", fail_after_partial_write)
        run_query()
    assert_matches_sql(run_query(), build_statement(name), deliveries.folder)


def test_upsert_rewrites_bucket_only_when_stored_record_is_superseded(spark, tmp_path):
    feed_path = tmp_path / "cancellation.parquet"
    table_path = tmp_path / "out" / "table"
    feed_path.mkdir()

    def upsert_batch(source, numbers, **options):
        base_record = dict(src_name=source, dat_storna="20250401", load_dt="2025-04-02")
        rows = [base_record | {"cpz": str(number)} for number in numbers]
        batch_file = feed_path / f"{len(list(feed_path.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, table_columns("cancellation")), batch_file
        )
        QUERIES["stream_cancellation_upsert"](
            spark, str(tmp_path), target=f"{tmp_path}/out", **options
        )
        return set(table_path.rglob("*.parquet"))

    initial_files = upsert_batch("pending_cancellation", range(200))
    assert upsert_batch("pending_cancellation", range(200)) == initial_files
    assert upsert_batch("policy_register", range(200)) == initial_files
    files_after_insert = upsert_batch("policy_register", [200])
    assert initial_files < files_after_insert
    assert (
        len(
            {
                path.parent
                for path in files_after_insert - upsert_batch("motor_cancellation", [7])
            }
        )
        == 1
    )
    assert spark.read.parquet(str(table_path)).count() == 201
    with pytest.raises(ValueError, match="has 16 buckets, not 4"):
        upsert_batch("motor_cancellation", [8], buckets=4)


def test_small_micro_batches_with_rocksdb_state_match_sql(spark, deliveries, tmp_path):
    stream_df = feeds.read_feed_stream(
        spark, deliveries.deliver(0, 1, 2), "claim", files_per_batch=1
    )
    query = claims.start_claim_totals(
        stream_df, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(
        spark.conf.get(name, None) is None for name in feeds.STATE_STORE_SETTINGS
    )
    totals_df = spark.read.parquet(f"{tmp_path}/table")
    assert_matches_sql(
        totals_df, build_statement("stream_claim_totals"), deliveries.folder
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_empty_feeds_produce_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, Tables().write(tmp_path)).collect() == []


def test_read_feed_stream_rejects_missing_table_or_column_but_accepts_empty_folder(
    spark, tmp_path
):
    with pytest.raises(SourceError, match="table claim cannot be read"):
        feeds.read_feed_stream(spark, str(tmp_path), "claim")
    (tmp_path / "claim.parquet").mkdir()
    assert feeds.read_feed_stream(spark, str(tmp_path), "claim").isStreaming
    spark.range(1).toDF("cpz").write.mode("append").parquet(f"{tmp_path}/claim.parquet")
    with pytest.raises(SourceError, match="table claim lacks the column"):
        feeds.read_feed_stream(spark, str(tmp_path), "claim")
