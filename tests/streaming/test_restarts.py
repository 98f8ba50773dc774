"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest

from marketmile.catalog import jobs
from marketmile.definitions import load_sql_definition
from marketmile.streaming.runtime import StreamRun
from tests.support import assert_matches_sql

APPENDING = {
    "stream_clean_orders": ["market_orders"],
    "stream_distinct_payments": ["order_payments"],
}
UPDATING = {
    "stream_daily_orders": ["market_orders"],
    "stream_latest_order_state": ["order_updates"],
    "stream_revenue_by_state_category": ["order_items", "order_payments"],
    "stream_seller_state_distance": ["order_items"],
    "stream_zip_centroids": ["geolocation"],
}


class IncrementalFeed:
    """Test exports whose streaming source tables start empty and are populated in three chunks."""

    def __init__(self, source: str, folder: Path, streamed_tables: list[str]):
        self.source = Path(source)
        self.folder = folder
        self.streamed = streamed_tables
        for table in streamed_tables:
            (folder / f"{table}.parquet").mkdir(parents=True)
        for path in self.source.iterdir():
            if path.stem not in streamed_tables:
                shutil.copy(path, folder)

    def deliver(self, *chunk_ids: int) -> None:
        for table in self.streamed:
            rows = pq.read_table(self.source / f"{table}.parquet")
            for chunk_id in chunk_ids:
                target = self.folder / f"{table}.parquet" / f"{chunk_id}.parquet"
                pq.write_table(rows.take(list(range(chunk_id, len(rows), 3))), target)


def run_and_check(spark, job_name, feed, work_dir):
    run = StreamRun(spark, str(work_dir), files_per_batch=1)
    result = jobs()[job_name](spark, str(feed.folder), run)
    assert_matches_sql(result, str(feed.folder), load_sql_definition(job_name))


@pytest.mark.parametrize("name", APPENDING)
def test_append_stream_recovers_from_failed_batch(spark, messy, tmp_path, name):
    feed = IncrementalFeed(messy, tmp_path / "feed", APPENDING[name])
    feed.deliver(0)
    run_and_check(spark, name, feed, tmp_path / "work")

    # Corrupt a file to fail its micro-batch, then restore the file and restart the stream.
    feed.deliver(1)
    corrupt_file = feed.folder / f"{APPENDING[name][0]}.parquet" / "1.parquet"
    corrupt_file.write_bytes(bytes(corrupt_file.stat().st_size))
    with pytest.raises(Exception, match="STREAM_FAILED"):
        run_and_check(spark, name, feed, tmp_path / "work")
    feed.deliver(1, 2)
    run_and_check(spark, name, feed, tmp_path / "work")


def test_processing_time_stream_runs_until_stopped_and_preserves_session_conf(
    spark, messy, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    run = StreamRun(spark, str(tmp_path), every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs()["stream_daily_orders"], spark, messy, run)
        deadline = monotonic() + 120
        while not run.table("daily_orders").exists() and monotonic() < deadline:
            sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(
        future.result(), messy, load_sql_definition("stream_daily_orders")
    )
    assert spark.conf.getAll == original_conf
