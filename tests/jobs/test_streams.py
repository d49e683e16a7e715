"""Tests that streams match batch results regardless of arrival order, batching or restarts."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.errors import ConfigurationError
from ordermill.sources import open_store, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.store import TableStore
from ordermill.streaming import jobs, jobs_sql, sinks
from ordermill.streaming.runner import Pace
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    to_multiset,
    largest_task_share,
    order_line,
    order,
    physical_plan,
    product,
    run_sql,
    values,
    write_source,
    write_table,
)

STREAMED_TABLES = {
    jobs.stream_order_totals: ["order_details"],
    jobs.stream_daily_summary: ["delivery_orders"],
    jobs.stream_late_deliveries: ["delivery_orders"],
    jobs.stream_order_updates: ["order_updates"],
    jobs.stream_line_validation: ["order_details"],
    jobs.stream_big_line_alerts: ["order_details", "delivery_orders"],
}

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class LandingZone:
    """A source directory where streamed tables arrive as files of randomly ordered rows."""

    def __init__(self, folder: Path, streamed_tables: list[str], files: int):
        self.folder = folder
        self.files = files
        self.rows = {}
        for table, rows in generate_edge_case_rows(seed=2).items():
            if table in streamed_tables:
                (folder / f"{table}.parquet").mkdir(parents=True)
                self.rows[table] = Random(0).sample(rows, len(rows))
            else:
                write_table(folder / f"{table}.parquet", table, rows)

    def deliver(
        self, file_index: int, tables=None, modified: int | None = None
    ) -> None:
        for table in tables or self.rows:
            path = self.folder / f"{table}.parquet" / f"{file_index}.parquet"
            temp_path = path.with_name(f".{path.name}")
            write_table(temp_path, table, self.rows[table][file_index :: self.files])
            temp_path.rename(path)
            if modified:
                os.utime(path, (modified, modified))

    def expected(self, job):
        return to_multiset(
            run_sql(str(self.folder), getattr(jobs_sql, job.__name__.upper()))[1]
        )


def crash_at_next_commit(patch, after_commit: bool) -> None:
    original_commit = TableStore.commit

    def failing_commit(store, staged, **metadata):
        if after_commit:
            original_commit(store, staged, **metadata)
        raise RuntimeError("power cut")

    patch.setattr(TableStore, "commit", failing_commit)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_exactly_once_output_with_crashes_before_and_after_commit(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    landing = LandingZone(tmp_path / "in", STREAMED_TABLES[job], files=4)
    target = tmp_path / "out"
    assert job(session, landing.folder, target).isEmpty()

    landing.deliver(0)
    assert to_multiset(job(session, landing.folder, target)) == landing.expected(job)

    landing.deliver(1)
    landing.deliver(2)
    for after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            crash_at_next_commit(patch, after_commit)
            job(session, landing.folder, target, pace=ONE_FILE_PER_BATCH)

    landing.deliver(3, modified=1_000_000_000)
    assert to_multiset(
        job(session, landing.folder, target, pace=ONE_FILE_PER_BATCH)
    ) == landing.expected(job)


@pytest.mark.parametrize(
    "job",
    [jobs.stream_order_updates, jobs.stream_line_validation, jobs.stream_order_totals],
)
def test_micro_batch_output_is_compacted(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(sinks, "FOLD", 2)
    landing = LandingZone(tmp_path / "in", STREAMED_TABLES[job], files=6)
    for file_index in range(6):
        landing.deliver(file_index)
    store = open_store(spark, tmp_path / "out")
    assert to_multiset(
        job(spark, landing.folder, store, pace=ONE_FILE_PER_BATCH)
    ) == landing.expected(job)
    assert {len(table.folders) for table in store.stored.values()} == {2}


def test_resuming_without_checkpoint_fails(spark, odd_source, tmp_path):
    open_store(spark, tmp_path).commit({}, **{"latest_orders.last_batch": 3})
    with pytest.raises(ConfigurationError, match="not its checkpoint"):
        jobs.stream_order_updates(spark, odd_source, tmp_path)


def test_unmatched_lines_of_hot_order_are_buffered_across_restarts(spark, tmp_path):
    job = jobs.stream_big_line_alerts
    target = tmp_path / "out"
    landing = LandingZone(tmp_path / "in", STREAMED_TABLES[job], files=3)
    for file_index in range(3):
        landing.deliver(file_index, tables=["order_details"])
    assert job(spark, landing.folder, target).isEmpty()
    assert 2**32 in values(open_store(spark, target)["waiting_lines"], "order_id")

    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    for file_index in range(3):
        landing.deliver(file_index, tables=["delivery_orders"])
    assert to_multiset(
        job(single_partition_session, landing.folder, target)
    ) == landing.expected(job)
    assert 2**32 not in values(open_store(spark, target)["waiting_lines"], "order_id")


def test_order_skewed_after_first_run_is_distributed_across_tasks(
    spread, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path, products=[product(1, "3000")], customers=[{"cust_id": 1}]
    )
    feed, target = tmp_path / "feed", tmp_path / "out"
    write_table(
        feed / "delivery_orders.parquet/0", "delivery_orders", [order(7, cust_id=1)]
    )
    (feed / "order_details.parquet").mkdir()
    assert jobs.stream_big_line_alerts(spread, source, target, feed=feed).isEmpty()

    for file_index in range(8):
        write_table(
            feed / f"order_details.parquet/{file_index}",
            "order_details",
            [order_line(7, 1)] * 500,
        )
    max_task_shares = {}

    def materialize_spy(df, purpose):
        max_task_shares[purpose] = largest_task_share(df)
        return materialize(df, purpose)

    monkeypatch.setattr(jobs, "materialize", materialize_spy)
    assert (
        jobs.stream_big_line_alerts(spread, source, target, feed=feed).count() == 4000
    )
    assert max_task_shares["joined-lines"] < 0.5


def test_small_micro_batch_does_not_shuffle_large_static_table(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    products = [product(product_id, "2") for product_id in range(20_000)]
    source = write_source(
        tmp_path,
        products=products,
        order_details=[order_line(1, 70), order_line(1, 77)],
    )
    plans, original_stage = [], TableStore.stage

    def stage_spy(store, name, df):
        plans.append(physical_plan(df))
        return original_stage(store, name, df)

    monkeypatch.setattr(TableStore, "stage", stage_spy)
    assert to_multiset(jobs.stream_order_totals(session, source)) == to_multiset(
        [(1, 2, 4)]
    )
    (plan,) = plans
    assert (
        "LessThanOrEqual(product_id,77)" in plan
        and "hashpartitioning(product_id" not in plan
    )


def test_catalog_table_returns_one_row_per_key(spark, tmp_path):
    job = jobs.stream_order_totals
    store = open_store(spark, tmp_path / "out")
    landing = LandingZone(tmp_path / "in", STREAMED_TABLES[job], files=2)
    job(spark, landing.folder, store)
    database = store.name_tables(["order_totals"])
    for file_index in range(2):
        landing.deliver(file_index)
        job(spark, landing.folder, store)
        assert to_multiset(
            database.table("order_totals").drop("batch_id")
        ) == landing.expected(job)


def test_file_with_missing_column_fails_running_stream(spark, tmp_path):
    landing = LandingZone(tmp_path / "in", ["order_details"], files=1)
    db = open_tables(spark, landing.folder)
    assert db["order_details"].isEmpty()
    invalid_table = pa.table({"order_id": [1], "product_id": [1], "qty": [500]})
    pq.write_table(
        invalid_table, landing.folder / "order_details.parquet" / "late.parquet"
    )
    with pytest.raises(StreamingQueryException, match="quantity is missing"):
        jobs.stream_line_validation(spark, db, tmp_path / "out")
    assert open_store(spark, tmp_path / "out")["accepted_lines"].isEmpty()


def test_stream_accepts_source_appends_but_fails_on_overwrite(spark, tmp_path):
    source = write_source(
        tmp_path / "in", products=[product(1, "5")], order_details=[order_line(1, 1)]
    )
    tables = {
        name: open_tables(spark, source)[name] for name in ("products", "order_details")
    }
    lake = open_store(spark, tmp_path / "lake").publish(tables)
    target = tmp_path / "out"
    assert to_multiset(
        jobs.stream_order_totals(spark, tmp_path / "lake", target)
    ) == to_multiset([(1, 1, 5)])

    staged_lines = lake.stage("order_details", tables["order_details"])
    lake.commit({"order_details": lake.stored["order_details"].plus(staged_lines)})
    assert to_multiset(
        jobs.stream_order_totals(spark, tmp_path / "lake", target)
    ) == to_multiset([(1, 2, 10)])

    lake.publish(tables)
    with pytest.raises(ConfigurationError, match="no longer holds"):
        jobs.stream_order_totals(spark, tmp_path / "lake", target)


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    job = jobs.stream_order_updates
    session = spark.newSession()
    target = tmp_path / "out"
    landing = LandingZone(tmp_path / "in", STREAMED_TABLES[job], files=2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, session, landing.folder, target, pace=Pace(interval="1 second")
        )
        while not (session.streams.active or future.done()):
            wait([future], timeout=0.1)
        (query,) = session.streams.active
        try:
            for file_index in range(2):
                landing.deliver(file_index)
                # Wait twice: an in-flight trigger may have listed files before this one arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_multiset(future.result()) == landing.expected(job)
