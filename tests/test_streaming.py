"""Streaming jobs fed in several files, stopped part-way and restarted, against SQL over all input."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinetally.operators import events as E
from cinetally.plans.ingest import per_file_report
from cinetally.schemas import RATING_EVENTS
from cinetally.streaming import STATE_PROVIDER, use_disk_state
from cinetally.streaming import events as SE
from tests.helpers import assert_same, duck, rows_of, sql_rows


def _arrow_schema(struct):
    kinds = {"LongType": pa.int64(), "StringType": pa.string(), "DoubleType": pa.float64(),
             "TimestampType": pa.timestamp("us", tz="UTC")}
    return pa.schema([pa.field(f.name, kinds[type(f.dataType).__name__]) for f in struct.fields])


def _write_drops(table: pa.Table, folder: Path, n_files: int, redeliver: bool) -> list[Path]:
    """Split rows, in the given order, into ``n_files`` Parquet files; optionally one more file
    re-delivering rows of the first two."""
    folder.mkdir(parents=True)
    size = -(-table.num_rows // n_files)
    paths = []
    for i in range(n_files):
        path = folder / f"drop-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    if redeliver:
        path = folder / f"drop-{n_files:03d}.parquet"
        pq.write_table(table.slice(0, 2 * size).take(list(range(0, 2 * size, 7))), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def event_drops(data_root, tmp_path_factory):
    tables = str(data_root / "odd")
    con = duck(tables)
    rows = con.sql("SELECT event_id, movie_id, userId, rating, op, event_time, ingest_time "
                   "FROM rating_events ORDER BY ingest_time, event_id").to_arrow_table()
    rows = rows.cast(_arrow_schema(RATING_EVENTS))
    return tables, _write_drops(rows, tmp_path_factory.mktemp("events") / "all", 4, redeliver=True)


def _land(path: Path, landing: Path, order: int) -> None:
    """Copy a file into the landing folder, stamped so that files land in ``order``."""
    target = landing / path.name
    shutil.copy(path, target)
    os.utime(target, (1_700_000_000 + order * 60, 1_700_000_000 + order * 60))


def _run_in_two_stops(tmp_path, drops, start):
    """Land the first half of the files, run, land the rest, restart on the same checkpoint."""
    landing = tmp_path / "landing"
    landing.mkdir()
    half = len(drops) // 2
    for i, path in enumerate(drops[:half]):
        _land(path, landing, i)
    start(str(landing), max_files_per_trigger=1).awaitTermination()
    for i, path in enumerate(drops[half:], start=half):
        _land(path, landing, i)
    start(str(landing), max_files_per_trigger=1).awaitTermination()


def test_dedup_events_across_batches_and_restart(spark, tmp_path, event_drops):
    tables, drops = event_drops
    out, ck = str(tmp_path / "events"), str(tmp_path / "ck")
    _run_in_two_stops(tmp_path, drops, lambda src, **kw: SE.start_dedup_rating_events(spark, src, out, ck, **kw))
    got = spark.read.parquet(out).select("event_id", "movie_id", "userId", "rating", "op", "event_time", "ingest_time")
    assert_same(rows_of(got), sql_rows(duck(tables), E.DISTINCT_EVENTS_SQL))
    # The de-duplication state was kept in RocksDB, as recorded in the checkpoint.
    assert "RocksDBStateStoreProvider" in (Path(ck) / "offsets" / "0").read_text()


def test_hourly_counts_on_time_emit_closed_windows_once(spark, tmp_path, data_root):
    tables = str(data_root / "sf0.001")
    con = duck(tables)
    rows = con.sql("SELECT event_id, movie_id, userId, rating, op, event_time, ingest_time "
                   "FROM rating_events ORDER BY ingest_time, event_id").to_arrow_table()
    drops = _write_drops(rows.cast(_arrow_schema(RATING_EVENTS)), tmp_path / "all", 3, redeliver=False)
    out, ck = str(tmp_path / "ontime"), str(tmp_path / "ck")
    _run_in_two_stops(tmp_path, drops,
                      lambda src, **kw: SE.start_hourly_counts_on_time(spark, src, out, ck, **kw))
    got = rows_of(spark.read.parquet(out).select("window_start", "movie_id", "n"))
    assert max(got.values()) == 1
    assert_same(got, sql_rows(con, E.HOURLY_COUNTS_ON_TIME_SQL))


def test_disk_state_keeps_a_chosen_provider(spark):
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(STATE_PROVIDER, None)
    try:
        spark.conf.set(STATE_PROVIDER, chosen)
        use_disk_state(spark)
        assert spark.conf.get(STATE_PROVIDER) == chosen
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
