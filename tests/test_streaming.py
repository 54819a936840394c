"""Tables that streams keep: changes, folding, restarts and first arrivals."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from rawtally.session import work_dir
from rawtally.streaming import jobs
from rawtally.streaming.store import keep_table, read_table
from tests.conftest import landing, rows_of


def test_table_is_the_last_row_of_each_key_across_folds(spark):
    store = work_dir(spark, "store-test")
    with pytest.raises(FileNotFoundError):
        read_table(spark, store, ["k"])
    write, expected = keep_table(store, ["k"], fold_every=3), {}
    for n in range(8):
        rows = [(None, n), (n % 3, 10 * n)]
        expected |= dict(rows)
        for _ in range(2):  # a restarted stream repeats its last batch
            write(spark.createDataFrame(rows, "k int, v int"), n)
        assert dict(map(tuple, read_table(spark, store, ["k"]).collect())) == expected
    # What a stopped write leaves has no _SUCCESS file and is not read.
    spark.createDataFrame([(0, -1, 99)], "k int, v int, _batch long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/changes/99")
    assert dict(map(tuple, read_table(spark, store, ["k"]).collect())) == expected


def test_only_the_first_arrival_of_an_incident_is_passed_on(spark):
    base = work_dir(spark, "dedup-test")
    days = [datetime(2020, 1, day) for day in (3, 1, 2)]
    files = [["7,a", "8,a", "7,b"], ["7,c", "9,c", "no id"], ["9,d", "8,d"]]
    for n, (lines, day) in enumerate(zip(files, days)):
        landing(spark, lines, f"file-{n}", day).coalesce(1).write.parquet(f"{base}/in/{n}")
        jobs.stream_incident_dedup(spark, f"{base}/in", f"{base}/out", f"{base}/state")
    found = jobs.read_running_table(spark, "stream_incident_dedup", f"{base}/out")
    assert rows_of(found) == [(7, "file-0", 0, days[0]), (8, "file-0", 4, days[0]), (9, "file-1", 4, days[1])]


@pytest.mark.parametrize(
    "job,folders",
    [
        ("stream_daily_fatalities_with_lateness", ["in", "out", "late"]),
        ("stream_incident_count_by_state", ["in", "out"]),
        ("stream_incident_dedup", ["in", "out"]),
        ("stream_overdue_agency_reports", ["in", "in", "out"]),
        ("stream_weapon_count_by_state", ["in", "out"]),
        ("stream_word_count", ["in", "out"]),
        ("stream_weather_month_maxima", ["in", "out", "quarantine"]),
        ("stream_listing_latest_price", ["in", "out"]),
    ],
)
def test_many_small_files_need_one_micro_batch(spark, job, folders):
    base = work_dir(spark, "small-files")
    landing(spark, [f"{n},a" for n in range(12)], "file", datetime(2020, 1, 1)).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{base}/in")
    getattr(jobs, job)(spark, *[f"{base}/{folder}" for folder in folders], f"{base}/state")
    assert len(spark.read.parquet(f"{base}/in").inputFiles()) == 12
    assert [path.name for path in Path(base.removeprefix("file:"), "out", "changes").iterdir()] == ["0"]
