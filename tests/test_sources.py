"""Readers and the report sink with real files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rawtally.plans import incidents
from rawtally.session import work_dir
from rawtally.sources import (
    read_incidents_csv,
    read_incidents_raw,
    read_report_files,
    read_sequences,
    read_symbol_counts,
    read_text_lines,
    read_weapon_counts,
    write_report,
)
from tests.conftest import landing, ordered, rows_of


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_text_folder_gives_landing_rows_with_byte_offsets(spark):
    folder = work_dir(spark, "text-in")
    os.makedirs(_local(folder))
    # Made-up file contents, including a byte-order mark, accents and a blank line.
    files = {"a.csv": ["incident_id,date,state", "1,2024-01-01,Ohio", "", "2,2024-01-02,Utáh"],
             "b.csv": ["3,2024-01-03,Iowa"]}
    for name, lines in files.items():
        with open(os.path.join(_local(folder), name), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    got = read_text_lines(spark, folder)
    rows = sorted((os.path.basename(r["path"]), r["offset"], r["line"]) for r in got.collect())
    expected = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            expected.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    assert rows == sorted(expected)
    assert rows_of(incidents.incident_count_by_state(got)) == [("Iowa", 1), ("Ohio", 1), ("Utáh", 1)]


def test_report_round_trip_sorted_within_files(spark):
    counts = spark.createDataFrame(
        [("Ohio", "Rifle", 3), ("Ohio", "Handgun", 5), ("", "Unknown", 1), ("Texas", "9mm", 2), ("Texas", "Rifle", 7)],
        "state string, weapon_type string, n bigint",
    )
    folder = work_dir(spark, "report")
    write_report(counts, folder, ["state", "weapon_type"], ["n"], num_files=2)
    files = read_report_files(spark, folder).collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r["file"], []).append(r["line"])
    for lines in by_file.values():
        keys = [tuple(line.split("\t")[:2]) for line in lines]
        assert keys == sorted(keys)
    assert rows_of(read_weapon_counts(spark, folder)) == rows_of(counts)
    with pytest.raises(Exception):
        write_report(counts, folder, ["state", "weapon_type"], ["n"], mode="error")
    write_report(counts.limit(1), folder, ["state", "weapon_type"], ["n"], mode="overwrite")
    assert read_report_files(spark, folder).count() == 1


def test_saved_counts_keep_tab_and_empty_symbols(spark):
    counts = spark.createDataFrame([("\t", 2), ("", 1), ("A", 5), ("Total", 8)], "symbol string, n bigint")
    folder = work_dir(spark, "symbols")
    write_report(counts, folder, ["symbol"], ["n"])
    assert rows_of(read_symbol_counts(spark, folder)) == rows_of(counts)


def test_saved_weapon_counts_skip_malformed_lines(spark):
    folder = work_dir(spark, "weapons")
    spark.createDataFrame([("Ohio\tRifle\t3",), ("bad line",), ("Ohio\tRifle\tx",), ("a\tb\tc\t4",)], "value string") \
        .coalesce(1).write.text(folder)
    assert rows_of(read_weapon_counts(spark, folder)) == [("Ohio", "Rifle", 3)]


def test_raw_and_csv_dialects(spark):
    lines = landing(spark, [
        "incident_id,date,state",
        "\ufeffincident_id,date,state",
        '7,2024-01-01,"Bay, North",x',
        '8,2024-01-02,"unterminated',
        "9,2024-01-03,Iowa",
    ])
    raw = {r["offset"]: r for r in read_incidents_raw(lines).collect()}
    csv = {r["offset"]: r for r in read_incidents_csv(lines).collect()}
    assert len(raw) == 3 and len(csv) == 2
    quoted = [o for o, r in raw.items() if r["incident_id"] == "7"][0]
    assert raw[quoted]["state"] == '"Bay' and raw[quoted]["n_fields"] == 5
    assert csv[quoted]["state"] == "Bay, North" and csv[quoted]["n_fields"] == 4
    assert csv[quoted]["n_killed"] is None


def test_read_sequences_tags_records_across_blocks(spark):
    rows = ["orphan", ">r1 len=3", "ACG", "", ">r2", "TT", "tt"]
    lines = landing(spark, rows)
    got = rows_of(read_sequences(lines), "record_id", "line")
    assert got == ordered([(None, "orphan"), ("r1", "ACG"), ("r1", ""), ("r2", "TT"), ("r2", "tt")])
    from rawtally.operators.asof import carry_forward

    marked = lines.select("path", "offset", "line", F.when(F.col("line").startswith(">"), F.col("line")).alias("h"))
    tiny_blocks = carry_forward(marked, "path", "offset", "h", "rec", block=7)
    assert rows_of(tiny_blocks, "offset", "rec") == rows_of(carry_forward(marked, "path", "offset", "h", "rec"), "offset", "rec")


def test_text_offsets_exact_across_many_splits(spark):
    folder = work_dir(spark, "text-splits")
    os.makedirs(_local(folder))
    # Made-up lines of varied length with multi-byte characters, so that
    # split boundaries fall inside lines and inside characters.
    lines = [("x" * (i % 37)) + "é" * (i % 5) + f",{i}" for i in range(400)]
    with open(os.path.join(_local(folder), "big.txt"), "w", encoding="utf-8", newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "512")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        got = read_text_lines(spark, folder)
        rows = sorted((r["offset"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set(key, old)
    expected, offset = [], 0
    for line in lines:
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert rows == expected
