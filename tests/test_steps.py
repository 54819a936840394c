"""The reusable steps on small made-up rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from rawtally.operators import steps
from tests.conftest import rows_of


def test_filters(spark):
    df = spark.createDataFrame(
        [("incident_id,x", ["1"]), ("\ufeffincident_id", ["1", "2"]), ("7,a", ["7", " 8 "]), ("", ["x5", ""]), (None, None)],
        "line string, f array<string>",
    )
    assert rows_of(steps.drop_prefixed(df, "line", "incident_id", "\ufeffincident_id"), "line") == [(None,), ("",), ("7,a",)]
    assert rows_of(steps.require_width(df, "f", 2), "line") == [("",), ("7,a",), ("\ufeffincident_id",)]
    assert rows_of(steps.require_int(df, F.get(F.col("f"), 1)), "line") == [("7,a",), ("\ufeffincident_id",)]
    assert rows_of(steps.require_non_empty(df, F.get(F.col("f"), 1)), "line") == [("7,a",), ("\ufeffincident_id",)]


def test_junk_and_entries(spark):
    df = spark.createDataFrame(
        [("0::Handgun",), ("0::Unharmed||1::Rifle",), ("::",), ("0::Stolen||1::Not-stolen",), (None,)], "g string"
    )
    assert rows_of(steps.drop_junk(df, "g")) == [("0::Handgun",), ("0::Stolen||1::Not-stolen",)]
    assert rows_of(steps.where_any_entry(df, "g", "Stolen")) == [("0::Stolen||1::Not-stolen",)]


def test_explodes(spark):
    df = spark.createDataFrame([("0::a||1::a||2::", "0::Male||1::Female||2::x", "Hi-fi, it's", "a😀")], "p string, g string, t string, s string")
    assert rows_of(steps.explode_packed(df, "p", "v"), "v") == [("a",), ("a",)]
    assert rows_of(steps.explode_labels(df, "g", "v"), "v") == [("Female",), ("Male",)]
    assert rows_of(steps.explode_labels(df, "p", "v", ["z", "a"]), "v") == [("a",), ("a",)]
    assert rows_of(steps.explode_labels(df, "g", "v", ["ale", "Male"]), "v") == [("ale",), ("ale",)]
    assert rows_of(steps.explode_tokens(df, "t", "v"), "v") == [("HI-FI",), ("IT",), ("S",)]
    assert rows_of(steps.explode_symbols(df, "s", "v"), "v") == [("a",), ("😀",)]
    pairs = spark.createDataFrame([([1, 2], ["x", "y", "z"]), ([], ["q"])], "a array<int>, b array<string>")
    assert len(steps.explode_pairs(pairs, "a", "b", "l", "r").collect()) == 6


def test_share_and_total(spark):
    counts = spark.createDataFrame([("s1", "a", 1), ("s1", "b", 3), ("s2", "a", 4)], "k string, item string, n bigint")
    shares = {(k, i): s for k, i, _, s in rows_of(steps.with_share(counts, "n", ["k"]))}
    assert shares == {("s1", "a"): 0.25, ("s1", "b"): 0.75, ("s2", "a"): 1.0}
    overall = {(k, i): s for k, i, _, s in rows_of(steps.with_share(counts, "n"))}
    assert overall[("s2", "a")] == 0.5
    totals = dict(rows_of(steps.with_total_row(counts.select("item", "n"), "item", "n")))
    assert totals == {"a": 5, "b": 3, "Total": 8}
