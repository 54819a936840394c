"""Column expressions against plain-Python statements of the same rules,
on thousands of random strings evaluated in one Spark job per rule."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rawtally.functions import csv_fields, is_int32, jtrim, packed_values, parses_decimal, words

EDGE = "".join(map(chr, range(33)))


def _random_strings(seed: int, alphabet: str, n: int = 3000, max_len: int = 24):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))),) for _ in range(n)]


def _evaluate(spark, rows, expr):
    df = spark.createDataFrame(rows, "x string").select("x", expr(F.col("x")).alias("y"))
    return {r["x"]: r["y"] for r in df.collect()}


def python_values(x: str):
    out = []
    for entry in x.split("||"):
        parts = entry.split("::")
        if len(parts) >= 2 and parts[1] != "" and all(p == "" for p in parts[2:]):
            out.append(parts[1])
    return out


def python_csv(line: str):
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))

    def unwrap(f):
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            return f[1:-1].replace('""', '"')
        return f

    return [unwrap(f) for f in fields]


def python_int32(x: str):
    return bool(re.fullmatch(r"[+-]?[0-9]+", x)) and -(2**31) <= int(x) < 2**31


def python_decimal(x: str):
    t = x.strip(EDGE)
    return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t)) or t == "NaN"


def test_packed_values_random(spark):
    rows = _random_strings(1, "ab:|: |")
    got = _evaluate(spark, rows, packed_values)
    assert all(got[x] == python_values(x) for (x,) in rows)


def test_csv_fields_random(spark):
    rows = [r for r in _random_strings(2, 'ab,"" ') if r[0].count('"') % 2 == 0]
    got = _evaluate(spark, rows, csv_fields)
    assert all(got[x] == python_csv(x) for (x,) in rows)


def test_trim_and_numbers_random(spark):
    rows = _random_strings(3, "0129+-.eE \tNa\x01x", max_len=12)
    trimmed = _evaluate(spark, rows, jtrim)
    ints = _evaluate(spark, rows, lambda c: is_int32(jtrim(c)))
    decimals = _evaluate(spark, rows, parses_decimal)
    for (x,) in rows:
        assert trimmed[x] == x.strip(EDGE)
        assert ints[x] == python_int32(x.strip(EDGE))
        assert decimals[x] == python_decimal(x)


@pytest.mark.parametrize("seed", [4, 5])
def test_words_random(spark, seed):
    rows = _random_strings(seed, "abZ-' ßéﬁ9ς", max_len=16)
    got = _evaluate(spark, rows, words)
    assert all(got[x] == re.findall(r"[A-Za-z-]+", x.upper()) for (x,) in rows)
