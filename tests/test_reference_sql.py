"""Each analysis with reference SQL gives the same rows as DuckDB running
that SQL over the same landing tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from rawtally import queries
from rawtally.plans.reference_sql import reference_sql
from tests.conftest import tables_dir

TABLES = ("incident_lines", "agency_lines", "weather_lines", "listing_lines", "prose_lines", "sequence_lines")


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, duck, name):
    expected = _norm(duck.execute(reference_sql()[name]).fetchall())
    df = getattr(queries, name)(spark, folder)
    got = _norm(df.collect())
    assert got == expected
