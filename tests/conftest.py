"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]

# Python workers must import the package too; they inherit this variable.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
)
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def tables_dir(scale: str) -> str:
    """A folder of landing tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark import SparkConf

    from rawtally.session import build_session

    own = {} if SparkConf().contains("spark.checkpoint.dir") else {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    session = build_session(
        "rawtally-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4", **own},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")


def landing(spark, rows, path="in/file-0.csv", ingested_at=None):
    """Landing rows from a list of line texts, with byte offsets."""
    out, offset = [], 0
    for line in rows:
        out.append((path, offset, line, ingested_at))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(out, "path string, offset bigint, line string, ingested_at timestamp_ntz")


def ordered(rows):
    """Rows sorted with NULLs first in each column."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return ordered(tuple(r[c] for c in cols) for r in df.collect())
