"""Bad lines, Windows files and report jobs that stopped midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rawtally.cli import parser, run_job
from rawtally.operators.components import link_components
from rawtally.sources import read_weather
from tests.conftest import landing


@pytest.mark.parametrize("use", [lambda df: df.select("month").collect(), lambda df: df.count(), lambda df: df.agg(F.avg("wind")).collect()])
def test_bad_weather_lines_stop_the_job_whatever_it_reads(spark, use):
    lines = landing(spark, ["X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area", "1,1,mar,fri,1,1,1,1,8.2,51,6.7,0,0"])
    with pytest.raises(Exception, match="bad weather"):
        use(read_weather(lines))


def _run(spark, *args):
    run_job(spark, parser().parse_args([str(a) for a in args]))


def test_windows_files_give_the_same_report(spark, tmp_path):
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.fa").write_bytes(f">r{end}ACGT{end}AC{end}".encode())
        _run(spark, "symbol_count", tmp_path / name, tmp_path / f"{name}-out")
    unix, windows = (sorted(r["value"] for r in spark.read.text(str(tmp_path / f"{n}-out")).collect()) for n in ("unix", "windows"))
    assert unix == windows


def test_stopped_chain_finishes_on_the_next_run(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.fa").write_text(">r\nACGT\n")
    args = ("symbol_entropy", tmp_path / "in", tmp_path / "out", "--intermediate", tmp_path / "counts")
    _run(spark, "symbol_count", tmp_path / "in", tmp_path / "counts")
    (tmp_path / "out" / "_temporary").mkdir(parents=True)
    _run(spark, *args)
    assert spark.read.text(str(tmp_path / "out")).count() == 4
    with pytest.raises(FileExistsError):
        _run(spark, *args)


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    found = link_components(links.union(spark.createDataFrame([(900, 900), (950, 901)], "a long, b long"))).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(301), 0), 900: 900, 950: 901, 901: 901}
