"""The command-line jobs on a folder of made-up text files."""

from __future__ import annotations

import os
from argparse import Namespace

import pytest

from rawtally.cli import parser, run_job
from rawtally.session import work_dir
from rawtally.sources import read_report_files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def incident_folder(spark):
    folder = work_dir(spark, "cli-in")
    os.makedirs(_local(folder))
    # Made-up incident lines: a header, a repeated header, a quoted state and a bad id.
    lines = [
        "incident_id,,state,city_or_county,,n_killed,,,,,,gun_stolen,gun_type",
        "1,,Ohio,Dayton,,2,,,,,,0::Stolen,0::Handgun||1::Rifle",
        "incident_id,,state,city_or_county,,n_killed,,,,,,gun_stolen,gun_type",
        "2,,Ohio,Akron,,0,,,,,,0::Unknown,0::Unknown",
        "x3,,Utah,Provo,,1,,,,,,0::Stolen,0::Unknown",
    ]
    with open(os.path.join(_local(folder), "part-1.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def _args(**kw):
    base = vars(parser().parse_args([kw.pop("job"), kw.pop("input"), kw.pop("output")]))
    base.update(kw)
    return Namespace(**base)


def test_count_job_writes_report_and_respects_mode(spark, incident_folder):
    out = work_dir(spark, "cli-out")
    run_job(spark, _args(job="incident_count_by_state", input=incident_folder, output=out))
    assert [r["line"] for r in read_report_files(spark, out).collect()] == ["Ohio\t2"]
    with pytest.raises(Exception):
        run_job(spark, _args(job="incident_count_by_state", input=incident_folder, output=out))
    run_job(spark, _args(job="incident_count_by_state", input=incident_folder, output=out, mode="overwrite"))
    assert [r["line"] for r in read_report_files(spark, out).collect()] == ["Ohio\t2"]


def test_fatality_job_writes_the_lines_it_skips(spark, incident_folder):
    out, rejects = work_dir(spark, "cli-out"), work_dir(spark, "cli-rejects")
    run_job(spark, _args(job="fatalities_by_state", input=incident_folder, output=out, rejects=rejects))
    skipped = spark.read.parquet(rejects).collect()
    assert any(r["line"].startswith("x3,") for r in skipped) and all(r["reason"] for r in skipped)


def test_two_step_job_uses_intermediate_folder(spark, incident_folder):
    out, mid = work_dir(spark, "cli-top"), work_dir(spark, "cli-mid")
    run_job(spark, _args(job="top_weapon_by_state", input=incident_folder, output=out, intermediate=mid))
    assert sorted(r["line"] for r in read_report_files(spark, mid).collect()) == [
        "Ohio\tHandgun\t1", "Ohio\tRifle\t1", "Ohio\tUnknown\t1", "Utah\tUnknown\t1"
    ]
    assert sorted(r["line"] for r in read_report_files(spark, out).collect()) == ["Ohio\tHandgun\t1", "Utah\tUnknown\t0"]


def test_single_value_reports(spark, incident_folder):
    out = work_dir(spark, "cli-avg")
    run_job(spark, _args(job="avg_fatalities", input=incident_folder, output=out))
    assert [r["line"] for r in read_report_files(spark, out).collect()] == ["avg_killed\t1.00"]
    out = work_dir(spark, "cli-stolen")
    run_job(spark, _args(job="stolen_gun_incidents", input=incident_folder, output=out))
    assert [r["line"] for r in read_report_files(spark, out).collect()] == ["stolen\t2"]


def test_module_entry_point_runs_a_job(spark, tmp_path):
    import subprocess
    import sys
    from pathlib import Path

    src = tmp_path / "prose"
    src.mkdir()
    # Made-up prose for the test.
    (src / "a.txt").write_text("The cat; the CAT's hat\n\nstraße -\n", encoding="utf-8")
    out = tmp_path / "counts"
    repo = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(repo))
    done = subprocess.run(
        [sys.executable, "-m", "rawtally", "word_count", str(src), str(out), "--num-files", "2"],
        cwd=repo, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = sorted(
        line for part in out.glob("part-*") for line in part.read_text(encoding="utf-8").splitlines()
    )
    assert lines == sorted(["THE\t2", "CAT\t2", "S\t1", "HAT\t1", "STRASSE\t1", "-\t1"])


def _report(spark, folder) -> list[str]:
    return sorted(r["line"] for r in read_report_files(spark, folder).collect())


def _text_folder(spark, name, text) -> str:
    folder = work_dir(spark, name)
    os.makedirs(_local(folder))
    with open(os.path.join(_local(folder), "a.txt"), "w") as fh:
        fh.write(text)
    return folder


def test_two_inputs_share_an_intermediate_folder(spark):
    mid = work_dir(spark, "cli-shared")
    # What a stopped count leaves behind: a part file with made-up counts and no mark of success.
    os.makedirs(_local(mid))
    with open(os.path.join(_local(mid), "part-00000"), "w") as fh:
        fh.write("A\t3\nC\t1\nTotal\t4\n")
    for bases, symbols in (("AAAA", ["A"]), ("ACGT", ["A", "C", "G", "T"])):
        out = work_dir(spark, "cli-entropy")
        run_job(spark, _args(job="symbol_entropy", input=_text_folder(spark, "cli-fasta", f">r\n{bases}\n"), output=out, intermediate=mid))
        assert [line.split("\t")[0] for line in _report(spark, out)] == symbols


def test_positions_say_where_files_have_their_fields(spark):
    # Made-up incident lines with the state last and a quoted comma; the second one has no state.
    folder = _text_folder(spark, "cli-order", 'n_killed,incident_id,city,note,state\n2,1,Akron,x,"Ohio, North"\n3,2,Dayton\n')
    positions = {"n_killed": 0, "incident_id": 1, "city_or_county": 2, "state": 4, "date": 3}
    out = work_dir(spark, "cli-positions")
    run_job(spark, _args(job="incident_count_by_state", input=folder, output=out, positions=positions, dialect="csv"))
    assert _report(spark, out) == ["Ohio, North\t1"]
    # Made-up prices: state first, price second.
    folder, out, rejects = _text_folder(spark, "cli-prices", "CA,100.5,7\nCA,25000000.5,8\nNY,x,9\nNY\n"), work_dir(spark, "cli-price"), work_dir(spark, "cli-bad")
    positions = {"state": 0, "price": 1, "listing_id": 2}
    run_job(spark, _args(job="avg_price_by_state", input=folder, output=out, rejects=rejects, positions=positions, on_error="skip"))
    assert _report(spark, out) == ["CA\t12500050.5"]
    assert sorted((r["line"], r["reason"]) for r in spark.read.parquet(rejects).collect()) == [("NY", "short"), ("NY,x,9", "bad_price")]
    with pytest.raises(SystemExit):
        run_job(spark, _args(job="avg_price_by_state", input=folder, output=work_dir(spark, "none"), positions={"wind": 1}))


def test_weather_job_writes_the_lines_it_rejects(spark):
    good, bad = "1,1,mar,fri,1,1,1,1,8.2,51,6.7,0,0", "1,1,mar,fri,1,1,1,1,x,51,6.7,0,0"
    folder, out, rejects = _text_folder(spark, "cli-weather", f"{good}\n{bad}\n"), work_dir(spark, "cli-maxima"), work_dir(spark, "cli-bad")
    run_job(spark, _args(job="max_wind_temp_by_month", input=folder, output=out, rejects=rejects, on_error="skip"))
    assert _report(spark, out) == ["mar\t6.7\t8.2"]
    assert [(r["line"], r["reason"]) for r in spark.read.parquet(rejects).collect()] == [(bad, "bad_temp")]
