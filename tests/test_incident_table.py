"""The typed incident table against plain Python, and its behaviour after a stop."""

from __future__ import annotations

import csv
import datetime
import re

import pytest

from rawtally import queries
from rawtally.plans import incident_table as typed
from rawtally.session import work_dir
from rawtally.sources import INCIDENT_POSITIONS, read_landing_table
from tests.conftest import landing, rows_of, tables_dir

CONTROL = "".join(map(chr, range(33)))


def whole(text: str | None, bits: int, pattern: str = r"[+-]?[0-9]+") -> int | None:
    if text is None or not re.fullmatch(pattern, text):
        return None
    return int(text) if -(1 << bits - 1) <= int(text) < 1 << bits - 1 else None


def day(text: str) -> datetime.date | None:
    try:
        return datetime.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        return None


def entries(text: str) -> dict[int, str]:
    found: dict[int, str] = {}
    for entry in text.split("||"):
        parts = entry.split("::")
        idx = whole(parts[0].strip(CONTROL), 32, "[0-9]+")
        if len(parts) > 1 and parts[1] and not any(parts[2:]) and idx is not None:
            found.setdefault(idx, parts[1].strip(CONTROL))
    return found


def joined(*fields: str) -> list[tuple]:
    lists = [entries(field) for field in fields]
    return [(i, *[values.get(i) for values in lists]) for i in sorted(set().union(*lists))]


def plain_tables(rows) -> tuple[dict, set]:
    """Typed incidents by id and the keys of rejected lines with their reasons."""
    latest, rejected = {}, set()
    for row in rows:
        line = row["line"]
        if line.removeprefix("\ufeff").startswith("incident_id"):
            continue
        f = next(csv.reader([line]), [""]) if line.count('"') % 2 == 0 else None
        reason = "odd_quotes" if f is None else "field_count" if len(f) != 27 else None
        if not reason:
            f = [value.strip(CONTROL) for value in f]
            key, date = whole(f[0], 64), day(f[1])
            reason = "bad_id" if key is None else "bad_date" if date is None else None
        if reason:
            rejected.add((row["path"], row["offset"], reason))
            continue
        order = (row["ingested_at"] is not None, row["ingested_at"] or 0, row["path"], row["offset"])
        if key not in latest or order > latest[key][0]:
            people = [(i, whole(age, 32, "[0-9]+"), *rest) for i, age, *rest in joined(f[19], f[22], f[21], f[23])]
            latest[key] = order, (date, f[2], f[3], whole(f[5], 32), whole(f[6], 32), joined(f[12], f[11]), people)
    return {key: values for key, (_, values) in latest.items()}, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_and_rejected_lines_equal_plain_python(spark, scale):
    lines = read_landing_table(spark, tables_dir(scale), "incident_lines")
    store = work_dir(spark, "typed-test")
    typed.load_incident_table(lines, store)
    incidents, rejected = typed.loaded_tables(spark, store)
    expected, reasons = plain_tables(lines.collect())
    found = {r.incident_id: (*r[1:6], [tuple(g) for g in r.guns], [tuple(p) for p in r.participants]) for r in incidents.collect()}
    assert found == expected and len(found) > 100
    assert {(r.path, r.offset, r.reason) for r in rejected.collect()} == reasons
    assert {"odd_quotes", "field_count", "bad_id"} <= {r[2] for r in reasons}


def made_up_line(key, date="2024-02-01", killed="0", guns="", stolen="", ages="", genders="", statuses="", roles="", state="Ohio") -> str:
    fields = [""] * 27
    for at, value in zip((0, 1, 2, 5, 12, 11, 19, 22, 21, 23), (key, date, state, killed, guns, stolen, ages, genders, statuses, roles)):
        fields[at] = f'"{value}"' if "," in value else value
    return ",".join(fields)


def test_lists_are_joined_by_index(spark):
    # A made-up line with skipped, repeated, padded and unusable indices.
    line = made_up_line("7", guns="3::Rifle||0:: Handgun ||3::Shotgun||x::9mm||2::||5::a::b", stolen="1::Stolen||0::Unknown||99999999999::Stolen", ages="0::2O||1::31")
    row = typed.typed_incidents(landing(spark, [line])).first()
    assert [tuple(g) for g in row.guns] == [(0, "Handgun", "Unknown"), (1, None, "Stolen"), (3, "Rifle", None)]
    assert [tuple(p) for p in row.participants] == [(0, None, None, None, None), (1, 31, None, None, None)]


def test_positions_are_an_argument(spark):
    swapped = INCIDENT_POSITIONS | {"state": 3, "city_or_county": 2}
    row = typed.typed_incidents(landing(spark, [made_up_line("1")]), swapped).first()
    assert (row.state, row.city_or_county) == ("", "Ohio")


def test_a_load_that_stops_is_not_seen_and_a_new_one_gives_the_same_tables(spark):
    store = work_dir(spark, "typed-stop")
    first = landing(spark, [made_up_line("1"), made_up_line("x2"), "cut short", made_up_line("3", "2024-02-30"), 'a "quote'])
    typed.load_incident_table(first, store)
    before = [rows_of(table) for table in typed.loaded_tables(spark, store)]
    # A stop after the incidents of another input were written, before the load was recorded.
    typed.typed_incidents(landing(spark, [made_up_line("9")])).write.parquet(f"{store}/incidents/load=stopped")
    assert [rows_of(table) for table in typed.loaded_tables(spark, store)] == before
    typed.load_incident_table(first, store)
    assert [rows_of(table) for table in typed.loaded_tables(spark, store)] == before
    assert [r[3] for r in before[1]] == ["bad_id", "field_count", "bad_date", "odd_quotes"]


def test_outcomes_follow_the_order_of_labels(spark):
    # Made-up participants; the second one has two outcomes in one status.
    line = made_up_line("1", ages="0::20||1::40", genders="0::Male||1::Female", statuses="0::Killed||1::Unharmed, Arrested", roles="0::Victim||1::Subject-Suspect")
    incidents = typed.typed_incidents(landing(spark, [line]))
    assert rows_of(typed.participant_outcomes_by_state(incidents), "outcome", "avg_age") == [("Arrested", 40.0), ("Killed", 20.0)]
    assert rows_of(typed.participant_outcomes_by_state(incidents, ["Unharmed", "Arrested"]), "outcome") == [("Unharmed",)]


def test_surges_count_days_without_incidents_as_zero(spark):
    dates = ["2024-01-01", "2024-01-20", "2024-01-20", "2024-01-29", "2024-03-30"]
    lines = [made_up_line(str(i), date) for i, date in enumerate(dates)] + [made_up_line("9", "2024-01-30", state="Utah")]
    found = rows_of(typed.incident_surges_by_state(typed.typed_incidents(landing(spark, lines))))
    assert [(r[0], r[1].isoformat(), *r[2:]) for r in found] == [
        ("Ohio", "2024-01-01", 1, None, None), ("Ohio", "2024-01-20", 2, None, None), ("Ohio", "2024-01-29", 1, 3 / 28, 1 - 3 / 28),
        ("Ohio", "2024-03-30", 1, 0.0, 1.0), ("Utah", "2024-01-30", 1, 0.0, 1.0),
    ]


def test_query_returns_the_loaded_table(spark, sf001):
    assert queries.incident_table_load(spark, sf001).columns == ["incident_id", "date", "state", "city_or_county", "n_killed", "n_injured", "guns", "participants"]
