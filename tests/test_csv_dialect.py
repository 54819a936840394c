"""The quote-aware dialect against Python's csv module, and the queries
built on it against brute-force versions."""

from __future__ import annotations

import csv

from rawtally import queries
from rawtally.sources import read_incidents_csv, read_landing_table
from tests.conftest import rows_of

FIELDS = {"incident_id": 0, "date": 1, "state": 2, "city_or_county": 3, "n_killed": 5,
          "gun_stolen": 11, "gun_type": 12, "participant_age": 19, "participant_gender": 22}


def _python_rows(lines):
    out = {}
    for r in lines:
        line = r["line"]
        if line.startswith("incident_id") or line.startswith("\ufeffincident_id") or line.count('"') % 2:
            continue
        fields = next(csv.reader([line])) if line else [""]
        out[(r["path"], r["offset"])] = fields
    return out


def test_csv_reader_matches_python_csv(spark, sf001):
    lines = read_landing_table(spark, sf001, "incident_lines")
    expected = _python_rows(lines.collect())
    got = {(r["path"], r["offset"]): r for r in read_incidents_csv(lines).collect()}
    assert set(got) == set(expected)
    for key, fields in expected.items():
        row = got[key]
        assert row["n_fields"] == len(fields), key
        for name, i in FIELDS.items():
            assert row[name] == (fields[i] if i < len(fields) else None), (key, name)


def test_csv_incident_count_matches_brute_force(spark, sf001):
    lines = read_landing_table(spark, sf001, "incident_lines")
    counts = {}
    for fields in _python_rows(lines.collect()).values():
        ident = fields[0].strip("".join(map(chr, range(33))))
        if len(fields) >= 3 and ident.lstrip("+-").isdigit() and ident.count("+") + ident.count("-") <= 1 \
                and ident[:1] in "+-0123456789" and -2**31 <= int(ident) < 2**31:
            state = fields[2].strip("".join(map(chr, range(33))))
            counts[state] = counts.get(state, 0) + 1
    assert dict(rows_of(queries.incident_count_by_state_csv(spark, sf001))) == counts


def test_field_shift_lines_are_the_disagreements(spark, sf001):
    lines = read_landing_table(spark, sf001, "incident_lines")
    expected = {key for key, fields in _python_rows(lines.collect()).items()}
    raw_counts = {(r["path"], r["offset"]): r["line"].count(",") + 1 for r in lines.collect()}
    py = _python_rows(lines.collect())
    disagree = {k for k in expected if raw_counts[k] != len(py[k])}
    got = {(r["path"], r["offset"]) for r in queries.field_shift_lines(spark, sf001).collect()}
    assert got == disagree and got


def test_listings_current_matches_brute_force(spark, sf001):
    lines = read_landing_table(spark, sf001, "listing_lines").collect()
    ws = "".join(map(chr, range(33)))
    best = {}
    for r in lines:
        line = r["line"]
        if line.count('"') % 2:
            continue
        fields = next(csv.reader([line])) if line else [""]
        ident = fields[0].strip(ws)
        if not (ident.lstrip("+-").isdigit() and ident[:1] in "+-0123456789" and ident.count("+") + ident.count("-") <= 1):
            continue
        key = int(ident)
        order = (r["ingested_at"] is not None, r["ingested_at"] or 0, r["path"], r["offset"])

        def at(i):
            return fields[i].strip(ws) if i < len(fields) else None

        n = best.get(key, (None, None, 0))[2] + 1
        if key not in best or order > best[key][0]:
            best[key] = (order, (at(2), at(9), at(4), r["ingested_at"]), n)
        else:
            best[key] = (best[key][0], best[key][1], n)
    expected = sorted((k, *v[1], v[2]) for k, v in best.items())
    got = sorted(tuple(r) for r in queries.listings_current(spark, sf001).collect())
    assert got == expected
