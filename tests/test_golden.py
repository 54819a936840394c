"""Small hand-checked cases for the core analyses.

The input lines are made up for the tests; each case pins one rule
(rejected ids, empty keys, quotes, repeated weapons, lone hyphens, ...).
"""

from __future__ import annotations

import math

import pytest

from rawtally.plans import incidents, listings, sequences, text, weather
from tests.conftest import landing, rows_of

INCIDENTS = [
    "incident_id,,state,city_or_county,,n_killed,,,,,,gun_stolen,gun_type,,,,,,,participant_age,,,participant_gender",
    "1,,Ohio,Springfield,,2,,,,,,0::Stolen||1::Stolen,0::Handgun||1::Handgun,,,,,,,0::20||1::30,,,0::Male||1::Female",
    "2,,Ohio,Dayton,,0,,,,,,0::Not-stolen,0::Rifle,,,,,,,0::40,,,0::Male||1::Male",
    "3,,Texas,Springfield,,1,,,,,,0::Unknown,0::Unknown||1::Unknown||2::Rifle,,,,,,,0::18||1::abc,,,0::Male",
    "4,,Texas,Austin,,,,,,,,0::Stolen,0::Handgun,,,,,,,0::50,,,0::Female",
    "x5,,Utah,Provo,,3,,,,,,0::Stolen,0::Unknown,,,,,,,0::60,,,0::Unknown",
    "6,,Iowa,Ames,,0,,,,,,0:Stolen|1:Unknown,0:Handgun|1:Rifle,,,,,,,0:25|1:35,,,0:Female|1:Male",
    "7,,Ohio,Akron,,1,,,,,,,0::Unharmed||1::Rifle,,,,,,,,,,",
    "8,,,,,0,,,,,,,0::Shotgun,,,,,,,0::70,,,0::Male",
    "9,,Iowa",
    '10,,"Ohio",Toledo,,0,,,,,,,"0::Handgun",,,,,,,0::10,,,',
    "stray text",
]


@pytest.fixture(scope="module")
def inc(spark):
    return landing(spark, INCIDENTS)


def approx_rows(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_incident_count_by_state(inc):
    assert rows_of(incidents.incident_count_by_state(inc)) == sorted(
        [("Ohio", 3), ("Texas", 2), ("Iowa", 2), ("", 1), ('"Ohio"', 1)]
    )


def test_fatalities_by_state(inc):
    assert rows_of(incidents.fatalities_by_state(inc)) == sorted(
        [("Ohio", 3), ("Texas", 1), ("Iowa", 0), ("", 0), ('"Ohio"', 0)]
    )


def test_avg_fatalities(inc):
    [(value,)] = rows_of(incidents.avg_fatalities(inc))
    assert math.isclose(value, 4 / 7)


def test_stolen_gun_incidents(inc):
    assert rows_of(incidents.stolen_gun_incidents(inc)) == [(4,)]


def test_avg_fatalities_by_weapon(inc):
    expected = [("Handgun", 2.0), ("Rifle", 2 / 3), ("Unknown", 5 / 3), ("Unharmed", 1.0), ("Shotgun", 0.0), ('Handgun"', 0.0)]
    assert approx_rows(incidents.avg_fatalities_by_weapon(inc).collect()) == approx_rows(expected)


def test_participants_by_city_gender(inc):
    assert rows_of(incidents.participants_by_city_gender(inc)) == sorted(
        [("Springfield", "Male", 2), ("Springfield", "Female", 1), ("Dayton", "Male", 2), ("Austin", "Female", 1), ("Ames", "Male", 1)]
    )


def test_avg_age_by_weapon_state(inc):
    expected = [
        ("Handgun", "Ohio", 22.0), ("Rifle", "Ohio", 40.0), ("Unknown", "Texas", 18.0), ("Rifle", "Texas", 18.0),
        ("Handgun", "Texas", 50.0), ("Unknown", "Utah", 60.0), ("Shotgun", "", 70.0),
    ]
    assert approx_rows(incidents.avg_age_by_weapon_state(inc).collect()) == approx_rows(expected)


def test_weapon_count_by_state(inc):
    assert rows_of(incidents.weapon_count_by_state(inc)) == sorted(
        [("Ohio", "Handgun", 3), ("Ohio", "Rifle", 1), ("Texas", "Unknown", 2), ("Texas", "Rifle", 1), ("Texas", "Handgun", 1), ("Utah", "Unknown", 1)]
    )


def test_top_weapon_by_state(inc):
    assert rows_of(incidents.top_weapon_by_state(inc)) == sorted(
        [("Ohio", "Handgun", 3), ("Texas", "Handgun", 1), ("Utah", "Unknown", 0)]
    )


def test_incident_pct_by_gender(inc):
    assert approx_rows(incidents.incident_pct_by_gender(inc).collect()) == approx_rows(
        [("Male", 5, 500 / 6), ("Female", 2, 200 / 6)]
    )


def test_weather(spark):
    lines = landing(spark, [",,mar,,,,,,8.5,,6.5", ",,mar,,,,,,11.5,,4.0", ",,aug,,,,,,30.0,,2.0", ",,jan,,,,,,-2.0,,0.5"])
    assert rows_of(weather.avg_temperature(lines)) == [(12.0,)]
    assert rows_of(weather.max_wind_temp_by_month(lines)) == sorted(
        [("mar", 6.5, 11.5), ("aug", 2.0, 30.0), ("jan", 0.5, -2.0)]
    )


def test_weather_fails_by_default_and_skips_on_request(spark):
    lines = landing(spark, ["X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind", ",,mar,,,,,,8.5,,NaN"])
    with pytest.raises(Exception, match="bad weather line"):
        weather.max_wind_temp_by_month(lines).collect()
    assert rows_of(weather.max_wind_temp_by_month(lines, on_error="skip")) == [("mar", None, 8.5)]


def test_listings(spark):
    lines = landing(spark, [",,1000,,,,,,,CA", ",,3000,,,,,,,CA", ",,500,,,,,,,TX", ",,700,,,,,,,", ",,900,,,,,,,,x"])
    assert rows_of(listings.avg_price_by_state(lines)) == sorted([("CA", 2000.0), ("TX", 500.0), ("", 900.0)])


def test_bad_price_fails_by_default(spark):
    lines = landing(spark, [",,Contact agent,,,,,,,CA"])
    with pytest.raises(Exception, match="bad listing price"):
        listings.avg_price_by_state(lines).collect()


def test_word_count(spark):
    lines = landing(spark, ["The well-known cat; the CAT's 2nd", "straße café -", ""])
    assert rows_of(text.word_count(lines)) == sorted(
        [("THE", 2), ("WELL-KNOWN", 1), ("CAT", 2), ("S", 1), ("ND", 1), ("STRASSE", 1), ("CAF", 1), ("-", 1)]
    )


def test_symbol_count_and_entropy(spark):
    lines = landing(spark, [">seq1", "AACG", "", ">seq2", "AAa"])
    assert rows_of(sequences.symbol_count(lines)) == sorted(
        [("A", 4), ("C", 1), ("G", 1), ("a", 1), ("", 1), ("Total", 8)]
    )
    terms = dict(rows_of(sequences.symbol_entropy(lines)))
    assert math.isclose(terms["A"], 0.34657359, rel_tol=1e-7)
    for s in ("C", "G", "a", ""):
        assert math.isclose(terms[s], 0.25993019, rel_tol=1e-7)


def test_single_symbol_entropy_is_positive_zero(spark):
    lines = landing(spark, [">r", "AAAA"])
    [(symbol, value)] = rows_of(sequences.symbol_entropy(lines))
    assert symbol == "A" and value == 0.0 and math.copysign(1, value) == 1
    [(h, n_symbols, total)] = rows_of(sequences.entropy_total(lines))
    assert (h, n_symbols, total) == (0.0, 1, 4) and math.copysign(1, h) == 1
