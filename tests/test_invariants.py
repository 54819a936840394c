"""Relations that must hold between queries, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rawtally import queries
from rawtally.plans.incidents import killed_incidents
from rawtally.sources import incident_lines, read_landing_table
from tests.conftest import rows_of, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_accepted_plus_rejected_is_every_non_header_line(spark, folder):
    lines = read_landing_table(spark, folder, "incident_lines")
    accepted = killed_incidents(lines).count()
    rejected = queries.incident_rejects(spark, folder).count()
    assert accepted + rejected == incident_lines(lines).count()
    summary = queries.incident_reject_summary_by_file(spark, folder).agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_header", "n_accepted", "n_short", "n_bad_id", "n_empty_killed", "n_bad_killed")]
    ).first()
    assert summary["n_lines"] == lines.count()
    assert summary["n_accepted"] == accepted
    assert summary["n_lines"] == sum(summary[c] for c in summary.asDict() if c != "n_lines")


def test_total_row_is_the_sum(spark, folder):
    counts = dict(rows_of(queries.symbol_count(spark, folder)))
    total = counts.pop("Total")
    assert total == sum(counts.values())
    [(entropy, n_symbols, n_total)] = rows_of(queries.entropy_total(spark, folder))
    assert (n_symbols, n_total) == (len(counts), total)
    terms = dict(rows_of(queries.symbol_entropy(spark, folder)))
    assert abs(sum(terms.values()) - entropy) < 1e-9
    assert dict(rows_of(queries.symbol_entropy_from_saved_counts(spark, folder))) == pytest.approx(terms)


def test_word_count_splits(spark, folder):
    total = dict(rows_of(queries.word_count(spark, folder)))
    per_file = {}
    for _, word, n in rows_of(queries.word_count_by_file(spark, folder)):
        per_file[word] = per_file.get(word, 0) + n
    assert per_file == total
    for word, n_lines, n_files in rows_of(queries.word_line_frequency(spark, folder)):
        assert 1 <= n_files <= n_lines <= total[word]
    ranked = rows_of(queries.top_words(spark, folder))
    assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(total[w] == n for _, w, n in ranked)


def test_summary_equals_its_parts(spark, folder):
    summary = {r[0]: r[1:] for r in rows_of(queries.state_incident_summary(spark, folder))}
    incidents = dict(rows_of(queries.incident_count_by_state(spark, folder)))
    killed = dict(rows_of(queries.fatalities_by_state(spark, folder)))
    top = {s: (w, n) for s, w, n in rows_of(queries.top_weapon_by_state(spark, folder))}
    for state, (n_inc, n_kill, _stolen, weapon, weapon_n) in summary.items():
        assert n_inc == incidents.get(state)
        assert n_kill == killed.get(state)
        assert (weapon, weapon_n) == top.get(state, (None, None))
    assert set(incidents) | set(killed) | set(top) <= set(summary)


def test_shares_and_percentages(spark, folder):
    sums = {}
    for state, _, _, share in rows_of(queries.weapon_share_by_state(spark, folder)):
        sums[state] = sums.get(state, 0.0) + share
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
    per_state = {}
    for state, city, gender, n in rows_of(queries.participants_by_state_city_gender(spark, folder)):
        per_state[(city, gender)] = per_state.get((city, gender), 0) + n
    assert per_state == {(c, g): n for c, g, n in rows_of(queries.participants_by_city_gender(spark, folder))}


def test_imputation_covers_every_unknown_mention(spark, folder):
    counts = dict(((s, w), n) for s, w, n in rows_of(queries.weapon_count_by_state(spark, folder)))
    unknown = sum(n for (s, w), n in counts.items() if w == "Unknown")
    imputed = queries.weapon_type_imputation(spark, folder)
    assert imputed.count() == unknown
    assert imputed.where((F.col("imputed_type") == "Unknown") | F.col("imputed_type").isNull()).count() == 0 or not [
        w for (s, w) in counts if w != "Unknown"
    ]


def test_city_clusters_share_keys(spark, folder):
    rows = queries.city_spelling_clusters(spark, folder).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["state"], r["cluster_key"]), []).append(r)
    for members in by_key.values():
        assert len({m["canonical"] for m in members}) == 1
        assert all(m["n_variants"] == len(members) for m in members)
        top = max(members, key=lambda m: (m["n_lines"], [-ord(ch) for ch in m["city_raw"]]))
        assert members[0]["canonical"] == top["city_raw"]
