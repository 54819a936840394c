"""Approximate answers within their stated bounds of the exact ones,
reproducible sampling, and held-out quality of the learned models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rawtally import queries
from rawtally.plans.estimates import stratified_incident_sample
from rawtally.plans.incidents import age_lines
from rawtally.sources import read_landing_table, read_listings, read_weather
from tests.conftest import rows_of


def test_approx_distinct_incidents_within_bound(spark, sf001):
    exact = dict(rows_of(queries.incident_count_by_state_dedup(spark, sf001)))
    est = dict(rows_of(queries.approx_distinct_incidents_by_state(spark, sf001)))
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= max(0.05 * n, 2)


def test_approx_distinct_words_within_bound(spark, sf001):
    exact = queries.word_count(spark, sf001).count()
    [(est,)] = rows_of(queries.approx_distinct_words(spark, sf001))
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_within_bound(spark, sf001):
    exact = dict(rows_of(queries.word_count(spark, sf001)))
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    est = dict(rows_of(queries.approx_top_words(spark, sf001)))
    assert len(est) <= 20
    for word, n in est.items():
        assert exact[word] <= n <= exact[word] + 0.001 * total
        assert exact[word] >= c20 - 0.001 * total
    for word, n in exact.items():
        if n > c20 + 0.001 * total:
            assert word in est


def _check_quantiles(groups, got, qs):
    for key, values in groups.items():
        values = sorted(values)
        n = len(values)
        row = got[key]
        for q, v in zip(qs, row):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
        assert list(row) == sorted(row)


def test_approx_quantiles_are_observed_values_near_rank(spark, sf001):
    temps = read_weather(read_landing_table(spark, sf001, "weather_lines"), on_error="skip").where("temp is not null")
    groups = {}
    for r in temps.collect():
        groups.setdefault(r["month"], []).append(r["temp"])
    got = {r[0]: tuple(r[1:]) for r in queries.approx_temperature_quantiles_by_month(spark, sf001).collect()}
    assert set(got) == set(groups)
    _check_quantiles(groups, got, (0.1, 0.5, 0.9))

    prices = read_listings(read_landing_table(spark, sf001, "listing_lines"), on_error="skip")
    groups = {}
    for r in prices.collect():
        groups.setdefault(r["state"], []).append(r["price"])
    got = {r[0]: tuple(r[1:]) for r in queries.approx_price_quantiles_by_state(spark, sf001).collect()}
    _check_quantiles(groups, got, (0.25, 0.5, 0.75))

    ages = age_lines(read_landing_table(spark, sf001, "incident_lines")).select("state", F.explode("ages").alias("a"))
    groups = {}
    for r in ages.collect():
        groups.setdefault(r["state"], []).append(r["a"])
    got = {r[0]: tuple(r[1:]) for r in queries.approx_age_quantiles_by_state(spark, sf001).collect()}
    _check_quantiles(groups, got, (0.5, 0.9))


def test_stratified_sample_bounds_and_reproducibility(spark, sf001):
    lines = read_landing_table(spark, sf001, "incident_lines")
    sample = stratified_incident_sample(lines, 0.2, seed=11)
    a = rows_of(sample)
    assert a == rows_of(stratified_incident_sample(lines.repartition(7), 0.2, seed=11))
    assert len(set((p, o) for p, o, _ in a)) == len(a)
    population = dict(rows_of(queries.incident_count_by_state(spark, sf001)))
    kept = {}
    for _, _, state in a:
        kept[state] = kept.get(state, 0) + 1
    for state, n in population.items():
        assert abs(kept.get(state, 0) - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8) + 1
    assert rows_of(stratified_incident_sample(lines, 0.2, seed=12)) != a


def _auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fatal_incident_classifier_beats_chance(spark, sf001):
    scored = queries.fatal_incident_classifier(spark, sf001)
    rows = [(r["label"], r["score"]) for r in scored.collect()]
    assert all(0.0 <= s <= 1.0 for _, s in rows)
    assert _auc(rows) >= 0.55


def test_listing_price_regressor_beats_mean(spark, sf001):
    from rawtally.plans.models import listing_features

    examples = listing_features(read_landing_table(spark, sf001, "listing_lines"))
    train_mean = examples.where(F.col("listing_id") % 5 != 0).agg(F.avg("log_price")).first()[0]
    preds = queries.listing_price_regressor(spark, sf001).collect()
    assert preds and all(r["predicted_price"] > 0 for r in preds)
    rmse = math.sqrt(sum((math.log(r["predicted_price"]) - math.log(r["price"])) ** 2 for r in preds) / len(preds))
    base = math.sqrt(sum((train_mean - math.log(r["price"])) ** 2 for r in preds) / len(preds))
    assert rmse <= 0.95 * base


def test_top_word_estimates_never_undercount_with_a_small_sketch(spark, sf001):
    from rawtally.plans import text

    lines = read_landing_table(spark, sf001, "prose_lines").repartition(8)
    exact = dict(rows_of(text.word_count(lines)))
    est = dict(rows_of(text.approx_top_words(lines, max_items_tracked=64)))
    assert len(exact) > 64 * 10
    assert all(est[w] >= exact[w] for w in est)
