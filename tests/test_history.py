"""Version, snapshot and clustering queries against brute-force versions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from rawtally import queries
from rawtally.operators.components import connected_components
from rawtally.plans.history import incident_history, incident_records
from rawtally.plans.listings import listing_price_changes
from rawtally.plans.merge import incident_incremental_merge, pending_files, write_part
from rawtally.session import work_dir
from rawtally.sources import listing_records, read_landing_table
from tests.conftest import landing, ordered, rows_of


def _newest(frame: pd.DataFrame, key: str) -> pd.DataFrame:
    frame = frame.assign(_has=frame["ingested_at"].notna())
    frame = frame.sort_values([key, "_has", "ingested_at", "path", "offset"], na_position="first")
    return frame.groupby(key).tail(1)


def test_latest_version_matches_brute_force(spark, sf001):
    got = queries.incidents_latest_version(spark, sf001).toPandas().set_index("incident_id").sort_index()
    recs = incident_records(read_landing_table(spark, sf001, "incident_lines")).toPandas()
    newest = _newest(recs, "incident_id").set_index("incident_id").sort_index()
    assert list(got.index) == list(newest.index)
    for c in ("date", "state", "city_or_county", "n_killed", "path", "offset"):
        assert list(got[c]) == list(newest[c]), c
    assert list(got["n_versions"]) == list(recs.groupby("incident_id").size().sort_index())


def test_incremental_merge_equals_one_shot_and_survives_restart(spark, sf001):
    lines = read_landing_table(spark, sf001, "incident_lines")
    expected = rows_of(queries.incidents_latest_version(spark, sf001))
    store = work_dir(spark, "merge-test")
    # Some stamped files first, so that unstamped ones and others of the same
    # days arrive later.
    some = lines.where(F.col("ingested_at").isNotNull() & (F.crc32(F.col("path").cast("binary")) % 2 == 0))
    incident_incremental_merge(spark, some, store)
    # A stop after the versions were written but before their commit: the
    # rerun must merge those files again, not skip or double them.
    write_part(lines, pending_files(spark, lines, store), store, "stopped")
    assert rows_of(incident_incremental_merge(spark, lines, store)) == expected
    assert rows_of(incident_incremental_merge(spark, lines, store)) == expected


def test_listing_price_changes_brute_force(spark, sf001):
    recs = listing_records(read_landing_table(spark, sf001, "listing_lines")).toPandas()
    recs = recs[recs["ingested_at"].notna()].copy()
    cleaned = recs["price_text"].fillna("").str.replace("$", "", regex=False).str.replace(",", "", regex=False).str.strip()
    recs["price"] = pd.to_numeric(cleaned.where(cleaned.str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")), errors="coerce")
    recs = recs[recs["price"].notna()].sort_values(["listing_id", "ingested_at", "path", "offset"])
    recs["old"] = recs.groupby("listing_id")["price"].shift()
    changed = recs[recs["old"].notna() & (recs["old"] != recs["price"])]
    expected = ordered(
        (int(r.listing_id), r.ingested_at.to_pydatetime(), float(r.old), float(r.price)) for r in changed.itertuples()
    )
    got = rows_of(listing_price_changes(read_landing_table(spark, sf001, "listing_lines")))
    assert got == expected and len(got) > 0


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_on_chains(spark):
    # Made-up nodes: 1-2 share key a, 2-3 share key b, 3-4 share key c (a chain),
    # 5 stands alone, 6-7 share key d; 8 has no keys at all.
    rows = [(1, "a", None), (2, "a", "b"), (3, "c", "b"), (4, "c", None), (5, "e", None), (6, None, "d"), (7, "f", "d"), (8, None, None)]
    nodes = spark.createDataFrame(rows, "id long, k1 string, k2 string")
    labels = dict(rows_of(connected_components(nodes, F.col("id"), [F.col("k1"), F.col("k2")])))
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}


def test_duplicate_clusters_match_union_find(spark, sf001):
    got = queries.incident_duplicate_clusters(spark, sf001).toPandas()
    lines = read_landing_table(spark, sf001, "incident_lines")
    from rawtally.sources.incidents import with_csv_fields
    from rawtally.functions import jtrim

    f = F.col("f")
    keys = with_csv_fields(lines).where(F.size(f) >= 27).select(
        "path", "offset", jtrim(F.get(f, 0)).alias("id"),
        jtrim(F.get(f, 1)).alias("d"), jtrim(F.get(f, 2)).alias("s"),
        jtrim(F.get(f, 3)).alias("c"), jtrim(F.get(f, 4)).alias("a"),
    ).toPandas()
    keys["s"] = keys["s"].map(str.casefold)
    nodes = list(zip(keys["path"], keys["offset"]))
    pairs = []
    for _, grp in keys[keys["id"] != ""].groupby("id"):
        members = list(zip(grp["path"], grp["offset"]))
        pairs += [(members[0], m) for m in members[1:]]
    for _, grp in keys[keys["a"] != ""].groupby(["d", "s", "c", "a"]):
        members = list(zip(grp["path"], grp["offset"]))
        pairs += [(members[0], m) for m in members[1:]]
    label = _union_find(pairs, nodes)
    sizes = pd.Series(list(label.values())).value_counts()
    assert len(got) == len(nodes)
    for r in got.itertuples():
        root = label[(r.path, r.offset)]
        assert (r.cluster_path, r.cluster_offset) == root
        assert r.cluster_size == sizes[root]


def test_latest_listing_snapshot_breaks_ties_by_path_then_offset(spark):
    from rawtally.plans.listings import listings_current
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    a = landing(spark, ["1,t,100,USD,2,1,500,addr,c,AA", "1,t,150,USD,2,1,500,addr,c,AA"], path="s/a.csv", ingested_at=t)
    b = landing(spark, ["1,t,120,USD,3,1,500,addr,c,BB"], path="s/b.csv", ingested_at=None)
    [row] = listings_current(a.unionByName(b)).collect()
    assert (row["price_text"], row["state"], row["n_snapshots"]) == ("150", "AA", 3)


def test_history_opens_a_run_only_for_changes(spark):
    import datetime as dt

    # Made-up deliveries: a repeat in the same month, one in a later month, a change, and the old value again.
    days = [None, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 9), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), dt.datetime(2024, 5, 1)]
    killed = ["0", "0", "0", "0", "1", "0"]
    rows = [(f"f{i}", 0, f" 5 ,2024-01-01,Ohio,Akron,,{n},2", day) for i, (n, day) in enumerate(zip(killed, days))]
    lines = spark.createDataFrame(rows[::-1], "path string, offset bigint, line string, ingested_at timestamp_ntz")
    found = rows_of(incident_history(lines), "incident_id", "version_no", "n_killed", "n_injured", "valid_from", "valid_to", "is_current")
    assert found == [(5, 1, "0", "2", None, days[4], False), (5, 2, "1", "2", days[4], days[5], False), (5, 3, "0", "2", days[5], None, True)]


def test_current_history_equals_the_latest_versions(spark, sf001):
    shared = ["incident_id", "date", "state", "city_or_county", "n_killed"]
    current = queries.incident_history(spark, sf001).where("is_current")
    assert rows_of(current, *shared) == rows_of(queries.incidents_latest_version(spark, sf001), *shared)
