"""Baskets, sketches, models and zones: SQL, brute force, error bounds and held-out quality."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from parcelflow.operators import baskets
from parcelflow.plans import reports as r
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pair_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(r.product_pair_counts(spark, folder))
    assert_same_rows(got, duck(folder).execute(baskets.PRODUCT_PAIR_COUNTS_SQL).fetchall())


def _baskets(folder):
    rows = duck(folder).execute("SELECT DISTINCT order_id, product_id FROM order_log "
                                "WHERE order_id IS NOT NULL AND product_id IS NOT NULL").fetchall()
    out = {}
    for o, p in rows:
        out.setdefault(o, set()).add(p)
    return list(out.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_sets_match_apriori(spark, request, which):
    folder = request.getfixturevalue(which)
    bs = _baskets(folder)
    need = max(3, math.ceil(0.0001 * len(bs)))
    single = Counter(p for b in bs for p in b)
    frequent = {frozenset([p]) for p, c in single.items() if c >= need}
    want, size = {}, 1
    while frequent:
        size += 1
        counts = Counter()
        for b in bs:
            for combo in itertools.combinations(sorted(b), size):
                if all(frozenset(x) in frequent for x in itertools.combinations(combo, size - 1)):
                    counts[combo] += 1
        frequent = {frozenset(c) for c, n in counts.items() if n >= need}
        want.update({c: n for c, n in counts.items() if n >= need})
    got = {tuple(row["items"]): (row["size"], row["baskets"]) for row in r.frequent_product_sets(spark, folder).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}


def test_approx_daily_customers_within_bound(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT sysrundate, COUNT(DISTINCT customer_id) FROM order_log WHERE sysrundate IS NOT NULL GROUP BY 1").fetchall())
    rows_n = dict(duck(sf001).execute(
        "SELECT sysrundate, COUNT(*) FROM order_log WHERE sysrundate IS NOT NULL GROUP BY 1").fetchall())
    got = r.approx_daily_customers(spark, sf001).collect()
    assert {g.sysrundate for g in got} == set(exact)
    for g in got:
        assert abs(g.customers_est - exact[g.sysrundate]) <= 0.05 * exact[g.sysrundate]
        assert g.order_rows == rows_n[g.sysrundate]


def test_approx_daily_orders_within_bound(spark, sf001):
    exact = {row.sysrundate: row.Total_Orders for row in r.daily_orders(spark, sf001).collect()}
    got = r.approx_daily_orders(spark, sf001).collect()
    assert {g.sysrundate for g in got} == set(exact)
    for g in got:
        assert abs(g.orders_est - exact[g.sysrundate]) <= 0.02 * exact[g.sysrundate]


def test_approx_percentiles_within_rank_bound(spark, sf001):
    from pyspark.sql import functions as F
    from parcelflow.functions.columns import minutes_between
    facts = r.landed_facts(spark, sf001).where("ordercycle_indicator = 'Same Day Delivery Complete'")
    per_day = {}
    for row in facts.select("sysrundate", minutes_between("order_ts", "delivery_ts").alias("m")) \
            .where(F.col("m").isNotNull()).collect():
        per_day.setdefault(row.sysrundate, []).append(row.m)
    got = r.approx_delivery_time_percentiles(spark, sf001).collect()
    assert {g.sysrundate for g in got} == set(per_day)
    for g in got:
        values = sorted(per_day[g.sysrundate])
        n = len(values)
        assert g.deliveries == n
        for q, v in ((0.5, g.p50_minutes), (0.9, g.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_products_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    n = con.execute("SELECT COUNT(*) FROM order_log").fetchone()[0]
    freq = dict(con.execute("SELECT product_id, COUNT(*) FROM order_log WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {g.product_id: g.rows_est for g in r.approx_top_products(spark, folder).collect()}
    assert {p for p, f in freq.items() if f >= 0.01 * n} <= set(got)
    assert all(freq[p] >= 0.005 * n and abs(est - freq[p]) <= 0.005 * n for p, est in got.items())


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    s = np.asarray(scores)
    for v in np.unique(s):
        idx = s == v
        ranks[idx] = ranks[idx].mean()
    pos = np.asarray(labels) == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_cancellation_model_quality(spark, sf001):
    con = duck(sf001)
    test = con.execute("""SELECT sysrundate, order_id, product_id, (sameday_order_status = 'Cancelled')::INT
        FROM order_log WHERE order_ts IS NOT NULL AND CAST(order_ts AS DATE) = sysrundate
        AND sysrundate BETWEEN DATE '2026-03-24' AND DATE '2026-03-30'""").fetchall()
    got = r.cancellation_model(spark, sf001).collect()
    assert len(got) == len(test)
    assert all(0.0 <= g.p_cancel <= 1.0 for g in got)
    scores = sorted(g.p_cancel for g in got)
    labels = Counter()
    key = lambda d, o, p: (d, o, p)
    for d, o, p, y in test:
        labels[(key(d, o, p), y or 0)] += 1
    # Pair scores with labels per (date, order, product); repeated rows share a score.
    by_key = {}
    for g in got:
        by_key.setdefault(key(g.sysrundate, g.order_id, g.product_id), []).append(g.p_cancel)
    s, y = [], []
    for d, o, p, lab in test:
        s.append(by_key[key(d, o, p)].pop())
        y.append(lab or 0)
    assert _auc(s, y) >= 0.65
    del scores


def test_delivery_time_model_quality(spark, sf001):
    from pyspark.sql import functions as F
    from parcelflow.operators.models import delivery_minutes_examples
    ex = delivery_minutes_examples(r.landed_facts(spark, sf001))
    train_mean = ex.where(F.col("sysrundate") <= "2026-03-23").agg(F.avg("minutes")).first()[0]
    test = ex.where(F.col("sysrundate").between("2026-03-24", "2026-03-30"))
    got = r.delivery_time_model(spark, sf001)
    assert got.count() == test.count()
    joined = got.join(test.select("sysrundate", "order_id", "product_id", "warehouse_id", "minutes")
                      .dropDuplicates(["sysrundate", "order_id", "product_id", "warehouse_id"]),
                      ["sysrundate", "order_id", "product_id", "warehouse_id"])
    model_mae = joined.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes")))).first()[0]
    base_mae = test.agg(F.avg(F.abs(F.lit(train_mean) - F.col("minutes")))).first()[0]
    assert model_mae <= 0.9 * base_mae


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_demand_forecast_beats_last_day(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    rows = con.execute("""SELECT product_id, inventory_source, sysrundate, COALESCE(SUM(quantity), 0)
        FROM order_log WHERE product_id IS NOT NULL AND inventory_source IS NOT NULL
        AND sysrundate BETWEEN DATE '2026-03-01' AND DATE '2026-03-30' GROUP BY 1, 2, 3""").fetchall()
    import datetime as dt
    demand = {(p, w, d): q for p, w, d, q in rows}
    keys = {(p, w) for (p, w, d), q in demand.items() if d <= dt.date(2026, 3, 29) and q > 0}
    got = {(g.product_id, g.inventory_source): g.forecast for g in r.demand_forecast(spark, folder).collect()}
    assert set(got) == keys and all(v >= 0 for v in got.values())
    actual = lambda k: demand.get((*k, dt.date(2026, 3, 30)), 0)
    model = sum(abs(got[k] - actual(k)) for k in keys)
    naive = sum(abs(demand.get((*k, dt.date(2026, 3, 29)), 0) - actual(k)) for k in keys)
    assert model <= 0.95 * naive


def test_zones_are_converged_kmeans(spark, sf001):
    from parcelflow.operators.zones import assign_zones
    from parcelflow.sources import landed
    rows = assign_zones(landed.delivery_log(spark, sf001)).collect()
    centres = {row.zone: (row.centre_lat, row.centre_lon) for row in rows}
    assert len(centres) == 8
    c = np.array([centres[z] for z in sorted(centres)])
    pts = np.array([(row.latitude, row.longitude) for row in rows])
    assigned = np.array([row.zone for row in rows])
    nearest = np.argmin(((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == assigned).mean() > 0.999
    for z in range(8):
        assert np.allclose(pts[assigned == z].mean(axis=0), c[z], atol=1e-4)
    totals = r.delivery_zone_clusters(spark, sf001).collect()
    assert sum(t.deliveries for t in totals) == len(rows)
