"""Segment and bundle jobs against a plain version over the same customers and orders."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest

from kassa.plans import bundle_jobs, customer_jobs
from kassa.plans.common import ShopInputs

TIERS = ["Entry", "Core", "Premium", "Seasonal"]


def near(value, places=9):
    """Equal but for the last place of a rounded value."""
    return None if value is None else pytest.approx(value, rel=1e-9, abs=1.01 * 10 ** -places)


def mean(values):
    known = [v for v in values if v is not None]
    return float(np.mean(known)) if known else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    inputs = ShopInputs(spark, folder)
    segment = {r.customer_id: r.r_score for r in inputs.rfm_scores.collect()}
    orders = [r for r in inputs.completed_orders.collect() if r.customer_id in segment]
    members = defaultdict(list)
    for r in inputs.customer_features.collect():
        members[segment[r.customer_id]].append(r)
    run = lambda job: [tuple(r) for r in job(spark, folder).collect()]
    return SimpleNamespace(segment=segment, orders=orders, members=dict(members), run=run,
                           all_completed=inputs.completed_orders.collect())


@pytest.fixture(scope="module")
def profiles(shop):
    fields = ["total_revenue", "avg_order_value", "total_orders", "avg_products_per_order", "avg_purchase_interval", "seasonal_concentration"]
    return {s: [len(m), round(sum(r.total_revenue for r in m), 2), *(round(mean(r[f] for r in m), 2) for f in fields)] for s, m in shop.members.items()}


@pytest.fixture(scope="module")
def labels(shop, profiles):
    found = {}
    table = np.array([profiles[s] for s in sorted(profiles)])
    (rev, orders, size), interval = np.quantile(table[:, [2, 4, 5]], 0.75, axis=0), np.quantile(table[:, 6], 0.25)
    for s, p in profiles.items():
        tags = [("VIP", p[2] > rev), ("Loyal", p[4] > orders), ("Frequent", p[6] < interval), ("Seasonal", p[7] > 0.5), ("Bulk", p[5] > size)]
        found[s] = "-".join(tag for tag, holds in tags if holds) or "Standard"
    return found


@pytest.fixture(scope="module")
def catalog(shop, labels):
    """(name, price, count, discount, cross-sell level) of each segment's tiers."""
    found = {}
    for s, m in shop.members.items():
        own = [r for r in shop.orders if shop.segment[r.customer_id] == s]
        price = np.quantile([r.total_price for r in own if r.total_price is not None], [0.25, 0.5, 0.75])
        count = np.quantile([r.total_products for r in own if r.total_products is not None], [0.25, 0.5, 0.75])
        months = Counter(r.preferred_month for r in m)
        month = min(months, key=lambda k: (-months[k], k))
        if price[0] > 0:
            found[s, "Entry"] = (f"Starter Pack - {labels[s]}", 0.9 * price[0], int(count[0]), 10, "High")
        found[s, "Core"] = (f"Essential Bundle - {labels[s]}", 0.85 * price[1], int(count[1]), 15, "Medium")
        found[s, "Premium"] = (f"Complete Solution - {labels[s]}", 0.8 * price[2], int(count[2]), 20, "Low")
        if mean(r.seasonal_concentration for r in m) > 0.4:
            found[s, "Seasonal"] = (f"Season Special - Month {month}", 0.75 * mean(r.total_price for r in own),
                                    int(1.2 * mean(r.total_products for r in own)), 25, "High")
    # Halves of a cent may round either way here, so the job's prices are used once they are seen to agree.
    prices = {r[:2]: r[3] for r in shop.run(bundle_jobs.bundle_catalog)}
    assert prices == {key: near(round(row[1], 2), 2) for key, row in found.items()}
    return {key: (name, prices[key], *rest) for key, (name, _, *rest) in found.items()}


@pytest.fixture(scope="module")
def conversion(shop, catalog):
    base = dict(zip(TIERS, (0.15, 0.25, 0.10, 0.20)))
    overall = mean(r.total_revenue for m in shop.members.values() for r in m)
    found = {}
    for s, tier in catalog:
        m = shop.members[s]
        regular, rich = mean(r.purchase_regularity for r in m) < 30, mean(r.total_revenue for r in m) > overall
        found[s, tier] = round(base[tier] * (1.2 if regular else 1) * (1.1 if rich else 1), 3)
    return found


def test_segments_profiles_and_labels(shop, profiles, labels):
    assert sorted(shop.run(bundle_jobs.segment_orders)) == sorted((r.order_id, r.customer_id, shop.segment[r.customer_id]) for r in shop.orders)
    assert {r[0]: list(r[1:]) for r in shop.run(bundle_jobs.segment_profiles)} == {s: [near(x, 2) for x in p] for s, p in profiles.items()}
    assert dict(shop.run(bundle_jobs.segment_labels)) == labels
    assert shop.run(bundle_jobs.bundle_run_summary)[0][:2] == (len(shop.segment), len(profiles))


def test_catalog_and_conversion(shop, catalog, conversion):
    found = {r[:2]: r[2:] for r in shop.run(bundle_jobs.bundle_catalog)}
    assert found == {key: (name, near(price, 2), *rest) for key, (name, price, *rest) in catalog.items()}
    assert {r[:2]: r[2] for r in shop.run(bundle_jobs.bundle_conversion)} == {key: near(c, 3) for key, c in conversion.items()}


def test_performance_prices_and_uplift(shop, catalog, conversion):
    performance = {r[:2]: r[2:] for r in shop.run(bundle_jobs.bundle_performance)}
    prices = {r[:2]: r[2:] for r in shop.run(bundle_jobs.optimize_bundle_prices)}
    total = 0.0
    assert performance.keys() == prices.keys() == catalog.keys()
    for key, (_, price, *_) in catalog.items():
        m = shop.members[key[0]]
        adoption = conversion[key] * len(m)
        uplift = max(0.0, price - mean(r.avg_order_value for r in m)) * adoption
        total += uplift
        assert performance[key] == (near(int(adoption + 1e-9), 0), near(adoption * price, 2), near(uplift, 2), near(100 * uplift / price if price > 0 else 0, 1))
        revenue = {f: round(price * f * conversion[key] * (1 - (f - 1) * 0.2) * len(m), 2) for f in (0.9, 0.95, 1.0, 1.05, 1.1)}
        best = max(revenue, key=revenue.get)
        assert prices[key] == (near(price * best, 2), near((best - 1) * 100, 6), near(revenue[best] - revenue[1.0], 1))
    revenue = sum(r.total_price or 0 for r in shop.all_completed)
    assert shop.run(bundle_jobs.revenue_uplift) == [(near(total, 1), near(revenue, 4), near(100 * total / revenue, 1))]


def test_recommendations(shop, catalog, conversion):
    found = {r[:2]: r[2:] for r in shop.run(bundle_jobs.recommend_bundles)}
    expected = {}
    for s, m in shop.members.items():
        for r in m:
            scored = []
            for tier in [t for t in TIERS if (s, t) in catalog]:
                name, price, count, *_ = catalog[s, tier]
                p = price / r.avg_order_value if r.avg_order_value and r.avg_order_value > 0 else 1
                c = count / r.avg_products_per_order if r.avg_products_per_order else None
                score = conversion[s, tier] + (0.4 if 0.8 <= p <= 1.2 else 0.2 if 0.6 <= p <= 1.5 else 0)
                score += 0.3 * (c is not None and 0.9 <= c <= 1.3) + 0.3 * (tier == "Seasonal" and name.endswith("Month 1"))
                scored.append((-round(score, 9), TIERS.index(tier), tier))
            expected |= {(r.customer_id, i + 1): (s, tier, near(-score)) for i, (score, _, tier) in enumerate(sorted(scored)[:3])}
    assert found == expected


def test_peaks_and_campaigns(shop, labels):
    counts = defaultdict(Counter)
    for r in shop.orders:
        s = shop.segment[r.customer_id]
        at = r.created_on
        values = {"country": r.delivery_country, "hour": at and str(at.hour), "weekday": at and str(at.weekday())}
        for dimension, value in values.items():
            counts[s, dimension].update([value] if value is not None else [])
    expected = {(*key, i + 1): pair for key, c in counts.items()
                for i, pair in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:3])}
    assert {r[:3]: r[3:] for r in shop.run(bundle_jobs.segment_peaks)} == expected
    high = np.quantile([r.avg_order_value for m in shop.members.values() for r in m if r.avg_order_value is not None], 0.75)
    campaigns = {}
    for s, m in shop.members.items():
        tests = [("loyalty", mean(r.purchase_regularity for r in m) < 20), ("vip_preview", mean(r.avg_order_value for r in m) > high),
                 ("seasonal", mean(r.seasonal_concentration for r in m) > 0.5), ("volume_discount", True)]
        campaigns[s] = (labels[s], len(m), near(mean(r.total_revenue for r in m)), next(name for name, holds in tests if holds))
    assert {r[0]: r[1:] for r in shop.run(bundle_jobs.segment_campaigns)} == campaigns


def test_order_progression_and_its_summary(shop):
    by_customer, pairs = defaultdict(list), {}
    for r in shop.orders:
        by_customer[r.customer_id].append(r)
    ratio = lambda new, old: None if new is None or old is None else 1.0 if old <= 0 else new / old
    for own in by_customer.values():
        own.sort(key=lambda r: (r.created_on or datetime.max, r.order_id))
        for one, two in zip(own, own[1:]):
            days = (two.created_on - one.created_on).days if one.created_on and two.created_on else None
            pairs[one.order_id] = (one.customer_id, two.order_id, ratio(two.total_price, one.total_price), ratio(two.total_products, one.total_products), days)
    found = {r[1]: (r[0], *r[2:]) for r in shop.run(customer_jobs.order_progression)}
    assert found == {k: (c, n, near(v), near(p), d) for k, (c, n, v, p, d) in pairs.items()}
    value = [p[2] for p in pairs.values() if p[2] is not None]
    share = lambda low, high: near(100 * sum(low < v < high for v in value) / len(value))
    days = int(np.median([p[4] for p in pairs.values() if p[4] is not None]))
    assert shop.run(customer_jobs.cross_sell_summary) == [
        (len(pairs), near(mean(value)), near(mean(p[3] for p in pairs.values())), days, share(1.2, 2), share(2, np.inf), share(0.8, 1.2))]
