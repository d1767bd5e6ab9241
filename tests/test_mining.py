"""Itemsets and rules checked against brute-force enumeration on small baskets built here."""

from __future__ import annotations

import itertools
import random

import pytest

from kassa.operators import mining


def _baskets(seed: int = 7, n: int = 300) -> list[list[int]]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        basket = [p for p in range(1, 9) if rnd.random() < 0.08 * p]
        if rnd.random() < 0.3:
            basket += [1, 2, 3]            # a planted bundle
        if rnd.random() < 0.05:
            basket = []                   # an odd row: empty basket
        out.append(basket + basket[:1])   # an odd row: a repeated product
    return out


def _support(baskets, items):
    return sum(1 for b in baskets if set(items) <= set(b)) / len(baskets)


def _brute_itemsets(baskets, min_support):
    universe = sorted({p for b in baskets for p in b})
    found = {}
    for k in range(1, len(universe) + 1):
        level = {c: _support(baskets, c) for c in itertools.combinations(universe, k)}
        level = {c: s for c, s in level.items() if s >= min_support}
        if not level:
            break
        found.update(level)
    return found


@pytest.fixture(scope="module")
def basket_df(spark):
    rows = [(i, p) for i, b in enumerate(_baskets()) for p in (b or [None])]
    return spark.createDataFrame(rows, "order_id long, product_id long")


def test_frequent_itemsets_match_enumeration(basket_df):
    got = {tuple(r["items"]): r["support"] for r in
           mining.frequent_itemsets(mining.basket_sets(basket_df), 0.05).collect()}
    expected = _brute_itemsets(_baskets(), 0.05)
    assert got.keys() == expected.keys()
    for k, s in expected.items():
        assert got[k] == pytest.approx(s)


def test_association_rules_match_enumeration(basket_df):
    sets = mining.frequent_itemsets(mining.basket_sets(basket_df), 0.05)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in mining.association_rules(sets, 1.2).collect()}
    baskets = _baskets()
    expected = {}
    for items, s in _brute_itemsets(baskets, 0.05).items():
        for k in range(1, len(items)):
            for a in itertools.combinations(items, k):
                c = tuple(x for x in items if x not in a)
                conf = s / _support(baskets, a)
                lift = conf / _support(baskets, c)
                if lift >= 1.2:
                    expected[(a, c)] = (s, conf, lift)
    assert got.keys() == expected.keys() and expected
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_top_rules_order(basket_df):
    sets = mining.frequent_itemsets(mining.basket_sets(basket_df), 0.05)
    rules = mining.association_rules(sets, 1.0)
    top = mining.top_rules(rules, 5).collect()
    ranked = sorted(rules.collect(), key=lambda r: (-r["lift"], -r["support"], r["antecedent"], r["consequent"]))[:5]
    assert [tuple(r) for r in top] == [tuple(r) for r in ranked]


def test_product_pairs_are_dealt_to_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(mining, "PAIRS_PER_TASK", 10)
    held = spark.createDataFrame([(o, p) for o in range(60) for p in range(o % 3, o % 3 + 5)], "order_id long, product_id long")
    shared = mining.shared_orders(held)
    assert shared.rdd.getNumPartitions() == 60
    expected = {(a, b): 20 * sum(s <= a and b < s + 5 for s in range(3)) for a in range(7) for b in range(a + 1, 7)}
    assert {(r.product_id, r.other): r.shared_orders for r in shared.collect()} == {k: n for k, n in expected.items() if n}
