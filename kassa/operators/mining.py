"""Products bought together: frequent itemsets and association rules.

Itemsets come from MLlib's parallel FP-growth. Rules are every split of a frequent itemset into a
non-empty antecedent and consequent (not only one-item consequents): each itemset of size k
explodes into its 2^k − 2 subset bitmasks, and the supports of both sides are looked up by joining
back to the itemset table.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from kassa.operators.values import with_values
from kassa.session import ensure_checkpoint_dir

MIN_SUPPORT = 0.01
MIN_LIFT = 1.2
# Pairs of products that one task counts; about 100 bytes each.
PAIRS_PER_TASK = 1_000_000


def basket_sets(net: DataFrame, key: str = "order_id", item: str = "product_id") -> DataFrame:
    """One row per basket with its distinct items (a basket whose items are all null stays, empty)."""
    return net.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, items: str = "items") -> DataFrame:
    """Item sets contained in at least ``min_support`` of the baskets, with support and size."""
    n = baskets.agg(F.count(F.lit(1)).alias("_n"))
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0)
    model = fp.fit(baskets.select(F.array_distinct(F.filter(items, lambda x: x.isNotNull())).alias(items)))
    sets = model.freqItemsets
    return sets.transform(with_values, n).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        (F.col("freq") / F.col("_n")).alias("support"))


def association_rules(itemsets: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """All rules A → C from frequent itemsets of two or more items, with lift ≥ ``min_lift``.

    An itemset of k items has 2^k − 2 splits, all of which are candidate rules; each split's
    antecedent and consequent are subsets of a frequent set and therefore frequent themselves,
    so both supports are found by an equi-join on the sorted item list.
    """
    big = itemsets.filter(F.col("size") >= 2)
    masks = big.select("items", "support", F.explode(F.expr("sequence(1L, shiftleft(1L, size) - 2)")).alias("mask"))
    picked = F.expr("filter(items, (x, i) -> shiftright(mask, i) % 2 = 1)")
    rest = F.expr("filter(items, (x, i) -> shiftright(mask, i) % 2 = 0)")
    splits = masks.select(picked.alias("antecedent"), rest.alias("consequent"), "support")
    sa = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("s_a"))
    sc = itemsets.select(F.col("items").alias("consequent"), F.col("support").alias("s_c"))
    confidence = F.col("support") / F.col("s_a")
    return splits.join(sa, "antecedent").join(sc, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"),
        (confidence / F.col("s_c")).alias("lift"),
    ).filter(F.col("lift") >= min_lift)


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The k rules of highest lift; ties by higher support, then by the item lists."""
    return rules.orderBy(F.col("lift").desc(), F.col("support").desc(), "antecedent", "consequent").limit(k)


def shared_orders(held: DataFrame) -> DataFrame:
    """How many orders hold both of two products: ``(product_id, other, shared_orders)``, product_id < other.

    held: each order's distinct products, stored; it is read several times. The pairs are counted first and
    dealt to as many tasks as they need, so a task's memory does not grow with the orders."""
    n = F.count("product_id").over(Window.partitionBy("order_id"))
    found = held.select(n.alias("n")).agg(F.sum((F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(math.ceil(found / PAIRS_PER_TASK), held.sparkSession.sparkContext.defaultParallelism)
    spread = held.repartition(tasks, "order_id")
    pairs = spread.join(spread.select("order_id", F.col("product_id").alias("other")), "order_id").where("product_id < other")
    return pairs.select("product_id", "other").repartition(tasks, "product_id", "other") \
        .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("shared_orders"))


def also_bought(net: DataFrame, k: int = 5) -> DataFrame:
    """For each product the `k` others that share most orders with it, ties by smaller id.

    An order counts once for a pair. Pairs are counted before both directions are made, and Spark
    keeps each task's best `k` of a product before it moves any."""
    ensure_checkpoint_dir(net.sparkSession)
    held = net.select("order_id", "product_id").distinct().checkpoint()
    both = shared_orders(held).select("shared_orders", F.inline(F.array(
        F.struct("product_id", F.col("other").alias("other")), F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("other")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "other")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "product_id").select(
        "product_id", "rank", F.col("other").alias("other_product_id"), "shared_orders",
        (F.col("shared_orders") / F.col("orders")).alias("share"))
