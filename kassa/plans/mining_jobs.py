"""Jobs that mine products bought together from net sales baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import mining
from kassa.plans.common import ShopInputs


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.basket_sets(ShopInputs(spark, data_dir).net_sales)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets found in at least one percent of net-sales baskets."""
    return mining.frequent_itemsets(_baskets(spark, data_dir), mining.MIN_SUPPORT)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule between frequent product sets with lift of at least 1.2."""
    sets = mining.frequent_itemsets(_baskets(spark, data_dir), mining.MIN_SUPPORT)
    return mining.association_rules(sets, mining.MIN_LIFT)


def basket_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest rules, from net sales to ranked rules in one job."""
    return mining.top_rules(association_rules(spark, data_dir), 10)
