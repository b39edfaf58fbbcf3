"""Products that the same customers buy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.joins import lookup_join
from stellate.plans.warehouse import Warehouse


def products_bought_together(wh: Warehouse, min_share: Decimal = Decimal("0.005")) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers with orders
    bought both, and their lift: how much more often than by chance.

    Only products with that many buyers can be in such a pair. There are at most
    1 / ``min_share`` times as many of them as a customer buys on average,
    whatever the size of the catalogue, which also bounds the pairs of one
    customer. Pairs are counted where they arise before they are shuffled.
    """
    f = wh.read("fact_order").select("customer_key", "product_key")
    f = lookup_join(f, wh.read("dim_customer").select("customer_key", "customer_id"), "customer_key", "inner")
    f = lookup_join(f, wh.read("dim_product").select("product_key", "product_id"), "product_key", "inner")
    bought = f.select("customer_id", "product_id").distinct().checkpoint()
    total = bought.select("customer_id").distinct().count()
    enough = F.lit(min_share) * F.lit(total)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= enough).checkpoint()

    baskets = (
        bought.join(buyers.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    )
    # Each product with those after it, so that a pair appears once.
    pairs = (
        baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= enough)
    )
    for side in ("a", "b"):
        of_side = buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"customers_{side}"))
        pairs = pairs.join(of_side, f"product_{side}")
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b") / total
    return pairs.select("product_a", "product_b", "customers", "customers_a", "customers_b", (F.col("customers") / by_chance).alias("lift"))
