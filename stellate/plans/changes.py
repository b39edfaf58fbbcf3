"""What changed over time: sales around price changes and against list prices,
customers won, lost and moved between spend segments, and order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.text import utrim
from stellate.operators.joins import asof_join, lookup_join
from stellate.plans.reports import EXACT_BELOW, MONEY_SCALE, exact_sum, spend_segment
from stellate.plans.warehouse import Warehouse


def price_changes(wh: Warehouse) -> DataFrame:
    """Product versions with another price than the one before. A price of 0
    stands for an unreadable one and is passed over."""
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("version"))
    readable = wh.read("dim_product").where("price != 0").withColumn("old_price", before)
    return readable.where("price != old_price").select(
        "product_id", "version", F.to_date("effective_date").alias("changed_on"), "old_price", F.col("price").alias("new_price")
    )


def price_change_effect(wh: Warehouse, days: int = 30) -> DataFrame:
    """Units and revenue of each product in the ``days`` before and from each
    price change on.

    Sales are summed by day and then run up over a product's days. A period is
    the difference of the running totals at its ends, so periods may overlap
    and no sale is joined to a period. Money runs up as decimals.
    """
    changes = price_changes(wh)
    products = wh.read("dim_product").select("product_key", "product_id")
    facts = lookup_join(wh.read("fact_order").select("product_key", "date_key", "quantity", "total_amount"), products, "product_key", "inner")
    # Amounts too large for a decimal run up apart.
    measures: dict[str, Column] = {}
    for name, column in (("units", "quantity"), ("revenue", "total_amount")):
        large = F.abs(column) >= EXACT_BELOW
        measures[name] = F.when(~large, F.col(column)).cast(f"decimal(38,{MONEY_SCALE})")
        measures[f"{name}_large"] = F.when(large, F.col(column))
    daily = facts.groupBy("product_id", "date_key").agg(*[F.sum(m).alias(n) for n, m in measures.items()])
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    ends = F.array(*[F.struct(F.lit(n).alias("end"), F.lit(d).alias("shift")) for n, d in (("from", -days - 1), ("change", -1), ("to", days - 1))])
    asked = changes.select("product_id", "version", "changed_on", F.explode(ends).alias("e")).select(
        "product_id", "version", "e.end", (F.unix_date("changed_on") + F.col("e.shift")).alias("day")
    )
    events = daily.withColumn("day", F.unix_date(day)).drop("date_key").unionByName(asked, allowMissingColumns=True)
    upto = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = events.select("product_id", "version", "end", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in measures])

    def at(end: str, name: str) -> Column:
        return F.max(F.when(F.col("end") == end, F.col(name)))

    def between(start: str, end: str, name: str) -> Column:
        exact = (at(end, name) - at(start, name)).cast("double")
        return exact + at(end, f"{name}_large") - at(start, f"{name}_large")

    sums = totals.where("end is not null").groupBy("product_id", "version").agg(
        between("from", "change", "units").alias("units_before"), between("change", "to", "units").alias("units_after"),
        between("from", "change", "revenue").alias("revenue_before"), between("change", "to", "revenue").alias("revenue_after"),
    )
    return changes.join(sums, ["product_id", "version"]).select(
        "product_id", "version", "changed_on", "old_price", "new_price", "units_before", "units_after", "revenue_before", "revenue_after"
    )


def active_customers(wh: Warehouse, months: int = 12) -> DataFrame:
    """Customers with an order in the ``months`` up to each calendar month, and
    how many came and went since the month before.

    A customer comes with an order after a gap and goes ``months`` after the
    last one before a gap. Only these turns are counted by month, and the
    active customers are their running sum, so no month looks at the months
    before it again.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    calendar = wh.read("dim_date").select("date_key", "year", "month", number.alias("m"))
    customers = wh.read("dim_customer").select("customer_key", "customer_id")
    facts = wh.read("fact_order").select("customer_key", "date_key")
    # One row a day: a bounded broadcast.
    bought = lookup_join(facts.join(F.broadcast(calendar.select("date_key", "m")), "date_key"), customers, "customer_key", "inner")
    seen = bought.select("customer_id", "m").distinct()
    order = Window.partitionBy("customer_id").orderBy("m")
    last, following = F.lag("m").over(order), F.lead("m").over(order)
    comes = F.when(last.isNull() | (last < F.col("m") - months), F.struct("m", F.lit(1).alias("gained"), F.lit(0).alias("lapsed")))
    goes = F.when(
        following.isNull() | (following > F.col("m") + months),
        F.struct((F.col("m") + months).alias("m"), F.lit(0).alias("gained"), F.lit(1).alias("lapsed")),
    )
    turns = seen.select(F.array_compact(F.array(comes, goes)).alias("turns")).select(F.inline("turns"))
    counted = turns.groupBy("m").agg(F.sum("gained").alias("gained"), F.sum("lapsed").alias("lapsed"))
    # One row a month from here on.
    every = calendar.select("year", "month", "m").distinct().join(counted, "m", "left").na.fill(0, ["gained", "lapsed"])
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every.select("year", "month", F.sum(F.col("gained") - F.col("lapsed")).over(running).alias("active"), "gained", "lapsed")


def status_shares(wh: Warehouse) -> DataFrame:
    """Orders of each calendar month by status, and their share of the month.

    Padding and case of a status don't matter; null and blank ones form a group
    without a status.
    """
    status = F.lower(utrim("order_status"))
    # One row a day: a bounded broadcast.
    days = F.broadcast(wh.read("dim_date").select("date_key", "year", "month"))
    counted = (
        wh.read("fact_order").select("date_key", F.when(status != "", status).alias("status"))
        .join(days, "date_key").groupBy("year", "month", "status").agg(F.count("*").alias("orders"))
    )
    month = F.sum("orders").over(Window.partitionBy("year", "month"))
    return counted.withColumn("share", F.col("orders") / month)


def segment_migration(wh: Warehouse, none: str = "None") -> DataFrame:
    """Customers by their spend segment in a calendar year and the year before.

    A year without orders, or with a spend of 0 or less, is in the segment
    ``none``. Each year's spend counts towards two pairs of years, so a
    customer's years meet in one aggregation and not in a self join.
    """
    customers = wh.read("dim_customer").select("customer_key", "customer_id")
    # One row a day: a bounded broadcast.
    days = F.broadcast(wh.read("dim_date").select("date_key", "year"))
    facts = wh.read("fact_order").select("customer_key", "date_key", "total_amount").join(days, "date_key")
    spent = lookup_join(facts, customers, "customer_key", "inner").groupBy("customer_id", "year").agg(
        exact_sum("total_amount").alias("spent")
    )
    segment = F.coalesce(spend_segment(F.col("spent")), F.lit(none))
    turns = F.array(
        F.struct(F.col("year").alias("year"), F.lit(None).cast("string").alias("before"), segment.alias("after")),
        F.struct((F.col("year") + 1).alias("year"), segment.alias("before"), F.lit(None).cast("string").alias("after")),
    )
    moves = spent.select("customer_id", F.inline(turns)).groupBy("customer_id", "year").agg(
        F.coalesce(F.max("before"), F.lit(none)).alias("from_segment"), F.coalesce(F.max("after"), F.lit(none)).alias("to_segment")
    )
    years = wh.read("dim_date").select("year").distinct()
    compared = F.broadcast(years.join(years.select((F.col("year") + 1).alias("year")), "year"))
    return moves.join(compared, "year").groupBy("year", "from_segment", "to_segment").agg(F.count("*").alias("customers"))


def sales_against_list_price(wh: Warehouse) -> DataFrame:
    """What each product sold for in a year, and what its list prices on the
    order dates would have given.

    Facts without a version valid on their date, and those with a price of 0,
    which stands for an unreadable one, are only counted.
    """
    versions = wh.read("dim_product").select("product_key", "product_id", "price", "effective_date", "end_date")
    facts = wh.read("fact_order").select("product_key", "date_key", "quantity", "unit_price", "total_amount")
    facts = lookup_join(facts, versions.select("product_key", "product_id"), "product_key", "inner")
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").cast("timestamp")
    sold = asof_join(facts.withColumn("ordered_at", day), versions.drop("product_key"), "product_id", "ordered_at")
    compared = F.coalesce((F.col("price") != 0) & (F.col("unit_price") != 0), F.lit(False))

    def total(amount: Column) -> Column:
        return F.coalesce(exact_sum(F.when(compared, amount)), F.lit(0.0))

    return sold.groupBy("product_id", (F.col("date_key") / 10000).cast("int").alias("year")).agg(
        F.count_if(compared).alias("compared"),
        F.count_if(~compared).alias("not_compared"),
        F.count_if(compared & (F.col("unit_price") < F.col("price"))).alias("below_list"),
        total(F.col("total_amount")).alias("charged"),
        total(F.col("quantity") * F.col("price")).alias("at_list"),
    )
