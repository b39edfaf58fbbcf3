"""Reports over the loaded star schema.

Every report is a lazy DataFrame over the warehouse tables: the fact scan is
pruned to the columns a report needs, dimensions join on surrogate keys
(broadcast when their size allows, salted on hot keys otherwise), and the
aggregation is partial before its shuffle. Sums of money are exact: values
are summed as decimals and returned as doubles, so a result does not depend
on the order rows arrive in.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.operators.joins import lookup_join
from stellate.plans.warehouse import Warehouse
from stellate.schemas import CUSTOMER, PRODUCT, DimensionSpec

MONEY_SCALE = 10


# Amounts below this are summed as decimals; ten billion of them still fit.
EXACT_BELOW = 1e18


def exact_sum(col: str | Column) -> Column:
    """The sum of amounts, exact but for those too large for a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    exact = F.sum(F.when(F.abs(c) < EXACT_BELOW, c).cast(f"decimal(38,{MONEY_SCALE})")).cast("double")
    rest = F.sum(F.when(F.abs(c) >= EXACT_BELOW, c))
    return F.coalesce(exact + rest, exact, rest)


def exact_avg(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)


def order_count() -> Column:
    """Number of distinct orders among fact rows.

    ``fact_order`` holds one row per order id by construction (loads skip
    stored ids and refuse batches repeating a new id) and order_id is never
    null (checked before every write), so counting rows is the exact
    distinct count: it spares a shuffle of every (group, order id) pair and
    lets the scan skip the order id column.
    """
    return F.count(F.lit(1))


def _current(dim: DataFrame, cols) -> DataFrame:
    return dim.where(F.col("is_current")).select(*cols)


def star(
    wh: Warehouse,
    fact_cols,
    customer_cols=(),
    product_cols=(),
    with_calendar: bool = False,
    current_only: bool = True,
    months: tuple[int, int] | None = None,
) -> DataFrame:
    """Facts joined to their customer and product rows (current ones only by
    default) and optionally to the calendar, which drops facts outside it.

    ``months`` (first and last ``yyyyMM``) prunes fact partitions at the scan.
    """
    f = wh.read("fact_order")
    if months is not None:
        f = f.where(F.col("date_month").between(months[0], months[1]))
    f = f.select(*{*fact_cols, "customer_key", "product_key", "date_key"})
    dc = wh.read("dim_customer")
    dp = wh.read("dim_product")
    if current_only:
        dc, dp = dc.where(F.col("is_current")), dp.where(F.col("is_current"))
    f = lookup_join(f, dc.select("customer_key", *customer_cols), "customer_key", "inner")
    f = lookup_join(f, dp.select("product_key", *product_cols), "product_key", "inner")
    if with_calendar:
        cal = wh.read("dim_date").select("date_key", "date", "year", "month", "month_name", "is_weekend")
        f = f.join(F.broadcast(cal), "date_key")  # at most one row per calendar day
    return f


def monthly_sales_summary(wh: Warehouse, start: date | None = None, end: date | None = None) -> DataFrame:
    """Orders, revenue, average order value and units per calendar month.

    The date bounds apply only when both are given (both days included);
    they are typed values, never text pasted into a query.
    """
    bounded = start is not None and end is not None
    months = ((start.year * 100 + start.month), (end.year * 100 + end.month)) if bounded else None
    f = star(wh, ["order_id", "total_amount", "quantity"], with_calendar=True, months=months)
    if bounded:
        f = f.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (
        f.groupBy("year", "month", "month_name")
        .agg(
            order_count().alias("total_orders"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("total_amount").alias("avg_order_value"),
            exact_sum("quantity").alias("total_quantity_sold"),
        )
        .orderBy("year", "month")
    )


def revenue_trend(wh: Warehouse) -> DataFrame:
    return monthly_sales_summary(wh).select("year", "month", "month_name", "total_revenue")


def _customer_spend(f: DataFrame) -> DataFrame:
    return f.groupBy("customer_id").agg(
        order_count().alias("total_orders"),
        exact_sum("total_amount").alias("total_spent"),
        exact_avg("total_amount").alias("avg_order_value"),
        F.max("created_at").alias("last_order_date"),
    )


def customer_analysis(wh: Warehouse, all_versions: bool = False) -> DataFrame:
    """Orders and spend per customer, largest spenders first.

    By default only facts keyed to a customer's current version count. With
    ``all_versions`` a fact keyed to any version counts for the member's
    current row.
    """
    cur = _current(wh.read("dim_customer"), ["customer_id", "customer_name", "city", "country"])
    if all_versions:
        f = wh.read("fact_order").select("order_id", "total_amount", "created_at", "customer_key")
        keys = wh.read("dim_customer").select("customer_key", "customer_id")
        f = lookup_join(f, keys, "customer_key", "inner")
    else:
        f = lookup_join(
            wh.read("fact_order").select("order_id", "total_amount", "created_at", "customer_key"),
            wh.read("dim_customer").where("is_current").select("customer_key", "customer_id"),
            "customer_key",
            "inner",
        )
    spend = _customer_spend(f)
    out = spend.join(cur, "customer_id")
    return out.orderBy(F.desc("total_spent"), "customer_id").select(
        F.coalesce("customer_name", F.lit("")).alias("customer_name"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("country", F.lit("")).alias("country"),
        "total_orders",
        "total_spent",
        "avg_order_value",
        "last_order_date",
    )


def product_performance(wh: Warehouse) -> DataFrame:
    """Orders, units and revenue per current product, best sellers first."""
    f = lookup_join(
        wh.read("fact_order").select("order_id", "quantity", "total_amount", "unit_price", "product_key"),
        wh.read("dim_product").where("is_current").select("product_key", "product_id"),
        "product_key",
        "inner",
    )
    agg = f.groupBy("product_id").agg(
        order_count().alias("total_orders"),
        exact_sum("quantity").alias("total_quantity_sold"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("unit_price").alias("avg_unit_price"),
    )
    cur = _current(wh.read("dim_product"), ["product_id", "product_name", "category", "brand"])
    return (
        agg.join(cur, "product_id")
        .orderBy(F.desc("total_revenue"), "product_id")
        .select(
            "product_name",
            "category",
            "brand",
            "total_orders",
            "total_quantity_sold",
            "total_revenue",
            "avg_unit_price",
        )
    )


def change_report(wh: Warehouse, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Every version of a dimension with its validity and status.

    ``record_status`` is decided by end_date alone: Current when it is null.
    """
    name_col = "customer_name" if spec is CUSTOMER else "product_name"
    extra = [] if spec is CUSTOMER else ["price"]
    d = wh.read(spec.table)
    return d.select(
        spec.business_key,
        name_col,
        *extra,
        "version",
        "effective_date",
        "end_date",
        "is_current",
        F.when(F.col("end_date").isNull(), "Current").otherwise("Historical").alias("record_status"),
    ).orderBy(spec.business_key, "version")


SEGMENT_EDGES = (0.0, 100.0, 500.0, 1000.0)
SEGMENT_NAMES = ("Bronze", "Silver", "Gold", "Platinum")


def spend_segment(total: Column, edges=SEGMENT_EDGES, names=SEGMENT_NAMES) -> Column:
    """Bucket a spend: upper edges included, lower excluded, last bucket open;
    a total at or below the first edge gets null."""
    expr = F.when(total <= F.lit(edges[0]), F.lit(None).cast("string"))
    for hi, name in zip(edges[1:], names[:-1]):
        expr = expr.when(total <= F.lit(hi), F.lit(name))
    return expr.when(total > F.lit(edges[-1]), F.lit(names[-1]))


def _current_spend(wh: Warehouse) -> DataFrame:
    f = lookup_join(
        wh.read("fact_order").select("order_id", "total_amount", "created_at", "customer_key"),
        wh.read("dim_customer").where("is_current").select("customer_key", "customer_id"),
        "customer_key",
        "inner",
    )
    return _customer_spend(f)


def customer_segment_assignment(wh: Warehouse, edges=SEGMENT_EDGES, names=SEGMENT_NAMES) -> DataFrame:
    s = _current_spend(wh)
    return s.select("customer_id", "total_spent", spend_segment(F.col("total_spent"), edges, names).alias("segment"))


def customer_segment_shares(wh: Warehouse, edges=SEGMENT_EDGES, names=SEGMENT_NAMES) -> DataFrame:
    """Customers per segment and their share of segmented customers; all
    segments appear, largest first."""
    seg = customer_segment_assignment(wh, edges, names).where(F.col("segment").isNotNull())
    counts = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    labels = wh.spark.createDataFrame([(n, i) for i, n in enumerate(names)], "segment string, _pos int")
    out = labels.join(counts, "segment", "left").select(
        "segment", "_pos", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )
    total = F.sum("customers").over(Window.partitionBy())  # four rows
    return out.select(
        "segment",
        "customers",
        "_pos",
        F.when(total > 0, F.col("customers") * 100.0 / total).alias("share_pct"),
    ).orderBy(F.desc("customers"), "_pos").drop("_pos")


def revenue_by_category_month(wh: Warehouse) -> DataFrame:
    f = star(wh, ["order_id", "total_amount", "quantity"], product_cols=["category"], with_calendar=True)
    return f.groupBy("year", "month", "category").agg(
        order_count().alias("total_orders"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("quantity").alias("total_quantity_sold"),
    )


def revenue_by_country_year(wh: Warehouse) -> DataFrame:
    f = star(wh, ["order_id", "total_amount"], customer_cols=["customer_id", "country"], with_calendar=True)
    return f.groupBy("year", F.coalesce("country", F.lit("")).alias("country")).agg(
        F.count_distinct("customer_id").alias("customers"),
        order_count().alias("total_orders"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def weekend_weekday_revenue(wh: Warehouse) -> DataFrame:
    f = star(wh, ["order_id", "total_amount"], with_calendar=True)
    return f.groupBy("year", "is_weekend").agg(
        order_count().alias("total_orders"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_order_value"),
    )


def orders_outside_calendar(wh: Warehouse) -> DataFrame:
    """Facts whose date key has no calendar row, per year of the key."""
    f = wh.read("fact_order").select("date_key", "total_amount")
    out = f.join(F.broadcast(wh.read("dim_date").select("date_key")), "date_key", "left_anti")
    return out.groupBy((F.col("date_key") / 10000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("facts"), exact_sum("total_amount").alias("total_amount")
    )


def approx_monthly_distinct_customers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per calendar month.

    Sketches merge map-side, so no shuffle carries customer ids; ``rsd`` 0.01
    keeps estimates well inside a 5% relative error.
    """
    f = lookup_join(
        wh.read("fact_order").select("customer_key", "date_key"),
        wh.read("dim_customer").select("customer_key", "customer_id"),
        "customer_key",
        "inner",
    )
    cal = wh.read("dim_date").select("date_key", "year", "month")
    f = f.join(F.broadcast(cal), "date_key")
    return f.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_order_value_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per year of the date key.

    ``percentile_approx`` with accuracy 10000 has a rank error of n/10000,
    far inside one percent of n.
    """
    f = wh.read("fact_order").select("date_key", "total_amount")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        f.groupBy((F.col("date_key") / 10000).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def dimension_changes_by_month(wh: Warehouse) -> DataFrame:
    out = None
    for spec in (CUSTOMER, PRODUCT):
        d = wh.read(spec.table).select(
            F.lit(spec.table).alias("dimension"),
            F.trunc("effective_date", "month").alias("month"),
            "version",
        )
        g = d.groupBy("dimension", "month").agg(
            F.count(F.when(F.col("version") == 1, 1)).alias("new_members"),
            F.count(F.when(F.col("version") > 1, 1)).alias("changes"),
        ).withColumn("versions_opened", F.col("new_members") + F.col("changes"))
        out = g if out is None else out.unionByName(g)
    return out


def dimension_asof(wh: Warehouse, spec: DimensionSpec, as_of: datetime) -> DataFrame:
    """Rows of a type 2 dimension valid at ``as_of`` (start inclusive, end exclusive)."""
    t = instant(as_of)
    d = wh.read(spec.table)
    return d.where((F.col("effective_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date"))))


def version_history(wh: Warehouse, spec: DimensionSpec, key_value: str) -> DataFrame:
    """Every version of one member, current included, in version order."""
    return wh.read(spec.table).where(F.col(spec.business_key) == F.lit(key_value)).orderBy("version")


def new_vs_returning_customers(wh: Warehouse) -> DataFrame:
    """Per order month: buying customers, those buying for the first time,
    the returning rest, and the revenue of each group.

    Facts are first reduced to one row per (month, customer) with map-side
    partial aggregation, so a customer holding many orders costs one row per
    month; first months come from those rows; the last grouping is by month.
    """
    f = lookup_join(
        wh.read("fact_order").select("customer_key", "date_month", "total_amount"),
        wh.read("dim_customer").select("customer_key", "customer_id"),
        "customer_key",
        "inner",
    )
    per = f.groupBy("date_month", "customer_id").agg(
        F.sum(F.col("total_amount").cast(f"decimal(38,{MONEY_SCALE})")).alias("_rev")
    )
    firsts = per.groupBy("customer_id").agg(F.min("date_month").alias("_first"))
    j = per.join(firsts, "customer_id")
    is_new = F.col("date_month") == F.col("_first")
    out = j.groupBy("date_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_new).alias("new_customers"),
        F.sum(F.when(is_new, F.col("_rev"))).cast("double").alias("new_customer_revenue"),
        F.sum(F.when(~is_new, F.col("_rev"))).cast("double").alias("returning_customer_revenue"),
    )
    return out.select(
        (F.col("date_month") / 100).cast("int").alias("year"),
        (F.col("date_month") % 100).cast("int").alias("month"),
        "customers",
        "new_customers",
        (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
        F.coalesce("new_customer_revenue", F.lit(0.0)).alias("new_customer_revenue"),
        F.coalesce("returning_customer_revenue", F.lit(0.0)).alias("returning_customer_revenue"),
    ).orderBy("year", "month")
