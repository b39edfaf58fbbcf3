"""Cleaning of customer, product and order records into dimension and fact rows.

Each cleaner is one projection (no shuffle) that standardises names, checks
required columns before planning anything, and splits the input into kept
rows and a quarantine with a reason. Copies are kept: deduplication belongs
to the dimension and fact loads, which know the record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions import date_key, parse_number, parse_order_date, utrim

CUSTOMER_RENAMES = {"id": "customer_id", "name": "customer_name"}
PRODUCT_RENAMES = {"id": "product_id", "name": "product_name"}
ORDER_RENAMES = {"id": "order_id", "status": "order_status"}

CUSTOMER_OPTIONAL = ("email", "phone", "address", "city", "state", "country", "postal_code")
PRODUCT_OPTIONAL = ("category", "subcategory", "brand", "price", "cost")
ORDER_OPTIONAL = ("order_status",)


class MissingColumnError(ValueError):
    """A required input column is absent; raised before any Spark job runs."""


def standardise(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename source names to warehouse names; names already standard stay."""
    present = {k: v for k, v in renames.items() if k in df.columns and v not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def require_columns(df: DataFrame, required, table: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")


def _col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def _passthrough(df: DataFrame, names) -> list[Column]:
    return [F.col(n) for n in names if n in df.columns]


def _split(df: DataFrame, ok: Column, reason: str) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    kept = flagged.where("_ok").drop("_ok")
    quarantined = flagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit(reason))
    return kept, quarantined


def clean_customers(df: DataFrame, carry=()) -> tuple[DataFrame, DataFrame]:
    """Customer records to dimension-ready rows, and a quarantine.

    Name: trimmed of Unicode white space. Email: trimmed and lower-cased
    (null stays null). Other optional text: null becomes ''. A record whose
    name is null or blank is quarantined as ``missing_name``.
    """
    df = standardise(df, CUSTOMER_RENAMES)
    require_columns(df, ["customer_id", "customer_name"], "customer records")
    name = utrim("customer_name")
    cols = [
        F.col("customer_id").cast("string").alias("customer_id"),
        name.alias("customer_name"),
        F.lower(utrim(_col_or_null(df, "email"))).alias("email"),
    ]
    cols += [F.coalesce(_col_or_null(df, c), F.lit("")).alias(c) for c in CUSTOMER_OPTIONAL[1:]]
    cols += _passthrough(df, ["changed_at", "batch_id", *carry])
    out = df.select(*cols)
    return _split(out, F.length(F.col("customer_name")) > 0, "missing_name")


def clean_products(df: DataFrame, carry=()) -> tuple[DataFrame, DataFrame]:
    """Product records to dimension-ready rows, and a quarantine.

    Name, category, brand: trimmed, null stays null. Subcategory: null
    becomes '', not trimmed. Price and cost: numeric text or 0.0.
    """
    df = standardise(df, PRODUCT_RENAMES)
    require_columns(df, ["product_id", "product_name"], "product records")
    cols = [
        F.col("product_id").cast("string").alias("product_id"),
        utrim("product_name").alias("product_name"),
        utrim(_col_or_null(df, "category")).alias("category"),
        F.coalesce(_col_or_null(df, "subcategory"), F.lit("")).alias("subcategory"),
        utrim(_col_or_null(df, "brand")).alias("brand"),
        parse_number(_col_or_null(df, "price"), 0.0).alias("price"),
        parse_number(_col_or_null(df, "cost"), 0.0).alias("cost"),
    ]
    cols += _passthrough(df, ["changed_at", "batch_id", *carry])
    out = df.select(*cols)
    return _split(out, F.length(F.col("product_name")) > 0, "missing_name")


def order_measures(
    df: DataFrame,
    carry=(),
    tax_rate: float = 0.1,
    shipping: float = 5.0,
    default_quantity: float = 1.0,
) -> DataFrame:
    """Order rows with parsed measures, order date and date key (no shuffle).

    Incoming discount, tax and shipping values never count: discount is 0,
    tax ``tax_rate`` of the total, shipping a flat ``shipping``.
    """
    df = standardise(df, ORDER_RENAMES)
    require_columns(
        df,
        ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date"],
        "order records",
    )
    # Texts are parsed once, before the columns that are derived from them.
    df = df.withColumns(
        {
            "_quantity": parse_number("quantity", default_quantity),
            "_unit_price": parse_number("unit_price", 0.0),
            "_day": parse_order_date("order_date"),
        }
    )
    quantity, unit_price, day = F.col("_quantity"), F.col("_unit_price"), F.col("_day")
    cols = [
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        (quantity * unit_price).alias("total_amount"),
        F.lit(0.0).alias("discount_amount"),
        (F.lit(tax_rate) * (quantity * unit_price)).alias("tax_amount"),
        F.lit(float(shipping)).alias("shipping_amount"),
        day.alias("order_date"),
        date_key(day).alias("date_key"),
        _col_or_null(df, "order_status").alias("order_status"),
    ]
    cols += _passthrough(df, ["received_at", "batch_id", *carry])
    return df.select(*cols)


def clean_orders(df: DataFrame, **measure_options) -> tuple[DataFrame, DataFrame]:
    """Order rows with measures and a date key, and the rows rejected as ``bad_date``."""
    out = order_measures(df, **measure_options)
    return _split(out, F.col("order_date").isNotNull(), "bad_date")
