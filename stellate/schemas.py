"""Warehouse table layouts and the dimension specs that drive SCD loads."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
    "money": T.DecimalType(38, 10),
}


def struct(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with the simple types above."""
    fields = []
    for part in columns.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class DimensionSpec:
    """What a dimension load needs to know about one dimension.

    ``attributes`` are the descriptive columns in table order, ``tracked``
    the ones whose change opens a new type 2 version. Attributes that are not
    tracked are carried with each version but never open one.
    """

    table: str
    business_key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    attribute_types: dict[str, str] = field(default_factory=dict)

    @property
    def untracked(self) -> tuple[str, ...]:
        return tuple(c for c in self.attributes if c not in self.tracked)

    def with_tracked(self, tracked) -> "DimensionSpec":
        """The same spec tracking ``tracked``; names the table lacks are ignored."""
        keep = tuple(c for c in tracked if c in self.attributes)
        return DimensionSpec(
            self.table,
            self.business_key,
            self.surrogate_key,
            self.attributes,
            keep,
            dict(self.attribute_types),
        )

    def attribute_type(self, name: str) -> str:
        return self.attribute_types.get(name, "string")


CUSTOMER = DimensionSpec(
    table="dim_customer",
    business_key="customer_id",
    surrogate_key="customer_key",
    attributes=(
        "customer_name",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "country",
        "postal_code",
    ),
    tracked=("customer_name", "email", "phone", "address"),
)

PRODUCT = DimensionSpec(
    table="dim_product",
    business_key="product_id",
    surrogate_key="product_key",
    attributes=(
        "product_name",
        "category",
        "subcategory",
        "brand",
        "price",
        "cost",
    ),
    tracked=("product_name", "category", "brand", "price"),
    attribute_types={"price": "double", "cost": "double"},
)

DIMENSIONS = {"customer": CUSTOMER, "product": PRODUCT}

# Bookkeeping columns every stored dimension row carries after its attributes.
SCD_COLUMNS = [
    ("version", "int"),
    ("effective_date", "timestamp"),
    ("end_date", "timestamp"),
    ("is_current", "boolean"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
    ("changed_at", "timestamp"),  # source change time of the record held
    ("batch_id", "bigint"),  # batch of the record that opened the version
    ("closed_batch_id", "bigint"),  # batch whose record closed it, if any
]


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    """Stored layout of a type 1 or type 2 dimension table."""
    cols = [(spec.surrogate_key, "bigint"), (spec.business_key, "string")]
    cols += [(a, spec.attribute_type(a)) for a in spec.attributes]
    cols += SCD_COLUMNS
    return struct(", ".join(f"{n} {t}" for n, t in cols))


DIM_DATE = struct(
    "date_key int, date date, year int, quarter int, month int, month_name string, "
    "day int, day_of_week int, day_name string, is_weekend boolean, is_holiday boolean"
)

# One order with one product per row; date_month (yyyyMM) partitions the table.
FACT_ORDER = struct(
    "order_key bigint, order_id string, customer_key bigint, product_key bigint, "
    "date_key int, quantity double, unit_price double, total_amount double, "
    "discount_amount double, tax_amount double, shipping_amount double, "
    "order_status string, created_at timestamp, batch_id bigint, date_month int"
)

FACT_SALES = struct(
    "sale_key bigint, sale_id string, customer_key bigint, product_key bigint, "
    "date_key int, quantity_sold double, unit_price double, total_revenue double, "
    "cost_of_goods double, gross_profit double, profit_margin double, "
    "created_at timestamp, date_month int"
)

ORDER_REJECTS = struct(
    "order_id string, customer_id string, product_id string, batch_id bigint, "
    "reason string, rejected_at timestamp"
)

QUARANTINE = struct(
    "entity string, business_key string, batch_id bigint, changed_at timestamp, "
    "reason string, quarantined_at timestamp"
)

LOAD_AUDIT = struct(
    "run_at timestamp, table_name string, rows_read bigint, rows_rejected bigint, "
    "rows_skipped bigint, rows_written bigint"
)

SKIPPED_ORDERS = struct(
    "order_id string, batch_id bigint, loaded_batch_id bigint, changed boolean, "
    "skipped_at timestamp"
)

PROCESSED_BATCHES = struct(
    "batch_id bigint, entity string, opened_at timestamp, processed_at timestamp"
)

# Running totals; amounts too large for a decimal are summed apart. The last two
# columns tell which micro-batch of which stream they include.
MONTHLY_TOTALS = struct(
    "year int, month int, total_orders bigint, exact_revenue money, large_revenue double, stream string, epoch bigint"
)

# Cleaned customer records that came too late for the running load.
LATE_CUSTOMERS = struct(
    "customer_id string, "
    + ", ".join(f"{a} string" for a in CUSTOMER.attributes)
    + ", changed_at timestamp, batch_id bigint"
)

PENDING_ORDERS = struct(
    "order_id string, customer_id string, product_id string, quantity double, "
    "unit_price double, total_amount double, discount_amount double, tax_amount double, "
    "shipping_amount double, order_date date, date_key int, order_status string, "
    "received_at timestamp, batch_id bigint, reason string"
)

TABLES = {
    "dim_customer": dimension_schema(CUSTOMER),
    "dim_product": dimension_schema(PRODUCT),
    "dim_date": DIM_DATE,
    "fact_order": FACT_ORDER,
    "fact_sales": FACT_SALES,
    "order_rejects": ORDER_REJECTS,
    "quarantine": QUARANTINE,
    "load_audit": LOAD_AUDIT,
    "skipped_orders": SKIPPED_ORDERS,
    "processed_batches": PROCESSED_BATCHES,
    "started_batches": struct("batch_id bigint, started_at timestamp"),
    "withdrawn_batches": struct("batch_id bigint, withdrawn_at timestamp"),
    "file_failures": struct("file_id bigint, entity string, http_status int, failure string, logged_at timestamp"),
    "pending_orders": PENDING_ORDERS,
    "late_customers": LATE_CUSTOMERS,
    "monthly_totals": MONTHLY_TOTALS,
    "stream_epochs": struct("stream string, epoch bigint"),
}

# Columns that no stored row may lack.
REQUIRED_COLUMNS = {
    "dim_customer": ("customer_key", "customer_id", "version"),
    "dim_product": ("product_key", "product_id", "version"),
    "fact_order": ("order_id", "customer_key", "product_key", "date_key", "quantity", "unit_price", "total_amount"),
    "fact_sales": ("sale_key", "sale_id", "customer_key", "product_key", "date_key", "quantity_sold", "unit_price", "total_revenue"),
}

PARTITION_COLUMNS = {"fact_order": ["date_month"], "fact_sales": ["date_month"]}
