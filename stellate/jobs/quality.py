"""Feed quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.functions.text import UNICODE_WHITESPACE

from stellate.operators.quality import column_profile, manifest_reconcile, required_field_violations
from stellate.sources.feeds import FEED_SCHEMAS, read_feed

REQUIRED = {
    "customer_feed": ["customer_id", "name"],
    "product_feed": ["product_id", "name"],
    "order_feed": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date"],
}


def required_field_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table, cols in REQUIRED.items():
        r = required_field_violations(read_feed(spark, folder, table), table, cols)
        out = r if out is None else out.unionByName(r)
    return out


def feed_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table in REQUIRED:
        p = column_profile(read_feed(spark, folder, table), table)
        out = p if out is None else out.unionByName(p)
    return out


def batch_manifest_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = {
        "customers": read_feed(spark, folder, "customer_feed"),
        "products": read_feed(spark, folder, "product_feed"),
        "orders": read_feed(spark, folder, "order_feed"),
    }
    return manifest_reconcile(read_feed(spark, folder, "load_batches"), feeds)


# Reference SQL (DuckDB) over the feed tables, for tests of the jobs above.
_WS = "'" + UNICODE_WHITESPACE + "'"

REQUIRED_FIELD_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND length(trim(CAST({c} AS VARCHAR), {_WS})) = 0) AS blank_rows FROM {t}"
    for t, cols in REQUIRED.items()
    for c in cols
)

BATCH_MANIFEST_RECONCILE_SQL = """
WITH d AS (
  SELECT batch_id, 'customers' AS e, count(*) AS n FROM customer_feed GROUP BY ALL
  UNION ALL SELECT batch_id, 'products', count(*) FROM product_feed GROUP BY ALL
  UNION ALL SELECT batch_id, 'orders', count(*) FROM order_feed GROUP BY ALL),
ids AS (SELECT batch_id FROM load_batches UNION SELECT batch_id FROM d),
j AS (
  SELECT i.batch_id, coalesce(m.entity, (SELECT min(e) FROM d WHERE d.batch_id = i.batch_id)) AS entity,
         m.batch_id IS NOT NULL AS listed, m.closed_at, m.declared_rows
  FROM ids i LEFT JOIN load_batches m USING (batch_id))
SELECT j.batch_id, j.entity, j.declared_rows,
       coalesce((SELECT sum(n) FROM d WHERE d.batch_id = j.batch_id AND d.e = j.entity), 0) AS delivered_rows,
       CASE WHEN NOT listed THEN 'unlisted' WHEN closed_at IS NULL THEN 'open'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows <> coalesce((SELECT sum(n) FROM d WHERE d.batch_id = j.batch_id AND d.e = j.entity), 0) THEN 'mismatch'
            ELSE 'match' END AS status
FROM j
"""


def _profile_sql(table: str) -> str:
    parts = []
    for f in FEED_SCHEMAS[table].fields:
        text = f.dataType.typeName() == "string"
        length = (f"min(length({f.name})), max(length({f.name}))" if text else "NULL, NULL")
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count, "
            f"{length.split(', ')[0]} AS min_length, {length.split(', ')[1]} AS max_length FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


FEED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in REQUIRED)
