"""stellate: a star-schema sales warehouse built from Spark DataFrame jobs.

Feeds of customer, product and order records are cleaned, kept as type 1 or
type 2 slowly changing dimensions, resolved to surrogate keys and loaded into
an order fact table, in full or batch by batch, from batch or streaming
sources. Reports, audits and quality checks read the loaded tables.
"""

__version__ = "0.1.0"
