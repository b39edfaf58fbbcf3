"""Loads into a filled warehouse against a plain model that applies row by row."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from stellate.operators.cleaning import clean_customers, clean_orders, clean_products
from stellate.operators.history import insert_versions
from stellate.operators.scd import build_scd2
from stellate.schemas import CUSTOMER, PRODUCT
from stellate.sources.feeds import read_feed
from tests.conftest import sf

SPECS = {"customers": CUSTOMER, "products": PRODUCT}


class PlainWarehouse:
    """Dimensions as lists of [start, values, number], facts by order id."""

    def __init__(self, spark, folder):
        self.dims = {e: defaultdict(list) for e in SPECS}
        self.facts, self.pending = {}, []
        self.rows = {
            "customers": clean_customers(read_feed(spark, folder, "customer_feed"))[0].collect(),
            "products": clean_products(read_feed(spark, folder, "product_feed"))[0].collect(),
            "orders": clean_orders(read_feed(spark, folder, "order_feed"))[0].collect(),
        }
        self.manifest = sorted(read_feed(spark, folder, "load_batches").collect(), key=lambda b: (b.opened_at, b.batch_id))

    def of(self, entity, batches):
        return [r for r in self.rows[entity] if r.batch_id in batches]

    def history(self, entity, rows, empty=False):
        """Each row at the time it was valid. In an empty table a row may also
        follow one of the same instant."""
        spec = SPECS[entity]
        for r in sorted(rows, key=lambda r: (r.changed_at, r.batch_id)):
            versions, values = self.dims[entity][r[spec.business_key]], [r[c] for c in spec.tracked]
            at = sum(v[0] <= r.changed_at for v in versions)
            if not at or ((empty or versions[at - 1][0] < r.changed_at) and versions[at - 1][1] != values):
                versions.insert(at, [r.changed_at, values])

    def in_order(self, entity, rows):
        spec = SPECS[entity]
        late = []
        for r in sorted(rows, key=lambda r: r.changed_at):
            versions, values = self.dims[entity][r[spec.business_key]], [r[c] for c in spec.tracked]
            if versions and r.changed_at <= versions[-1][0]:
                late.append(r)
            elif not versions or versions[-1][1] != values:
                versions.append([r.changed_at, values])
        return late

    def current(self, r):
        c, p = self.dims["customers"].get(r.customer_id), self.dims["products"].get(r.product_id)
        return (c, p) if c and p else None

    def orders(self, batch, rows, by):
        known = [r for r in rows if self.current(r)]
        self.pending += [r for r in rows if not self.current(r)]
        new = Counter(r.order_id for r in known if r.order_id not in self.facts)
        if new and max(new.values()) > 1:
            return
        for r in known:
            if r.order_id not in self.facts:
                self.store(r, by)

    def store(self, r, by):
        c, p = self.current(r)
        self.facts[r.order_id] = (by, r, c[-1][0], p[-1][0], len(c), len(p))

    def full(self, batches, by):
        ids = {b.batch_id for b in batches}
        for e in SPECS:
            self.history(e, self.of(e, ids), empty=not self.dims[e])
        for b in sorted(ids):
            self.orders(b, self.of("orders", {b}), by)

    def incremental(self, batches):
        for b in batches:
            rows = self.of(b.entity, {b.batch_id})
            before = list(self.pending)
            if b.entity == "orders":
                self.orders(b.batch_id, rows, "incremental")
            else:
                self.in_order(b.entity, rows)
            ready = [r for r in before if r.order_id not in self.facts and self.current(r)]
            for r in sorted(ready, key=lambda r: (r.batch_id, r.received_at, r.customer_id, r.product_id)):
                if r.order_id not in self.facts:
                    self.store(r, "retry")
            self.pending = [r for r in self.pending if r.order_id not in self.facts]


def test_inserted_versions_keep_stored_keys(spark):
    clean, _ = clean_customers(read_feed(spark, sf("sf0.001"), "customer_feed"))
    some = build_scd2(clean.where("batch_id % 3 > 0"), CUSTOMER, datetime(2026, 1, 5)).checkpoint()
    full = insert_versions(some, clean, CUSTOMER, datetime(2026, 1, 6)).checkpoint()
    kept = ["customer_key", "customer_id", *CUSTOMER.attributes, "effective_date", "created_at"]
    assert some.select(*kept).exceptAll(full.select(*kept)).isEmpty()
    assert full.select("customer_key").distinct().count() == full.count() > some.count()
    again = insert_versions(full, clean, CUSTOMER, datetime(2026, 1, 7))
    assert again.exceptAll(full).isEmpty() and again.count() == full.count()
    assert insert_versions(full, clean.limit(0), CUSTOMER, datetime(2026, 1, 7)).exceptAll(full).isEmpty()
