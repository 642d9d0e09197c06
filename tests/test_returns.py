"""Returned units are matched as a clerk would do it, one return after the other."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from basketlens.operators.products import match_returns
from basketlens.plans import products

EPOCH = dt.datetime(1970, 1, 1)


def one_by_one(lines) -> list[tuple]:
    stock, backs = defaultdict(list), defaultdict(int)
    for r in lines:
        if r.customer_id is None or r.invoice_ts is None or r.invoice_ts == EPOCH:
            continue
        key = (r.customer_id, r.stock_code)
        if r.quantity > 0 and not r.unit_price <= 0:
            stock[key].append([r.invoice_ts, r.invoice_no, r.quantity])
        elif r.quantity < 0 and r.invoice_no.startswith("C"):
            backs[key, r.invoice_ts, r.invoice_no] -= r.quantity
    units = defaultdict(int)
    for (key, ts, no), left in sorted(backs.items()):
        for lot in sorted(stock[key], key=lambda lot: lot[:2]):
            taken = min(left, lot[2]) if lot[0] < ts else 0
            if taken:
                lot[2] -= taken
                left -= taken
                units[(*key, no, ts, lot[1], lot[0])] += taken
        if left:
            units[(*key, no, ts, None, None)] += left
    return sorted(((*k, n, (k[3].date() - k[5].date()).days if k[5] else None) for k, n in units.items()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_lines(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet").distinct().collect()
    got = sorted((tuple(r) for r in products.returns_matched(spark, data_dir).collect()), key=repr)
    assert got == one_by_one(lines) and len(got) > 10


def test_busy_customers(spark):
    pick = random.Random(8)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=pick.randint(0, 60))
    rows = []
    for i in range(600):
        back = pick.random() < 0.45
        number = f"{'C' if back else ''}{pick.randint(1, 150)}"
        rows.append((number, pick.choice(("A", "a")), pick.randint(1, 9) * (-1 if back else 1), day(), pick.choice((1.0, 1.0, 0.0)), pick.choice((1, 2, None))))
    schema = "invoice_no string, stock_code string, quantity int, invoice_ts timestamp, unit_price double, customer_id long"
    table = spark.createDataFrame(rows, schema)
    assert sorted((tuple(r) for r in match_returns(table).collect()), key=repr) == one_by_one(table.collect())
