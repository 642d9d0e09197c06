"""Cleaning and RFM against a pure-Python version on made-up lines with a hot customer and repeats."""

import datetime
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from basketlens.operators import cleaning as C
from basketlens.operators import rfm as R
from basketlens.schemas import INVOICE_LINES


def make_lines(seed=11, n=6000):
    """Made-up invoice lines with returns, free items, outliers, nulls and repeated rows."""
    rnd = random.Random(seed)
    base = datetime.datetime(2023, 1, 1, 9, 0)
    rows = []
    for i in range(n):
        # Customer 1 holds about a third of all lines; some lines have no customer.
        cid = 1 if rnd.random() < 0.34 else (None if rnd.random() < 0.1 else rnd.randint(2, 300))
        country = "UK" if cid in (None, 1) or cid % 7 else rnd.choice(["UK", "UK ", "FR"])
        qty = rnd.choice([1, 2, 3, 4, 6, 12, 24, 0, -2, 500, 80000])
        price = rnd.choice([0.0, -1.0, 0.85, 1.25, 2.95, 3.9149000000000003, 10.005])
        ts = None if rnd.random() < 0.01 else base + datetime.timedelta(minutes=rnd.randint(0, 400 * 24 * 60))
        desc = None if rnd.random() < 0.05 else rnd.choice(["MUG", "mug", "MUG  ", "Unknown"])
        row = (f"{'C' if qty < 0 else ''}{rnd.randint(1, 900)}", str(rnd.randint(10, 40)), desc, qty, ts, price, cid,
               country, None)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    rows += rows[:200]
    return rows


def python_rfm(rows):
    prepared = [
        (r[0], r[1], "Unknown" if r[2] is None else r[2], *r[3:])
        for r in rows
        if r[6] is not None and r[3] > 0 and r[5] > 0
    ]
    distinct = list(set(prepared))
    qs = sorted(r[3] for r in distinct)
    n = len(qs)
    q1 = qs[math.ceil(0.25 * n) - 1]
    q3 = qs[math.ceil(0.75 * n) - 1]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    clean = [r for r in distinct if lo <= r[3] <= hi and r[4] is not None]
    as_of = max(r[4] for r in clean)
    groups = {}
    for inv, _s, _d, qty, ts, price, cid, country, _t in clean:
        g = groups.setdefault((cid, country), {"last": ts, "inv": set(), "m": Decimal(0)})
        g["last"] = max(g["last"], ts)
        g["inv"].add(inv)
        g["m"] += qty * Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    out = {}
    for key, g in groups.items():
        out[key] = (
            (as_of.date() - g["last"].date()).days,
            len(g["inv"]),
            float(g["m"].quantize(Decimal("0.01"), ROUND_HALF_UP)),
            g["last"],
        )
    return out


def test_rfm_matches_python(spark):
    rows = make_lines()
    df = spark.createDataFrame(rows, INVOICE_LINES).repartition(7)
    clean = C.clean_lines(df)
    got = {
        (r["customer_id"], r["country"]): (r["recency_days"], r["frequency"], r["monetary"], r["last_purchase_ts"])
        for r in R.rfm(C.select_rename(C.typed_lines(clean))).collect()
    }
    expected = python_rfm(rows)
    assert got == expected
    assert min(v[0] for v in got.values()) == 0


def test_duplicate_count_and_dedup(spark):
    rows = make_lines(seed=5, n=2000)
    df = spark.createDataFrame(rows, INVOICE_LINES)
    prepared = C.prepare_lines(df)
    n = prepared.count()
    distinct = C.dedup_rows(prepared).count()
    assert C.duplicate_count(prepared).first()["n_duplicates"] == n - distinct
    py = [
        (r[0], r[1], "Unknown" if r[2] is None else r[2], *r[3:]) for r in rows if r[6] is not None and r[3] > 0 and r[5] > 0
    ]
    assert distinct == len(set(py)) and n == len(py)
