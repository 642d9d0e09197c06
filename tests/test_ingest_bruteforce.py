"""Text ingest checked against a brute-force parse with Python's csv module, on real and odd rows."""

import csv
import datetime
import os
import re
from decimal import Decimal, InvalidOperation

import duckdb
import pyarrow.parquet as pq
import pytest

from basketlens.plans import ingest, profiles

from .compare import _norm, assert_same

UTC = datetime.timezone.utc
FEED_HEADER = (
    "CustomerID,Country,CountryIndex,RecencyDays,Frequency,Monetary,"
    "LastPurchaseTS,PurchaseHour,PurchaseMonth,is_weekend"
)


def text_rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def fields(line):
    return next(csv.reader([line]))


def brute_invoice_fields(rows):
    headers = {r["file_name"]: r["line"] for r in rows if r["line_no"] == 1}
    out = []
    for r in rows:
        if r["line"] == "" or r["line"] == headers.get(r["file_name"]):
            continue
        f = (fields(r["line"]) + [""] * 9)[:8]
        out.append((r["file_name"], r["line_no"], *[None if x == "" else x for x in f]))
    return out


def whole(s, lo=-(2**31), hi=2**31 - 1):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def number(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    return s


def fixed_ts(s):
    m = s and re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
    if not m:
        return None
    try:
        return datetime.datetime(*map(int, m.groups()), tzinfo=UTC)
    except ValueError:
        return None


def iso_ts(s):
    m = s and re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z)?", s)
    if not m:
        return None
    frac = int(round(float("0" + m.group(7)) * 1_000_000)) if m.group(7) else 0
    try:
        return datetime.datetime(*map(int, m.groups()[:6]), frac, tzinfo=UTC)
    except ValueError:
        return None


def brute_typed(parsed):
    out = []
    for file_name, line_no, inv, stock, desc, qty, date, price, cid, country in parsed:
        q = whole(qty)
        p = float(number(price)) if number(price) is not None else None
        c = None
        if number(cid) is not None:
            try:
                d = Decimal(cid)
                c = int(d) if d == d.to_integral_value() else None
            except InvalidOperation:
                c = None
        ts = fixed_ts(date)
        if None in (q, p, c, ts):
            continue
        out.append((file_name, line_no, inv, stock, desc, q, ts, p, c, country))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_parse_invoice_csv(spark, folder):
    got = sorted_rows(map(tuple, ingest.parse_invoice_csv(spark, folder).collect()))
    assert got == sorted_rows(brute_invoice_fields(text_rows(folder, "invoice_text")))


def test_typed_invoice_text(spark, folder):
    got = sorted_rows(map(tuple, ingest.typed_invoice_text(spark, folder).collect()))
    expected = [
        (f, n, inv, q, ts, p, c, country, q * p)
        for f, n, inv, _s, _d, q, ts, p, c, country in brute_typed(brute_invoice_fields(text_rows(folder, "invoice_text")))
    ]
    assert len(got) == len(expected)
    for a, b in zip(got, sorted_rows(expected)):
        assert a[:8] == b[:8] and a[8] == pytest.approx(b[8], rel=1e-12)


def test_invoice_text_to_rfm(spark, folder):
    typed = brute_typed(brute_invoice_fields(text_rows(folder, "invoice_text")))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        "CREATE TABLE t (invoice_no VARCHAR, stock_code VARCHAR, description VARCHAR, quantity INTEGER, "
        "invoice_ts TIMESTAMPTZ, unit_price DOUBLE, customer_id BIGINT, country VARCHAR)"
    )
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?, ?, ?, ?)", [r[2:] for r in typed])
    con.execute("CREATE VIEW invoice_lines AS SELECT *, CAST(NULL AS VARCHAR) AS trailing_field FROM t")
    cur = con.execute(profiles.RFM_PROFILE_SQL)
    expected = ([d[0] for d in cur.description], [tuple(_norm(v) for v in r) for r in cur.fetchall()])
    assert_same(ingest.invoice_text_to_rfm(spark, folder), expected)


def feed_int(s, lo=-(2**31), hi=2**31 - 1):
    if s is None:
        return None
    return whole(s.strip(), lo, hi)


def feed_double(s):
    if s is None:
        return None
    t = s.strip()
    if t == "NaN":
        return float("nan")
    return float(t) if number(t) is not None else None


def brute_feed(rows):
    out = []
    for r in rows:
        if r["line"] in ("", FEED_HEADER):
            continue
        f = [None if x == "" else x for x in (fields(r["line"]) + [""] * 10)[:10]]
        out.append((r["file_name"], r["line_no"], f))
    return out


def test_parse_customer_feed(spark, folder):
    got = sorted_rows(map(tuple, ingest.parse_customer_feed(spark, folder).collect()))
    big = (-(2**63), 2**63 - 1)
    expected = [
        (fn, n, feed_int(f[0], *big), f[1], feed_int(f[3]), feed_int(f[4], *big), feed_double(f[5]),
         feed_int(f[7]), feed_int(f[8]), feed_int(f[9]))
        for fn, n, f in brute_feed(text_rows(folder, "customer_feed"))
    ]
    assert got == sorted_rows(expected)


def test_normalize_feed_timestamps(spark, folder):
    got = {(r["file_name"], r["line_no"]): r["last_purchase_ts"] for r in ingest.normalize_feed_timestamps(spark, folder).collect()}
    expected = {
        (fn, n): (fixed_ts(f[6]) or iso_ts(f[6])) for fn, n, f in brute_feed(text_rows(folder, "customer_feed"))
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert (g is None and v is None) or (g is not None and v is not None and g.replace(tzinfo=UTC) == v), k
