"""Values worked out by hand: large and tiny prices, null invoices, ids, line breaks, summaries."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from basketlens.operators import reports, rfm
from basketlens.plans import ingest, profiles
from basketlens.session import output_dir
from basketlens.streaming import rfm_stream

from .compare import assert_same, duckdb_rows

LINES = "invoice_no string, quantity int, invoice_ts timestamp, unit_price double, customer_id long, country string"
RFM = "customer_id long, country string, recency_days int, frequency long, monetary double"
NOON = datetime.datetime(2023, 5, 1, 12)


def test_spend_of_unusual_prices(spark):
    rows = [("a", 1, NOON, 2e12, 1, "X"), ("a", 3, NOON, 0.5, 1, "X"), ("b", 1_000_000, NOON, 0.0000004, 2, "X"),
            ("c", 1, NOON, 5e15, 3, "X"), ("c", 2, NOON, 0.125, 3, "X"), (None, 1, NOON, 1.0, 4, "X"), ("d", 1, NOON, 1.0, 4, "X")]
    got = {r.customer_id: r for r in rfm.rfm(spark.createDataFrame(rows, LINES)).collect()}
    assert got[1].monetary == 2e12 + 1.5
    assert got[2].monetary == 0.4
    assert got[3].monetary == pytest.approx(5e15)
    assert got[4].frequency == 1  # a missing invoice number is no invoice


def test_ids_must_be_whole(spark):
    texts = ["13085", "13085.0", "13085.", "13085.00000000001", "x", "", "1e3", "99999999999999999999"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in table.select(ingest.whole_valued_long(table.t)).collect()]
    assert got == [13085, 13085, 13085, None, None, None, None, None]


def test_outputs_of_two_folders_stay_apart(spark):
    assert output_dir(spark, "rfm", "/data/a") != output_dir(spark, "rfm", "/data/b")
    assert output_dir(spark, "rfm", "/data/a") == output_dir(spark, "rfm", "/data/a/")


def test_variance_of_large_spends(spark):
    rows = [(i, "X", 1, 1, 50.0) for i in range(11)] + [(99, "X", 1, 1, 2e16)]
    row = reports.country_risk_stats(spark.createDataFrame(rows, RFM)).first()
    assert row.monetary_variance == pytest.approx((2e16 - 50) ** 2 / 12)
    assert row.avg_monetary == pytest.approx((2e16 + 550) / 12)


def test_stream_restarts_after_a_stop_before_the_commit(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(rfm_stream, "COMPACT_EVERY", 2)
    table = pq.read_table(os.path.join(odd, "invoice_lines.parquet"))
    folder = tmp_path / "src" / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    paths, third = rfm_stream.StreamPaths(str(tmp_path / "job")), table.num_rows // 3

    def run() -> None:
        rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(tmp_path / "src"), 1), paths).awaitTermination()

    # The second part repeats the first, so the fences hold; the third moves them.
    for i, part in enumerate([table.slice(0, third), table.slice(0, third), table.slice(third, third), table.slice(2 * third)]):
        pq.write_table(part, str(folder / f"part-{i}.parquet"))
        run()
        if i % 2:  # a snapshot batch: forget that it was committed, as a stop would
            commits = tmp_path / "job" / "checkpoint" / "commits"
            (commits / str(i)).unlink()
            (commits / f".{i}.crc").unlink(missing_ok=True)
            run()
    assert_same(rfm_stream.latest_rfm(spark, paths), duckdb_rows(odd, profiles.RFM_PROFILE_SQL))
