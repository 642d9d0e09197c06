"""The streaming RFM job: several micro-batches, repeats arriving apart, and resume after a stop."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from basketlens.plans import profiles
from basketlens.streaming import rfm_stream

from .compare import assert_same, duckdb_rows


def fences_after(spark, paths, n):
    return tuple(spark.read.parquet(paths.turn("fences", n)).first())


def test_resume_without_loss_or_double_count(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "invoice_lines.parquet"))
    src = tmp_path / "src"
    folder = src / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    # The last part repeats the first part's rows, like a block delivered again.
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)] + [table.slice(0, cuts[1])]
    paths = rfm_stream.StreamPaths(str(tmp_path / "job"))

    for i in range(2):
        pq.write_table(parts[i], str(folder / f"part-{i}.parquet"))
    q = rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(src), 1), paths)
    q.awaitTermination()
    for i in range(2, 4):
        pq.write_table(parts[i], str(folder / f"part-{i}.parquet"))
    q = rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(src), 1), paths)
    q.awaitTermination()

    assert_same(rfm_stream.latest_rfm(spark, paths), duckdb_rows(odd, profiles.RFM_PROFILE_SQL))


def test_every_version_equals_batch_over_lines_so_far(spark, sf001, tmp_path, monkeypatch):
    import duckdb

    # Compact every second batch so later batches read a compaction plus batch folders.
    monkeypatch.setattr(rfm_stream, "COMPACT_EVERY", 2)

    from .compare import _norm

    table = pq.read_table(os.path.join(sf001, "invoice_lines.parquet"))
    # Small quantities arrive first, so that the fences move until half of the lines are there.
    n = table.num_rows
    table = pa.concat_tables([table.slice(0, n // 2).sort_by("quantity"), table.slice(n // 2)])
    src = tmp_path / "src"
    folder = src / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    k = 6
    cuts = [i * n // k for i in range(k + 1)]
    paths = rfm_stream.StreamPaths(str(tmp_path / "job"))
    fences, folders = [], []
    for i in range(k):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), str(folder / f"part-{i}.parquet"))
        q = rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(src), 1), paths)
        q.awaitTermination()
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        cur = con.execute(profiles.RFM_PROFILE_SQL)
        expected = ([d[0] for d in cur.description], [tuple(_norm(v) for v in r) for r in cur.fetchall()])
        assert_same(rfm_stream.latest_rfm(spark, paths), expected)
        fences.append(fences_after(spark, paths, i))
        folders.append(sorted(os.listdir(paths.root) + os.listdir(os.path.join(paths.root, "lines"))))
    moved = [fences[i] != fences[i - 1] for i in range(1, k)]
    assert any(moved) and not all(moved), "both kinds of batches are to be tested"
    assert folders[-1] == folders[-2] == folders[-3], "storage grows with the number of batches"


def test_odd_rows_in_two_batches(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "invoice_lines.parquet"))
    folder = tmp_path / "src" / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(folder / "part-0.parquet"))
    pq.write_table(table.slice(half), str(folder / "part-1.parquet"))
    paths = rfm_stream.StreamPaths(str(tmp_path / "job"))
    q = rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(tmp_path / "src"), 1), paths)
    q.awaitTermination()
    assert_same(rfm_stream.latest_rfm(spark, paths), duckdb_rows(odd, profiles.RFM_PROFILE_SQL))


def test_late_line_of_counted_invoice_adds_spend_not_frequency(spark, tmp_path):
    import datetime

    from basketlens.schemas import INVOICE_LINES

    # Made-up lines; equal quantities keep the fences fixed, so batch 1 takes the merge path.
    t0 = datetime.datetime(2023, 1, 2, 10, 0)
    first = [("A1", "S1", "MUG", 2, t0, 1.50, 7, "UK", None)]
    second = [
        ("A1", "S2", "CUP", 2, t0 + datetime.timedelta(days=3), 2.25, 7, "UK", None),
        ("B1", "S1", "MUG", 2, t0 + datetime.timedelta(days=5), 1.50, 8, "UK", None),
    ]
    folder = tmp_path / "src" / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    paths = rfm_stream.StreamPaths(str(tmp_path / "job"))
    arrow_schema = pa.schema([
        ("invoice_no", pa.string()), ("stock_code", pa.string()), ("description", pa.string()),
        ("quantity", pa.int32()), ("invoice_ts", pa.timestamp("us", tz="UTC")), ("unit_price", pa.float64()),
        ("customer_id", pa.int64()), ("country", pa.string()), ("trailing_field", pa.string()),
    ])
    utc = datetime.timezone.utc
    for i, rows in enumerate([first, second]):
        records = [dict(zip(INVOICE_LINES.fieldNames(), r[:4] + (r[4].replace(tzinfo=utc),) + r[5:])) for r in rows]
        pq.write_table(pa.Table.from_pylist(records, schema=arrow_schema), str(folder / f"part-{i}.parquet"))
        q = rfm_stream.start_rfm_stream(spark, rfm_stream.invoice_line_stream(spark, str(tmp_path / "src"), 1), paths)
        q.awaitTermination()
    got = {r["customer_id"]: r for r in rfm_stream.latest_rfm(spark, paths).collect()}
    assert (got[7]["frequency"], got[7]["monetary"], got[7]["recency_days"]) == (1, 7.5, 2)
    assert (got[8]["frequency"], got[8]["monetary"], got[8]["recency_days"]) == (1, 3.0, 0)
    assert fences_after(spark, paths, 0) == fences_after(spark, paths, 1)


def test_repeated_batch_changes_nothing(spark, odd, tmp_path, monkeypatch):
    """A batch that had written everything when the job stopped runs again, compaction included."""
    from basketlens.operators.cleaning import prepare_lines
    from basketlens.schemas import INVOICE_LINES

    monkeypatch.setattr(rfm_stream, "COMPACT_EVERY", 2)
    lines = prepare_lines(spark.read.schema(INVOICE_LINES).parquet(os.path.join(odd, "invoice_lines.parquet")))
    paths = rfm_stream.StreamPaths(str(tmp_path / "job"))
    parts = [lines.where(f"pmod(hash(invoice_no, stock_code), 4) = {i}") for i in range(4)]
    for n, part in enumerate(parts):
        for _ in range(2):
            rfm_stream._publish(part, n, paths)
    assert_same(rfm_stream.latest_rfm(spark, paths), duckdb_rows(odd, profiles.RFM_PROFILE_SQL))


def test_first_batch_is_not_compared_with_earlier_lines(spark, sf001, tmp_path, monkeypatch):
    def unneeded(arrived, seen):
        raise AssertionError("nothing came before the first batch")

    monkeypatch.setattr(rfm_stream, "unseen_lines", unneeded)
    rows = rfm_stream.run_rfm_stream(spark, sf001, rfm_stream.StreamPaths(str(tmp_path / "job")))
    assert_same(rows, duckdb_rows(sf001, profiles.RFM_PROFILE_SQL))
