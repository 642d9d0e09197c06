"""Keep the RFM table current while invoice lines arrive as a stream.

Each micro-batch goes through these steps:

1. Lines without a customer and invalid lines leave; the stream itself keeps no state.
2. Lines that came before leave.  They are looked up among the stored lines of the same
   months, so repeats are found however far apart they arrive, and memory stays bounded.
3. The new lines are stored, and their quantities join a histogram that gives the fences.
4. The totals per customer and country take up the new lines.  An invoice that was counted
   before adds its spend only.  When the fences move, customers who have lines between the old
   and the new fences are totalled anew; all others keep their totals.
5. The table ``rfm`` is replaced.  Its recency counts from the latest line so far, so every row
   can change with each batch.

After the last line the table equals the batch RFM over all lines.

Restarts: batch N reads only what earlier batches wrote and writes only its own folders, so a
batch that is repeated after a stop gives the same result.  Folders are used in turn (see
:class:`LineStore` and :meth:`StreamPaths.turn`): a later batch overwrites what none needs any more, and
storage does not grow with the number of batches.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..functions.numeric import SUM_TYPE
from ..operators import cleaning as C
from ..operators import reports as Q
from ..operators import rfm as R
from ..operators.quantiles import quantiles_of_counts
from ..schemas import INVOICE_LINES, RFM
from ..session import output_dir

#: After this many batches the stored lines are rewritten as one table.  Fixed for the life of a store.
COMPACT_EVERY = 50
FENCE_K = 1.5

FENCE_SCHEMA = StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())])
Fences = tuple[float | None, float | None]


@dataclass
class StreamPaths:
    """Folders that a streaming RFM job owns."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        """The RFM table: one row per customer and country."""
        return f"{self.root}/rfm"

    def turn(self, name: str, n: int) -> str:
        """Folder of batch ``n`` for a table of which only the batch before is needed."""
        return f"{self.root}/{name}-{n % 2}"


class LineStore:
    """All distinct lines so far: one table of the older ones and a folder for each batch since.

    Batches take twice ``COMPACT_EVERY`` folders in turn.  A folder is written again only
    after its lines have entered the table of older ones, of which there are two in turn.
    """

    def __init__(self, spark: SparkSession, paths: StreamPaths):
        self.spark = spark
        self.paths = paths

    def _batch(self, n: int) -> str:
        return f"{self.paths.root}/lines/batch-{n % (2 * COMPACT_EVERY)}"

    def before(self, n: int) -> DataFrame:
        """Lines of all batches before ``n``."""
        tables = n // COMPACT_EVERY
        folders = [self.paths.turn("lines/older", tables)] if tables else []
        folders += [self._batch(i) for i in range(tables * COMPACT_EVERY, n)]
        if not folders:
            return self.spark.createDataFrame([], INVOICE_LINES)
        return self.spark.read.schema(INVOICE_LINES).parquet(*folders)

    def add(self, n: int, lines: DataFrame) -> DataFrame:
        """Store the new lines of batch ``n`` and return them read back."""
        lines.write.mode("overwrite").parquet(self._batch(n))
        return self.spark.read.schema(INVOICE_LINES).parquet(self._batch(n))

    def compact(self, n: int) -> None:
        """After every ``COMPACT_EVERY`` batches, rewrite all lines as one table in order of time."""
        if (n + 1) % COMPACT_EVERY == 0:
            folders = [self.paths.turn("lines/older", n // COMPACT_EVERY)] if n >= COMPACT_EVERY else []
            folders += [self._batch(i) for i in range(n + 1 - COMPACT_EVERY, n + 1)]
            lines = self.spark.read.schema(INVOICE_LINES).parquet(*folders).sort("invoice_ts")
            lines.write.mode("overwrite").parquet(self.paths.turn("lines/older", (n + 1) // COMPACT_EVERY))


def invoice_line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The invoice_lines table of ``data_dir`` as a file stream (a file or a folder of files)."""
    reader = spark.readStream.schema(INVOICE_LINES).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/invoice_lines.[p]arquet")


def unseen_lines(arrived: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct lines of ``arrived`` that are not in ``seen``; null equals null.

    Only stored lines of the months that arrived are read, and those that match are few.
    """
    month = F.date_trunc("month", "invoice_ts").cast("string").alias("month")
    when = F.lit(False)
    for (start,) in arrived.select(month).distinct().collect():  # bounded by the calendar
        first = F.lit(start).cast("timestamp")
        time = F.col("invoice_ts")
        when |= time.isNull() if start is None else (time >= first) & (time < first + F.expr("INTERVAL 1 MONTH"))
    return arrived.subtract(seen.where(when).intersect(arrived))


def update_fences(spark: SparkSession, paths: StreamPaths, new: DataFrame, n: int) -> tuple[Fences, Fences]:
    """Add the quantities of batch ``n`` to the histogram; returns the fences before and after."""
    counts = new.groupBy("quantity").agg(F.count("*").alias("c"))
    old: Fences = (None, None)
    if n:
        before = spark.read.parquet(paths.turn("quantities", n - 1))
        counts = before.unionByName(counts).groupBy("quantity").agg(F.sum("c").alias("c"))
        old = tuple(spark.read.schema(FENCE_SCHEMA).parquet(paths.turn("fences", n - 1)).first())
    counts.write.mode("overwrite").parquet(paths.turn("quantities", n))
    counts = spark.read.parquet(paths.turn("quantities", n))
    row = C.fences(quantiles_of_counts(counts, "quantity", "c", {"q1": 0.25, "q3": 0.75}), FENCE_K).first()
    fences = (row["lower"], row["upper"])
    spark.createDataFrame([fences], FENCE_SCHEMA).write.mode("overwrite").parquet(paths.turn("fences", n))
    return old, fences


def _inside(fences: Fences):
    lower, upper = fences
    return F.lit(False) if lower is None else F.col("quantity").cast("double").between(lower, upper)


def _typed(lines: DataFrame, fences: Fences) -> DataFrame:
    return C.select_rename(C.typed_lines(lines.where(_inside(fences))))


def _of_customers(rows: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on customer and country; a missing country equals a missing country."""
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in R.CUSTOMER_KEY]
    return rows.alias("r").join(customers.alias("c"), functools.reduce(lambda a, b: a & b, same), how)


def merge_totals(totals: DataFrame, new: DataFrame, seen: DataFrame, fences: Fences) -> DataFrame:
    """Totals per customer and country with the lines ``new`` added.

    All parts are sums and maxima, so the work on old customers is one row each.  Invoices of
    ``new`` that already have lines in ``seen`` would count twice; they are taken off again.
    """
    typed = _typed(new, fences)
    invoices = typed.select(*R.INVOICE_KEY).where("invoice_no IS NOT NULL")
    again = _typed(seen, fences).select(*R.INVOICE_KEY).intersect(invoices)
    again = again.select(*R.CUSTOMER_KEY, F.lit(-1).cast("bigint").alias("frequency"))
    parts = totals.unionByName(R.rfm_base(typed)).unionByName(again, allowMissingColumns=True)
    return parts.groupBy(*R.CUSTOMER_KEY).agg(
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        F.sum("frequency").alias("frequency"),
        F.sum("_exact").cast(SUM_TYPE).alias("_exact"),
        F.sum("_float").alias("_float"),
        F.max("_bad").alias("_bad"),
    )


def _publish(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    spark, n = batch.sparkSession, int(batch_id)
    store = LineStore(spark, paths)
    seen = store.before(n)
    arrived = C.dedup_rows(batch)
    if n:
        arrived.persist()
        new = store.add(n, unseen_lines(arrived, seen))
        arrived.unpersist()
    else:  # nothing came before, so no line needs to be looked up
        new = store.add(n, arrived)

    old, fences = update_fences(spark, paths, new, n)
    totals = spark.read.parquet(paths.turn("totals", n - 1)) if n else R.rfm_base(_typed(seen, fences))
    if n and old != fences:
        moved = seen.where(_inside(old) != _inside(fences)).select(*R.CUSTOMER_KEY).distinct()
        moved.write.mode("overwrite").parquet(paths.turn("moved", n))
        moved = spark.read.schema(moved.schema).parquet(paths.turn("moved", n))
        anew = R.rfm_base(_typed(_of_customers(seen.unionByName(new), moved, "left_semi"), fences))
        totals = _of_customers(totals, moved, "left_anti")
        totals = merge_totals(totals, _of_customers(new, moved, "left_anti"), seen, fences).unionByName(anew)
    else:
        totals = merge_totals(totals, new, seen, fences)
    totals.write.mode("overwrite").parquet(paths.turn("totals", n))

    stored = spark.read.parquet(paths.turn("totals", n))
    as_of = stored.agg(F.max("last_purchase_ts")).scalar()
    R.finish_rfm(stored, as_of).write.mode("overwrite").parquet(paths.table)
    store.compact(n)


def latest_rfm(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The stored RFM table; empty before the first batch."""
    try:
        return spark.read.schema(RFM).parquet(paths.table)
    except AnalysisException:
        return spark.createDataFrame([], RFM)


def start_rfm_stream(spark: SparkSession, lines: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the streaming RFM query; ``available_now`` processes what exists, then stops."""
    writer = (
        C.prepare_lines(lines)
        .writeStream.foreachBatch(lambda df, bid: _publish(df, bid, paths))
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_rfm_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Process every line available now and return the current RFM table."""
    paths = paths or StreamPaths(output_dir(spark, "stream_rfm", data_dir))
    query = start_rfm_stream(spark, invoice_line_stream(spark, data_dir), paths)
    query.awaitTermination()
    return latest_rfm(spark, paths)


def stream_rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table maintained by the streaming job, after every current line has arrived."""
    return run_rfm_stream(spark, data_dir)


def stream_country_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country churn rate over the streaming RFM table."""
    paths = StreamPaths(output_dir(spark, "stream_churn_rate", data_dir))
    return Q.country_churn_rate(run_rfm_stream(spark, data_dir, paths))


