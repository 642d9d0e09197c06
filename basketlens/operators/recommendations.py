"""Which products to offer to a customer who never bought them.

Products get factors from a singular value decomposition of all purchases, so that customers
with like purchases are offered what the others bought.  Only the factors travel between
tasks: there is one row of them per product, however many customers there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import SparseVector, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Staging

#: Products offered to each customer.
OFFERS = 10


def numbered(values: DataFrame, name: str, staging: Staging) -> DataFrame:
    """The rows of ``values`` with ``name``, a number from 0 without gaps, as positions in a vector.

    Rows are numbered within their partition; only the partitions' sizes reach the driver.
    """
    place = F.monotonically_increasing_id()
    placed = staging.add(values.withColumn("place", place), f"{name}-places")
    part = F.shiftright("place", 33)
    starts, total = [], 0
    for p, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        starts.append((p, total))
        total += n
    offsets = values.sparkSession.createDataFrame(starts, "part long, start long")
    number = (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).cast("int")
    rows = placed.withColumn("part", part).join(F.broadcast(offsets), "part")
    return staging.add(rows.select(*values.columns, number.alias(name)), name)


#: Scores that a task holds at a time.
SCORES = 1 << 22


@F.udf(VectorUDT())
def _purchases(size, items):
    return SparseVector(size, [(i.product, i.weight) for i in items])


def product_factors(baskets: DataFrame, n_products: int, rank: int) -> np.ndarray:
    """One row per product: the ``rank`` directions that explain most of the purchases in ``baskets``."""
    vectors = baskets.select(_purchases(F.lit(n_products), "items")).persist()
    try:
        return RowMatrix(vectors, numCols=n_products).computeSVD(min(rank, n_products)).V.toArray()
    finally:
        vectors.unpersist()


def best_products(factors: np.ndarray, reach: np.ndarray, offers: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function for ``mapInArrow`` from customers with their ``items`` to the best other products of each.

    Purchases of a product were divided by its ``reach``, so its scores are multiplied by it.
    """
    step = max(1, SCORES // len(factors))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                items = part.column("items")
                row = np.repeat(np.arange(part.num_rows), items.value_lengths().to_numpy())
                product, weight = (items.flatten().field(name).to_numpy() for name in ("product", "weight"))
                bought = np.zeros((part.num_rows, len(factors)))
                bought[row, product] = weight
                scores = bought @ factors @ factors.T * reach
                scores[row, product] = -np.inf
                best = np.sort(np.argpartition(-scores, min(offers, len(factors)) - 1)[:, :offers])
                order = np.argsort(-np.take_along_axis(scores, best, 1), kind="stable")
                best = np.take_along_axis(best, order, 1)
                customer, place = np.nonzero(np.take_along_axis(scores, best, 1) > -np.inf)
                columns = [part.column("customer_id").take(pa.array(customer)), pa.array(place + 1, pa.int32()), pa.array(best[customer, place], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["customer_id", "rank", "product"])

    return rank


def recommend(lines: DataFrame, offers: int = OFFERS, rank: int = 16) -> DataFrame:
    """Up to ``offers`` products per customer that others bought and they did not, best first.

    Returns customer_id, rank from 1 and stock_code; customers get fewer only when no more
    products are left.  Every product is scored for every customer, in the task that holds the
    customer's purchases.  Purchases of products with many buyers weigh less, or the factors
    would tell these few apart and nothing else.
    """
    with Staging(lines.sparkSession, "offers") as staging:
        bought = staging.add(lines.groupBy("customer_id", "stock_code").agg(F.count_distinct("invoice_no").alias("times")), "bought")
        if bought.isEmpty():
            return lines.sparkSession.createDataFrame([], "customer_id long, rank int, stock_code string")
        reach = F.pow(F.count("*"), F.lit(0.25)).alias("reach")
        products = numbered(bought.groupBy("stock_code").agg(reach), "product", staging)
        item = F.struct("product", (F.log1p("times") / F.col("reach")).alias("weight"))
        baskets = staging.add(bought.join(products, "stock_code").groupBy("customer_id").agg(F.collect_list(item).alias("items")), "baskets")
        reaches = np.array([r.reach for r in products.sort("product").collect()])
        factors = product_factors(baskets, len(reaches), rank)
        ranked = baskets.mapInArrow(best_products(factors, reaches, offers), "customer_id long, rank int, product int")
        return staging.add(ranked.join(products, "product").select("customer_id", "rank", "stock_code"), "offers", keep=True)


def with_hits(offered: DataFrame, since: DataFrame) -> DataFrame:
    """Add ``hit``, 1 when the customer has a line of the product in ``since``, else 0."""
    bought = since.select("customer_id", "stock_code", F.lit(1).alias("hit")).distinct()
    return offered.join(bought, ["customer_id", "stock_code"], "left").select("customer_id", "rank", "stock_code", F.coalesce("hit", F.lit(0)).alias("hit"))
