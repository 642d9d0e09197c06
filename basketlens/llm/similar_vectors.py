"""Near-duplicate embeddings by product quantisation, with exact cosines at the end.

Vectors are scaled to length 1, so a cosine limit is a distance limit.  Every vector lies
in the inverted list of its nearest coarse centre and is stored as one byte per subspace
of its residual.  A query visits the lists that are likely to hold a vector within the limit,
compares table-lookup distances to the codes, and decides by exact cosines in double
precision:

* Of two linked vectors in different lists, the one nearer to the border between them looks for
  the other, and the link counts for both.  A query so looks only half a link's length across.
* A list is left out if a link to it would have to be longer across the border than
  ``DEVIATIONS`` allow, given how vectors spread.  Such a link is rare, and it is lost.
* A code is skipped only if its distance exceeds the limit by more than its own error, which
  loses nothing.

Lists with neighbouring centres form a region, and a query travels once to each region
that it visits lists of.  Equal vectors are compared once.  Large regions are split into
blocks on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Staging
from ..sources.tables import read_table
from .components import components

MIN_COSINE = 0.95
#: Vectors that the centres and codes are fitted on, at most (in expectation).
SAMPLE = 20_000
#: Coarse centres per square root of the number of vectors, and their largest number.
LISTS_PER_ROOT, MOST_LISTS = 4.0, 4096
SUBSPACES, CODES = 16, 256
#: Longest links across the border between two lists that are found, in standard deviations of their length there.
DEVIATIONS = 5.0
#: Vectors per region on average, and per block on either side of a comparison.
BLOCK = 2000
#: Pairs of a query and a code that are compared at a time.
PAIRS = 1 << 18


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([
        ((centres**2).sum(1) - 2 * part @ centres.T).argmin(1) for part in np.array_split(x, len(x) // 4096 + 1)
    ])


def k_means(x: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[draw.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.stack([np.bincount(own, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


class VectorIndex:
    """Coarse centres, their regions and residual codes, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, n_lists: int, n_regions: int, min_cosine: float):
        draw = np.random.default_rng(31)
        dim = sample.shape[1]
        self.min_cosine = min_cosine
        self.reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-9
        self.centres = k_means(sample, n_lists, draw)
        self.region = nearest(self.centres, k_means(self.centres, n_regions, draw))
        residual = sample - self.centres[nearest(sample, self.centres)]
        # Share of the spread around centres that lies along each direction: u @ spread @ u for a unit vector u.
        self.spread = residual.T @ residual / max((residual**2).sum(), 1e-12)
        self.cuts = np.linspace(0, dim, min(SUBSPACES, dim) + 1).astype(int)
        self.codebooks = [k_means(residual[:, a:b], CODES, draw) for a, b in zip(self.cuts[:-1], self.cuts[1:])]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        home = nearest(x, self.centres)
        residual = x - self.centres[home]
        codes = np.stack([nearest(residual[:, a:b], book) for a, b, book in self._parts()], axis=1).astype(np.uint8)
        decoded = np.hstack([book[codes[:, m]] for m, book in enumerate(self.codebooks)])
        return home, codes, np.linalg.norm(residual - decoded, axis=1)

    def _parts(self):
        return zip(self.cuts[:-1], self.cuts[1:], self.codebooks)

    def probes(self, x: np.ndarray, home: np.ndarray, lists: np.ndarray | None = None) -> np.ndarray:
        """Which of the given or all lists (columns) each query (rows) visits.

        A linked vector may lie beyond the border to another list.  How long the link can be
        across depends on how much vectors spread along the line between the two centres: the
        whole reach where they vary in few directions, less where a difference is shared by
        many.  One end of the link is no further from the border than half of that.
        """
        own, other = self.centres[home], self.centres if lists is None else self.centres[lists]
        size = (other**2).sum(1)
        far = size - 2 * x @ other.T - ((own**2).sum(1) - 2 * (x * own).sum(1))[:, None]
        apart = np.maximum(0, (own**2).sum(1)[:, None] + size - 2 * own @ other.T)
        turned = other @ self.spread
        along = ((own @ self.spread) * own).sum(1)[:, None] + (turned * other).sum(1) - 2 * own @ turned.T
        along = np.maximum(0, along)
        step = self.reach * np.minimum(np.sqrt(apart), DEVIATIONS * np.sqrt(along))
        return far <= step + 1e-9

    def beyond(self, x: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How far each vector of list ``own`` is from the border to list ``other``, up to a factor that both sides share."""
        return ((x - self.centres[other]) ** 2).sum(1) - ((x - self.centres[own]) ** 2).sum(1)

    def tables(self, queries: np.ndarray) -> list[np.ndarray]:
        """Per subspace, what each code (rows) adds to the squared distance of each query (columns)."""
        return [(-2 * book @ queries[:, a:b].T).astype(np.float32) for a, b, book in self._parts()]

    def links(self, queries: np.ndarray, tables: list[np.ndarray], rows: np.ndarray, home: int, vectors: np.ndarray, codes: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs with a sufficient cosine between the queries in ``rows`` and one list's vectors."""
        centre = self.centres[home]
        decoded = np.hstack([book[codes[:, m]] for m, book in enumerate(self.codebooks)])
        own = ((queries[rows] - centre) ** 2).sum(1).astype(np.float32)
        distance = (decoded @ (2 * centre) + (decoded**2).sum(1)).astype(np.float32)[:, None] + own
        for m, table in enumerate(tables):
            distance += table[codes[:, m][:, None], rows]
        v, q = np.nonzero(distance <= ((self.reach + error + 1e-3) ** 2)[:, None])
        q, enough = rows[q], np.zeros(len(q), bool)
        for some in np.array_split(np.arange(len(q)), len(q) // 100_000 + 1):
            enough[some] = np.einsum("ij,ij->i", queries[q[some]], vectors[v[some]]) >= self.min_cosine
        return q[enough], v[enough]


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(rows: pa.Array) -> np.ndarray:
    """Unit vectors of an Arrow array of equally long lists."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return unit(rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1))


def placed(vector: Column | str, index: VectorIndex) -> Column:
    """List, region, codes, error and regions to visit of each vector."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("home", pa.int32()), ("region", pa.int32()), ("codes", pa.binary()), ("error", pa.float64()), ("visits", pa.list_(pa.int32()))])
        for vectors in batches:
            out: list[dict] = []
            for start in range(0, len(vectors), 512):
                x = matrix(vectors.slice(start, 512))
                home, codes, error = index.encode(x)
                visits = [np.unique(index.region[row]) for row in index.probes(x, home)]
                out += [
                    {"home": h, "region": index.region[h], "codes": c.tobytes(), "error": e, "visits": v}
                    for h, c, e, v in zip(home, codes, error, visits)
                ]
            yield pa.array(out, kind)

    return F.arrow_udf(rows, "home int, region int, codes binary, error double, visits array<int>")(vector)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def linked_classes(classes: DataFrame, min_cosine: float, staging: Staging, name: str) -> DataFrame:
    """Linked vectors and local component roots of distinct vectors of one length."""
    n = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < SAMPLE / n * (1 << 30)).select("id", "embedding").collect()
    if not sample:
        sample = classes.select("id", "embedding").limit(1).collect()
    sample.sort(key=lambda r: r.id)
    n_lists = int(min(MOST_LISTS, 1 + LISTS_PER_ROOT * n**0.5))
    index = VectorIndex(unit(np.array([r.embedding for r in sample], float)), n_lists, n // BLOCK + 1, min_cosine)

    rows = classes.withColumn("p", placed("embedding", index)).select("id", "copies", "embedding", "p.*")
    rows = staging.add(rows, name)
    visits = rows.select(F.explode("visits").alias("region"), "id", "embedding", "copies", "home")
    blocks_of = lambda counts: {r.region: r["count"] // BLOCK + 1 for r in counts.groupBy("region").count().collect()}
    indexed, asking = blocks_of(rows), blocks_of(visits)
    number = lambda blocks: F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("region")]
    own = lambda blocks: F.pmod(F.xxhash64("id"), number(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), number(blocks) - 1))
    stored = rows.select("region", own(indexed).alias("i"), every(asking).alias("j"), "id", "embedding", "copies", "home", "codes", "error")
    queries = visits.select("region", own(asking).alias("j"), every(indexed).alias("i"), "id", "embedding", "copies", "home")

    def search(table: pa.Table) -> pa.Table:
        is_stored = np.array(table["codes"].is_valid())
        query, kept = table.filter(pa.array(~is_stored)), table.filter(pa.array(is_stored))
        if not len(query) or not len(kept):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        codes = np.frombuffer(b"".join(kept["codes"].to_pylist()), np.uint8).reshape(len(kept), -1)
        asked, vectors, home, error = matrix(query["embedding"]), matrix(kept["embedding"]), kept["home"].to_numpy(), kept["error"].to_numpy()
        lists = np.unique(home)
        from_home = query["home"].to_numpy()
        probes = index.probes(asked, from_home, lists)
        tables, found_pairs = index.tables(asked), []
        for visited, one in zip(probes.T, lists):
            rows, columns = np.flatnonzero(visited), np.flatnonzero(home == one)
            for some in np.array_split(rows, len(rows) * len(columns) // PAIRS + 1):
                q, v = index.links(asked, tables, some, one, vectors[columns], codes[columns], error[columns])
                found_pairs.append((q, columns[v]))
        q, v = (np.concatenate(side) for side in zip(*found_pairs))
        a, b = query["id"].to_numpy(), kept["id"].to_numpy()
        looks = np.zeros(len(q), bool)
        for some in np.array_split(np.arange(len(q)), len(q) // 100_000 + 1):
            i, j = q[some], v[some]
            here, there = index.beyond(asked[i], from_home[i], home[j]), index.beyond(vectors[j], home[j], from_home[i])
            looks[some] = (here < there) | ((here == there) & (a[i] < b[j]))
        q, v = q[looks], v[looks]
        links = np.zeros(len(a) + len(b), np.int64)
        np.add.at(links, q, kept["copies"].to_numpy()[v])
        np.add.at(links, len(a) + v, query["copies"].to_numpy()[q])
        ids, roots = np.concatenate([a, b]), np.concatenate(_roots(q, v, a, b))
        return pa.table({"id": ids, "links": links, "root": roots}).filter(pa.array(links > 0))

    both = stored.unionByName(queries, allowMissingColumns=True)
    return both.groupBy("region", "i", "j").applyInArrow(search, "id long, links long, root long")


def _roots(q: np.ndarray, v: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id connected with each of ``a`` and ``b`` over the block's links ``a[q] - b[v]``."""
    low_a, low_b = a.copy(), b.copy()
    while True:
        before = low_a.sum() + low_b.sum()
        np.minimum.at(low_b, v, low_a[q])
        np.minimum.at(low_a, q, low_b[v])
        if low_a.sum() + low_b.sum() == before:
            return low_a, low_b


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors found with at least ``min_cosine`` (see ``DEVIATIONS``); ``component_id`` is
    the smallest ``vec_id`` reachable over links, and ``kept`` marks that vector.  Vectors
    that are null, zero or hold null or non-finite components, and vectors of different
    lengths, are linked with nothing.  Rows that share a ``vec_id`` count as copies.
    """
    with Staging(vectors.sparkSession, "vectors") as staging:
        vectors = vectors.select("vec_id", "embedding")
        good = vectors.where(usable("embedding"))
        classes = good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        classes = staging.add(classes.where(F.col("id").isNotNull()), "classes", keep=True)
        lengths = sorted(r[0] for r in classes.select(F.size("embedding")).distinct().collect())
        parts = [linked_classes(classes.where(F.size("embedding") == n), min_cosine, staging, f"placed-{n}") for n in lengths]
        none = vectors.sparkSession.createDataFrame([], "id long, links long, root long")
        found = staging.add(reduce(DataFrame.union, parts, none), "links")
        joined = staging.add(components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), staging, "stars"), "components")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        per_class = classes.join(counts, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
        per_class = staging.add(per_class.select(
            "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ), "found", keep=True)
    return (
        vectors.join(per_class, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
