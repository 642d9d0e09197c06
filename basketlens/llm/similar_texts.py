"""Near-duplicate documents: exact Jaccard similarity of their word shingles.

Documents are linked when their shingle sets are similar enough, and linked documents
form a component.  No link between different texts is lost:

* Equal sets collapse to one representative first, however many copies there are.
* Sets as similar as required share one of the first few shingles in any fixed order, so
  only those ("leading" shingles) are exchanged.  The order goes from rare to common in all
  documents, which keeps lists of documents per shingle short.
* Of every list, all documents are compared with the first one.  Documents that are
  connected after that need no further comparison; the others of a list are then
  compared with each other.  A large group of near copies thus costs one comparison per
  member instead of one per pair.
* Pairs whose sizes or set summaries rule out the similarity are dropped early.
* What is left is decided by a T-occurrence search over blocks of documents: short
  inverted lists are merged, long ones probed by binary search (``search_block``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Staging
from ..sources.tables import read_table
from .arrow_text import list_array, ragged, slices
from .components import components
from .names import unused
from .shingles import cell as cell_of_hash
from .shingles import mixed, shingle_sets
from .sketch import count_cells

TEXT_SLICE = 1 << 20
#: Cells in which the occurrences of shingles are counted.
COUNTS = 1 << 22
#: 64-bit words of a set's summary: the parity of the shingles that fall on each bit.
SUMMARY = 8
#: Cells of the filter that spares most texts a second look.
CELLS = 1 << 23
#: Pairs of documents per block of the final search.
BLOCK_PAIRS = 2000


def leading(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles a set must show so that no similar set is missed."""
    return n - -(-percent * n // 100) + (n > 0)


def signatures(text: Column | str, words: int, percent: int, commonness: np.ndarray) -> Column:
    """Size, fingerprint, summary and leading shingles of each text's set."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [_signature(p, words, percent, commonness) for p in slices(texts, TEXT_SLICE)]
            yield pa.concat_arrays(out) if out else _signature(texts, words, percent, commonness)

    return F.arrow_udf(rows, "n int, print1 long, print2 long, summary array<long>, detail binary, leads array<long>")(text)


def _signature(texts: pa.Array, words: int, percent: int, commonness: np.ndarray) -> pa.Array:
    hashes, n = shingle_sets(texts, words, commonness)
    first = np.cumsum(n) - n
    owner = np.repeat(np.arange(len(n)), n)
    sums = [np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)]
    some = n > 0
    if some.any():
        sums[0][some] = np.add.reduceat(mixed(hashes), first[some])
        sums[1][some] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5BD1E995)), first[some])
    bits = np.bincount(owner * (64 * SUMMARY) + (hashes >> np.uint64(20)).astype(np.int64) % (64 * SUMMARY), minlength=len(n) * 64 * SUMMARY) & 1
    summary = np.packbits(bits.astype(np.uint8)).view(np.int64)
    width = np.maximum(64 * SUMMARY, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    end = np.cumsum(width)
    at = (end - width)[owner] + ((hashes >> np.uint64(20)).astype(np.int64) & (width[owner] - 1))
    detail = np.packbits((np.bincount(at, minlength=int(width.sum())) & 1).astype(np.uint8))
    bounds = pa.py_buffer(np.concatenate([[0], end // 8]).astype(np.int32))
    details = pa.Array.from_buffers(pa.binary(), len(n), [None, bounds, pa.py_buffer(detail)])
    n_leads = leading(n, percent)
    leads = list_array(hashes[ragged(first, n_leads)].view(np.int64), n_leads)
    columns = [pa.array(n.astype(np.int32)), *(pa.array(s.view(np.int64)) for s in sums), list_array(summary, np.full(len(n), SUMMARY)), details, leads]
    return pa.StructArray.from_arrays(columns, ["n", "print1", "print2", "summary", "detail", "leads"])


def cell(doc_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(CELLS))


def cells_in_use(doc_ids: DataFrame) -> np.ndarray:
    """Which cells hold a ``doc_id``: a table of fixed size, however many documents there are."""
    at = cell("doc_id") + 1
    found = doc_ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    used = np.zeros(CELLS, bool)
    for part, bits in found.collect():
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        used[(part - 1) * len(own) : part * len(own)] = own
    return np.packbits(used)


def shingles_of(doc_id: str, text: str, words: int, used: np.ndarray) -> Column:
    """``all_shingles`` for the documents whose cell is in use, null for the others."""

    def rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        in_use = np.unpackbits(used).astype(bool)
        for cells, texts in batches:
            keep = in_use[cells.to_numpy()]
            picked = texts.filter(pa.array(keep))
            sets = [shingle_sets(p, words) for p in slices(picked, TEXT_SLICE)] or [shingle_sets(picked, words)]
            some = list_array(np.concatenate([h for h, _ in sets]).view(np.int64), np.concatenate([n for _, n in sets]))
            yield some.take(pa.array(np.cumsum(keep) - 1, mask=~keep))

    return F.arrow_udf(rows, "array<long>")(cell(doc_id), text)


def all_shingles(text: Column | str, words: int) -> Column:
    """The sorted set of shingle hashes of each text."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingle_sets(p, words) for p in slices(texts, TEXT_SLICE)] or [shingle_sets(texts, words)]
            yield list_array(np.concatenate([h for h, _ in sets]).view(np.int64), np.concatenate([n for _, n in sets]))

    return F.arrow_udf(rows, "array<long>")(text)


def shingle_commonness(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each cell are in all documents, on a logarithmic scale.

    It only decides the order of comparison, never the result.
    """

    def items(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch["text"], TEXT_SLICE):
            yield cell_of_hash(shingle_sets(texts, words)[0], COUNTS)

    return count_cells(docs.select("text"), COUNTS, items, lambda total: np.minimum(255, 6 * np.log2(1 + total)).astype(np.uint8))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and summaries of two sets allow the similarity; true for all similar pairs.

    Every bit in which the summaries differ stands for at least one shingle that only one
    of the sets has.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    apart = sum(F.bit_count(col(a, "summary")[i].bitwiseXOR(col(b, "summary")[i])) for i in range(SUMMARY))
    sizes = (100 * col(a, "n") >= percent * col(b, "n")) & (100 * col(b, "n") >= percent * col(a, "n"))
    return sizes & (apart * (100 + percent) <= (100 - percent) * (col(a, "n") + col(b, "n")))


def details_allow(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full-size summaries allow the similarity.

    These have about a bit per shingle, so they tell long texts apart as well.
    """

    def allowed(a: pa.Array, b: pa.Array, total: pa.Array) -> pa.Array:
        out = []
        for x, y, n in zip(a.to_pylist(), b.to_pylist(), total.to_pylist()):
            x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
            folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
            apart = int(np.bitwise_count(x ^ folded).sum())
            out.append(apart * (100 + percent) <= (100 - percent) * n)
        return pa.array(out, pa.bool_())

    details = sets.select("doc_id", "n", "detail")
    both = pairs.join(details.toDF("a", "n_a", "detail_a"), "a").join(details.toDF("b", "n_b", "detail_b"), "b")
    return both.where(F.arrow_udf(allowed, "boolean")("detail_a", "detail_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def search_block(index: list[tuple[int, np.ndarray]], queries: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links between query sets and indexed sets of one block, by DivideSkip.

    A query's inverted lists name the indexed sets that hold each of its shingles.  The
    longest lists are set aside; the short ones are merged, counting how often each set
    occurs.  Sets that can still reach the required overlap are looked up in the long
    lists by binary search.
    """
    sizes = np.array([len(s) for _, s in index])
    shingles = np.concatenate([s for _, s in index])
    owner = np.repeat(np.arange(len(index)), sizes)
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    links = []
    for a, query in queries:
        low, high = np.searchsorted(shingles, query, "left"), np.searchsorted(shingles, query, "right")
        held = high > low
        low, size = low[held], (high - low)[held]
        needed = -(-percent * (len(query) + sizes) // (100 + percent))  # overlap for each indexed set
        by_length = np.argsort(-size, kind="stable")
        aside = min(int(needed.min()) - 1, int(len(query) / (1 + np.log2(1 + size.max())))) if len(size) else 0
        long, short = by_length[:aside], by_length[aside:]
        count = np.bincount(owner[ragged(low[short], size[short])], minlength=len(index))
        hopeful = np.flatnonzero(count >= needed - len(long))
        hopeful = hopeful[(count[hopeful] > 0) | (len(long) > 0)]
        for k in long if len(hopeful) else ():
            members = owner[low[k] : low[k] + size[k]]
            at = np.minimum(np.searchsorted(members, hopeful), len(members) - 1)
            count[hopeful] += members[at] == hopeful
        links += [(a, index[i][0]) for i in hopeful[count[hopeful] >= needed[hopeful]] if index[i][0] != a]
    return links


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among blocks of documents that hold all given pairs (``a``, ``b``).

    ``sets`` names the text of each document that counts, by its hash.
    Pairs are dealt by ``b``, and those of a ``b`` with very many partners by both.
    """
    blocks = pairs.count() // BLOCK_PAIRS + 1
    busy = pairs.groupBy("b").count().where(F.col("count") > BLOCK_PAIRS).select("b", F.expr(f"count div {BLOCK_PAIRS} + 1").alias("parts"))
    pairs = pairs.join(busy, "b", "left")
    block = F.pmod(F.xxhash64("b", F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1)))), F.lit(blocks))
    roles = pairs.select(block.alias("block"), F.col("b").alias("doc_id"), F.lit(False).alias("is_query")).union(
        pairs.select(block, "a", F.lit(True))
    ).distinct()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingles_of("doc_id", "text", words, cells_in_use(roles)).alias("shingles"))
    rows = roles.join(sets.select("doc_id", "text_hash"), "doc_id").join(texts, ["doc_id", "text_hash"]).drop("text_hash")

    def search(table: pa.Table) -> pa.Table:
        sets = ([], [])
        for doc_id, is_query, shingles in zip(table["doc_id"].to_pylist(), table["is_query"].to_pylist(), table["shingles"]):
            sets[is_query].append((doc_id, shingles.values.to_numpy()))
        links = search_block(*sets, percent) if all(sets) else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("block").applyInArrow(search, "a long, b long")


def placed_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``similar_texts`` with ``text_hash``, the hash of their text."""
    with Staging(docs.sparkSession, "similar") as staging:
        docs = docs.select("doc_id", "text")
        signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signatures("text", words, percent, shingle_commonness(docs, words)).alias("s"))
        signed = staging.add(signed.select("doc_id", "text_hash", "s.*"), "signatures", keep=True)
        classes = signed.where("n > 0").groupBy("n", "print1", "print2").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        classes = classes.where("first.doc_id is not null").groupBy("first.doc_id").agg(F.min(F.struct("first.text_hash", "n", "print1", "print2")).alias("text"))
        classes = staging.add(classes.select(F.col("doc_id").alias("first"), "text.*"), "classes", keep=True)
        distinct = signed.join(classes.select(F.col("first").alias("doc_id"), "text_hash"), ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id"])
        leads = distinct.select("doc_id", F.explode("leads").alias("shingle"))
        lists = leads.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head < tail")
        lists = staging.add(leads.join(lists.select("shingle", "head"), "shingle"), "lists")
        sets = staging.add(distinct.select("doc_id", "text_hash", "n", "summary", "detail").join(lists.select("doc_id").distinct(), "doc_id", "left_semi"), "sets")

        heads = lists.where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
        near = (
            heads.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sets.alias("y"), (F.col("b") == F.col("y.doc_id")) & may_be_similar("x", "y", percent))
            .select("a", "b")
        )
        links = staging.add(confirmed(staging.add(details_allow(near, sets, percent), "near-heads"), sets, docs, words, percent), "head-links")
        joined = staging.add(components(links, staging, "head-stars"), "head-components")

        placed = lists.join(joined, F.col("doc_id") == F.col("node"), "left").select("shingle", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        mixed_lists = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component", True).alias("usual"))
        mixed_lists = mixed_lists.where("low < high").select("shingle", "usual")
        open_rows = staging.add(placed.join(mixed_lists, "shingle").join(sets.drop("detail", "text_hash"), "doc_id"), "open")
        # Two documents of a list's most frequent component are connected already.
        rest = open_rows.alias("x").where("component <> usual").join(
            open_rows.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & may_be_similar("x", "y", percent),
        )
        rest = rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
        more = staging.add(confirmed(staging.add(details_allow(rest, sets, percent), "near-rest"), sets, docs, words, percent), "rest-links")
        joined = staging.add(components(links.union(more), staging, "stars"), "components", keep=True)

    placed = classes.join(joined, F.col("first") == F.col("node"), "left")
    placed = placed.select("n", "print1", "print2", F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", "text_hash", "n", "print1", "print2").join(placed, ["n", "print1", "print2"], "left").select(
        "doc_id", "text_hash", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Words are runs of characters other than ASCII white space; the case of A to Z does not
    count.  A text with fewer than ``words`` words has one shingle, its whole sequence; one
    without words has none and is linked with nothing.  Documents are linked when the
    intersection of their sets is at least ``percent`` per cent of the union.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  There is one row per
    input row.  Rows that share a ``doc_id`` but not the text are placed each by its own text; of
    several such texts that no smaller id has, one is compared and the others have no links.  Rows
    with a null ``doc_id`` have none either.
    """
    return placed_texts(docs, words, percent).drop("text_hash")


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every component; all columns stay.

    Rows leave by id and text together, so a repeated id costs no other text.
    """
    copies = placed_texts(docs, words, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("copy_id"), "text_hash").distinct()
    copies = copies.toDF(*unused(docs, "copy_id", "copy_hash"))
    copy_id, copy_hash = (F.col(c) for c in copies.columns)
    return docs.join(copies, (F.col("doc_id") == copy_id) & F.xxhash64("text").eqNullSafe(copy_hash), "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)
