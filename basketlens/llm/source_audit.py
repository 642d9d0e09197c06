"""How far the sources of a corpus diverge in their words, per language.

Words are counted by sorting pointers to where they start.  Each shard of documents keeps
its text in one buffer; a multikey quicksort orders the word starts by the bytes that
follow, and runs of equal words give occurrences and documents per source at once.  Spark
adds up the shards' runs.  Smoothed shares of the words that a language keeps then tell
which sources differ most, and which words a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import Staging
from ..sources.tables import read_table
from .arrow_text import ragged, slices, text_bytes

#: Bytes that belong to words: ASCII letters, and every byte of a character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Text sorted at a time, and rows of the count table per comparison task.
SHARD_BYTES, BLOCK_ROWS = 4 << 20, 200_000
#: Cells of the word by source table compared at a time.
CELLS = 1 << 20
MIN_DOCS, TOP_TERMS, SCALE = 10, 10, 1000**3


def word_starts(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word; none reaches from one text into the next."""
    edge = np.zeros(len(flat) + 1, bool)
    inside = np.concatenate([[False], LETTER[flat], [False]])
    edge = inside[1:] != inside[:-1]
    cut = offsets[1:-1]
    both = cut[(cut > 0) & (cut < len(flat))]
    both = np.unique(both[inside[both] & inside[both + 1]])  # a word ends and another starts here
    bounds = np.sort(np.concatenate([np.flatnonzero(edge), both, both]))
    return bounds[::2], bounds[1::2] - bounds[::2]


def sort_words(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word pointers in the order of their words, and which of them begin a run of equal words.

    Multikey quicksort with eight bytes as one character: after each step only runs of
    several pointers whose words go on are sorted by the bytes that follow.  Equal words keep their order.
    """
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    first[:1] = True
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    at, run, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while len(at):
        mine = order[at]
        key = np.zeros(len(at), np.uint64)
        left = lengths[mine] - depth
        begin = np.minimum(starts[mine] + depth, len(flat))
        for i in range(8):
            key = (key << np.uint64(8)) | np.where(left > i, padded[begin + i], 0).astype(np.uint64)
        by = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[at], key = mine[by], key[by]
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        first[at[new]] = True
        which = np.cumsum(new) - 1
        goes_on = (left[by] >= 8) & (np.bincount(which)[which] > 1)
        at, run, depth = at[goes_on], which[goes_on], depth + 8
    return order, first


def count_words(texts: pa.Array, group: np.ndarray, n_groups: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, word, occurrences and documents for every word of every group of texts."""
    flat, offsets = text_bytes(texts)
    flat = LOWER[flat]
    starts, lengths = word_starts(flat, offsets)
    order, first = sort_words(flat, starts, lengths)
    doc = (np.searchsorted(offsets, starts, "right") - 1)[order]
    heads = order[first]
    words = flat[ragged(starts[heads], lengths[heads])]
    ends = pa.py_buffer(np.concatenate([[0], np.cumsum(lengths[heads])]).astype(np.int32))
    words = pa.Array.from_buffers(pa.string(), len(heads), [None, ends, pa.py_buffer(words)])
    pair = (np.cumsum(first) - 1) * n_groups + group[doc]
    by = np.argsort(pair, kind="stable")
    pair, doc = pair[by], doc[by]
    new = np.ones(len(pair), bool)
    new[1:] = pair[1:] != pair[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new)
    docs = np.add.reduceat(new_doc.astype(np.int64), at) if len(at) else at
    return pair[at] % n_groups, words.take(pa.array(pair[at] // n_groups)), np.diff(np.append(at, len(pair))), docs


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` of every word, from whole texts."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([f"{a}\0{b}" for a, b in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], pa.string())
            code, row = names.dictionary_encode(), 0
            known = code.dictionary.to_pylist()
            lang, source = (pa.array([name.split("\0", 1)[i] for name in known], pa.string()) for i in (0, 1))
            for texts in slices(batch["text"], SHARD_BYTES):
                group = code.indices.to_numpy()[row : row + len(texts)]
                row += len(texts)
                own, words, count, n_docs = count_words(texts, group, len(known))
                own = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [lang.take(own), source.take(own), words, pa.array(count, pa.int64()), pa.array(n_docs, pa.int64())],
                    ["lang", "source", "term", "count", "docs"],
                )

    found = docs.select("lang", "source", "text").mapInArrow(shards, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * part / whole)`` for ``part <= whole < 9e15``, by long division in integers."""
    out = np.zeros(np.broadcast(part, whole).shape, np.int64)
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digits
    return 1 + out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(key: tuple[pa.Scalar, ...], counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of all pairs of a language's sources over one block of words, and each source's foremost words."""
    groups = groups.sort_by("source")
    sources, size = groups["source"].to_pylist(), groups["size"].to_numpy()
    kept = int(groups["kept"][0].as_py())
    terms = pc.unique(counts["term"]).sort()
    row = pc.index_in(counts["term"], terms).to_numpy()
    column = pc.index_in(counts["source"], groups["source"].combine_chunks()).to_numpy()
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    best: list[list[tuple[int, int]]] = [[] for _ in sources]
    step = max(1, CELLS // len(sources))
    by = np.argsort(row, kind="stable")
    for start in range(0, len(terms), step):
        some = by[np.searchsorted(row[by], start) : np.searchsorted(row[by], start + step)]
        table = np.zeros((min(step, len(terms) - start), len(sources)), np.int64)
        table[row[some] - start, column[some]] = counts["count"].to_numpy()[some]
        p = share(table + 2, size + 2 * kept)
        q = share(table.sum(1) + 2, size.sum() + 2 * kept)
        for i in range(len(sources)):
            pairs[i] += divergence(p, p[:, i : i + 1]).sum(0)
            more = np.flatnonzero((table[:, i] > 0) & (p[:, i] > q))
            value = divergence(p[more, i], q[more])
            best[i] += [(-int(value[k]), start + int(more[k])) for k in np.lexsort((more, -value))[:TOP_TERMS]]
    rows = [(sources[i], "pair", sources[j], int(pairs[i, j])) for i in range(len(sources)) for j in range(len(sources)) if i != j]
    rows += [(sources[i], "term", terms[at].as_py(), -value) for i, own in enumerate(best) for value, at in sorted(own)[:TOP_TERMS]]
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    table = [pa.array([key[0].as_py()] * len(rows), pa.string()), *(pa.array(c, kind) for c, kind in zip(columns, kinds))]
    return pa.table(table, ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Divergence between sources: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Words are runs of letters and of characters beyond ASCII; the case of A to Z does not
    count.  A language keeps the words that at least ``min_docs`` of its documents hold.
    A source's share of a word is smoothed by 2 occurrences, in parts of 1e9.  Rows of part
    ``pair`` compare a source with each other one of its language, over all kept words; rows
    of part ``term`` name up to ten words that the source uses more than its language.  The
    largest ``value`` has rank 1, equal ones go by ``item``.  Null ``text``, ``lang`` and ``source`` count
    as empty; a source without words still has its pairs.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    with Staging(docs.sparkSession, "divergence") as staging:
        counts = staging.add(word_counts(docs), "counts")
        word = Window.partitionBy("lang", "term")
        kept = counts.withColumn("held", F.sum("docs").over(word)).withColumn("first", F.min("source").over(word))
        kept = staging.add(kept.where(F.col("held") >= min_docs).drop("held", "docs"), "kept")
        sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"), F.count_if(F.col("source") == F.col("first")).alias("words"))
        groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0)
        groups = groups.withColumn("kept", F.sum("words").over(Window.partitionBy("lang")))
        blocks = kept.count() // BLOCK_ROWS + 1
        left = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
        right = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        parts = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block"))
        parts = parts.applyInArrow(compare_sources, "lang string, source string, part string, item string, value long")
        found = staging.add(parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "found", keep=True)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents diverge, per language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
