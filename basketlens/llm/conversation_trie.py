"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Every conversation is a path of turns from a common root, and conversations with equal
first turns share the nodes up there.  A node is known by two 64-bit digests of its prefix.

Most prefixes belong to one conversation only.  A count-min sketch of all digests finds
them: where it counts one, the prefix is proven single, and its node is put out where it is
read.  Only prefixes that may be shared are shuffled and grouped exactly.  The sketch has a
fixed largest size; when it is too full, more prefixes are grouped and the result is the same.

Figures over subtrees need no walk through the tree.  A node belongs to its smallest
conversation, and a conversation owns all nodes of its path from some depth on (its
"seat").  What a subtree holds is thus a sum over the conversations that pass its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Staging
from .sketch import count_cells
from .skew import look_up

WORD = r"[^\x20\x09-\x0D]+"
PREFIX, BEFORE = ["prefix1", "prefix2"], ["before1", "before2"]
#: Cells of each of the sketch's two rows: per prefix, and bounds.
CELLS_PER_PREFIX, FEWEST_CELLS, MOST_CELLS = 8, 1 << 16, 1 << 25
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root included.

    ``after`` counts the words from this turn to the end, ``length`` the conversation's turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *(F.xxhash64(F.lit(i), role, text).alias(f"own{i}") for i in (1, 2)),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    every = Window.partitionBy("conv_id")
    order = every.orderBy("turn", "own1", "own2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = own.withColumn("depth", F.row_number().over(order).cast("long"))
    step = {i: F.xxhash64(F.lit(i), "depth", f"own{i}") for i in (1, 2)}
    rows = rows.select(
        "conv_id", "depth", *(F.bit_xor(step[i]).over(so_far).alias(f"prefix{i}") for i in (1, 2)), *(step[i].alias(f"step{i}") for i in (1, 2)),
        (F.sum("words").over(every) - F.sum("words").over(so_far) + F.col("words")).alias("after"), F.count("*").over(every).alias("length"),
    )
    rows = rows.select(
        "conv_id", "depth", *PREFIX, *(F.col(f"prefix{i}").bitwiseXOR(F.col(f"step{i}")).alias(f"before{i}") for i in (1, 2)), "after", "length"
    )
    nothing = F.lit(0).cast("long")
    roots = own.select("conv_id", "words", F.lit(1).cast("long").alias("turns")).union(
        conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), nothing, nothing)
    )
    roots = roots.groupBy("conv_id").agg(F.sum("words").alias("after"), F.sum("turns").alias("length"))
    return rows.union(roots.select("conv_id", *(nothing.alias(c) for c in ("depth", *PREFIX, *BEFORE)), "after", "length"))


def shared_cells(rows: DataFrame) -> np.ndarray:
    """Which cells of the sketch count more than one prefix, as packed bits of its two rows."""
    wanted = max(FEWEST_CELLS, CELLS_PER_PREFIX * rows.count())
    cells = min(MOST_CELLS, 1 << int(wanted - 1).bit_length())

    def items(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for i in (0, 1):
            yield (batch[i].to_numpy() & (cells - 1)) + i * cells

    return count_cells(rows.select(*PREFIX), 2 * cells, items, lambda total: np.packbits(total > 1)).reshape(2, -1)


def may_be_shared(digests: list[str], shared: np.ndarray) -> Column:
    """False only for prefixes that exactly one conversation has."""

    def rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            out = np.ones(len(pair[0]), bool)
            for bits, digest in zip(shared, pair):
                at = digest.to_numpy() & (8 * len(bits) - 1)
                out &= (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
            yield pa.array(out)

    return F.arrow_udf(rows, "boolean")(*digests)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids of every prefix, read as a stream."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            one, two, ids = (batch[i].to_numpy() for i in range(3))
            cuts = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            done = []
            for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
                text = ",".join(map(str, ids[start:stop].tolist())).encode()
                if (one[start], two[start]) == now:
                    digest.update(b"," + text)
                    continue
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (one[start], two[start]), hashlib.sha256(text)
            yield table(done)
        if now:
            yield table([(*now, digest.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*PREFIX, "ends_sha256"])

    ordered = ends.select(*PREFIX, "conv_id").repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv_id")
    return ordered.mapInArrow(rows, "prefix1 long, prefix2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns; the root is the empty one.
    ``conv_id`` is its smallest conversation, ``parent_conv_id`` that of its parent (root:
    null), ``depth`` its number of turns.  ``n_convs`` counts the conversations that start so,
    ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless nodes of its subtree.
    ``saved_tokens`` is what storing the subtree's turns once saves, in words.
    ``ends_sha256`` is the digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, and equal ones by their content's digest.  Null
    roles and texts count as empty.  Rows without ``conv_id`` are left out.  ``conversations`` may
    name conversations that have no turns.  Without any conversation there is no root.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations
    with Staging(turns.sparkSession, "trie") as staging:
        rows = staging.add(prefixes(turns, conversations), "prefixes")
        shared = shared_cells(rows)
        marked = rows.select("*", may_be_shared(PREFIX, shared).alias("open"), may_be_shared(BEFORE, shared).alias("open_before"))
        marked = staging.add(marked.withColumn("open_before", F.col("open_before") & (F.col("depth") > 0)), "marked", keep=True)
        single, open_rows = marked.where(~F.col("open")), marked.where("open")
        ends = F.col("length") == F.col("depth")

        nodes = open_rows.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min(F.struct("conv_id", "after"))["after"].alias("after"),
            (F.max("length") == F.min("depth")).alias("leaf"),
        )
        nodes = staging.add(nodes, "nodes")
        own = single.where(F.col("open_before") | (F.col("depth") == 0) | ends).select("conv_id", "depth", "after", ends.alias("leaf"))
        seats = nodes.select("conv_id", "depth", "after", "leaf").union(own)
        seats = seats.groupBy("conv_id").agg(F.min(F.struct("depth", "after")).alias("seat"), F.max("leaf").alias("leaf"))

        one = lambda condition: F.count_if(condition).alias
        passing = open_rows.join(seats, "conv_id", "left")
        totals = passing.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *(F.min(c).alias(c) for c in BEFORE), F.count("*").alias("n_convs"),
            one((F.col("length") > F.col("depth")) & (F.col("seat.depth") <= F.col("depth") + 1))("n_children"), one("leaf")("n_leaves"),
            F.sum(F.when(F.col("seat.depth") <= F.col("depth"), 0).otherwise(F.col("after") - F.coalesce("seat.after", F.lit(0)))).alias("saved_tokens"),
        )
        totals = totals.join(digests_of_ends(open_rows.where(ends)), PREFIX, "left").drop(*PREFIX)
        figures = [
            "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), F.when(ends, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"), F.when(ends, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).alias("ends_sha256"),
        ]
        asking = totals.unionByName(single.where("open_before").select(*BEFORE, *figures))
        parents = nodes.select(F.col("prefix1").alias("before1"), F.col("prefix2").alias("before2"), F.col("conv_id").alias("parent_conv_id"))
        # A prefix that was grouped for nothing may follow a proven single one.
        parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
        placed = staging.add(look_up(asking, parents, BEFORE, "conv_id").withColumn("parent_conv_id", parent).drop(*BEFORE), "placed", keep=True)
    tails = single.where(~F.col("open_before")).select(*figures, F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"))
    return placed.unionByName(tails).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
