"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over a fixed-length window of bytes, keeps
each filter's largest response and turns those into language probabilities.  A filter
is a table of one weight per offset and byte value, so applying it is a table lookup.
It is trained in numpy on the Spark driver from a bounded sample of labelled documents,
and applied to every window of every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .names import unused
from .arrow_text import slices, text_bytes

#: Prediction for texts without any letter.
UNDETERMINED = "und"
WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Documents per language, and windows of each, that training uses at most (in expectation).
DOCS_PER_LANGUAGE = 500
WINDOWS_PER_DOC = 4
#: Windows handled at once, so that responses stay in the processor's cache.
BLOCK = 16


def folded_bytes() -> np.ndarray:
    """Byte table that ignores ASCII case and the value of digits."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.filter_bias = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
        self.weights = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of a width at each position: (windows, positions, filters)."""
        table, n = self.filters[width], windows.shape[1] - width + 1
        total = table[0].take(windows[:, :n], axis=0)
        for offset in range(1, width):
            total += table[offset].take(windows[:, offset : offset + n], axis=0)
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), BLOCK):
            block = windows[start : start + BLOCK]
            pooled = [_largest(self.responses(block, w)) + self.filter_bias[w] for w in WIDTHS]
            out[start : start + BLOCK] = _softmax(np.maximum(np.hstack(pooled), 0) @ self.weights + self.bias)
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; ``labels`` are indices into ``languages``."""
        draw = np.random.default_rng(11)
        parts = [*self.filters.values(), *self.filter_bias.values(), self.weights, self.bias]
        mean, spread, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                step += 1
                for p, g, m, v in zip(parts, self._gradients(windows[rows], labels[rows]), mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        n = len(windows)
        where, pooled = {}, []
        for width in WIDTHS:
            response = self.responses(windows, width)
            where[width] = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, where[width][:, None], axis=1)[:, 0] + self.filter_bias[width])
        hidden = np.hstack(pooled)
        active = np.maximum(hidden, 0)
        error = _softmax(active @ self.weights + self.bias)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ self.weights.T) * (hidden > 0)
        filters, biases = [], []
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            gradient = np.zeros_like(self.filters[width])
            for offset in range(width):  # only the position that won the pooling learns
                byte = np.take_along_axis(windows, where[width] + offset, axis=1)
                np.add.at(gradient[offset], (byte, np.arange(FILTERS)), own)
            filters.append(gradient)
            biases.append(own.sum(0))
        return [*filters, *biases, active.T @ error, error.sum(0)]


def _largest(response: np.ndarray) -> np.ndarray:
    """Largest response over the positions, by halving."""
    while response.shape[1] > 1:
        half = response.shape[1] // 2
        top = np.maximum(response[:, :half], response[:, half : 2 * half])
        if response.shape[1] % 2:
            np.maximum(top[:, :1], response[:, -1:], out=top[:, :1])
        response = top
    return response[:, 0]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded at a text's end, with owner row and bytes in use."""
    flat, offsets = text_bytes(texts)
    size = np.diff(offsets)
    n_windows = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), n_windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    start = offsets[owner] + nth * WINDOW
    used = np.minimum(size[owner] - nth * WINDOW, WINDOW)
    padded = np.concatenate([folded_bytes()[flat], np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    windows[np.arange(WINDOW) >= used[:, None]] = 0
    return windows, owner, used


def is_held_out(doc_id: Column | str) -> Column:
    """The fifth of documents, by CRC-32 of the id's digits, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit_network(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a sample of labelled documents that are not held out; None without any label.

    The sample takes about ``docs_per_language`` documents of every language, chosen by
    a hash of the id, and windows from anywhere in their texts.  Only the sampled
    windows reach the Spark driver.
    """
    usable = docs.where(~is_held_out("doc_id") & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, docs_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    starts = F.transform(
        F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOC)),
        lambda k: F.pmod(F.xxhash64("doc_id", k), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1,
    )
    sample = (
        usable.where((draw < share[F.col("lang")]) & has_letter("text"))
        .select("doc_id", "lang", F.explode(F.array_distinct(F.transform(starts, lambda s: F.substring("text", s, F.lit(WINDOW))))).alias("part"))
        .collect()
    )
    if not sample:
        return None
    sample.sort(key=lambda r: (r.doc_id, r.part))
    languages = sorted({r.lang for r in sample})
    pick = np.random.default_rng(3)
    parts = [r.part for r in sample] + [_piece(r.part, pick) for r in sample]  # short texts occur as well
    windows, owner, _ = byte_windows(pa.array(parts))
    first = np.unique(owner, return_index=True)[1]
    labels = np.array([languages.index(r.lang) for r in sample] * 2)
    network = ByteNetwork(languages)
    network.fit(windows[first], labels[owner[first]])
    return network


def _piece(text: str, pick: np.random.Generator) -> str:
    length = int(pick.integers(10, 120))
    start = int(pick.integers(0, max(1, len(text) - length)))
    return text[start : start + length]


def predict(text: Column | str, network: ByteNetwork) -> Column:
    """Struct of ``lang`` and ``score``: the mean of the window probabilities, weighted by length."""

    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(network.languages, pa.string())
        for texts in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in slices(texts):
                windows, owner, used = byte_windows(part)
                chance = network.probabilities(windows) * used[:, None]
                total = np.stack([np.bincount(owner, c, len(part)) for c in chance.T], axis=1)
                best.append(total.argmax(axis=1))
                score.append(total.max(axis=1) / np.maximum(np.bincount(owner, used, len(part)), 1))
            columns = [names.take(pa.array(np.concatenate(best))), pa.array(np.minimum(np.concatenate(score), 1.0))]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    return F.arrow_udf(languages, "lang string, score double")(text)


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Documents with ``lang_pred`` and ``score`` from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every text
    when there was nothing to learn from.  Input columns of these names are replaced.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = F.when(has_letter("text"), predict("text", network))
    (name,) = unused(docs, "found")
    return docs.withColumn(name, found).withColumns(
        {"lang_pred": F.coalesce(F.col(name)["lang"], F.lit(UNDETERMINED)), "score": F.coalesce(F.col(name)["score"], F.lit(0.0))}
    ).drop(name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = with_language(docs.select("doc_id", "text"), fit_network(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
