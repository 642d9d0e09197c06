"""Byte-level BPE: texts to token ids and back.

``BytePairCodec`` reads a public tokenizer file (the JSON format of the tokenizers
library) on the Spark driver and travels to the tasks with the function that uses it.
Texts are cut at spaces into chunks that no token crosses.  A chunk seen before in the
task is looked up; new ones are merged together: their symbols lie in one flat numpy
array, and each round joins the lowest-ranked pair of every word, found by binary
search over the sorted pair keys.  Whole texts are encoded; nothing is truncated.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import list_array, ragged, slices

#: How byte-level BPE splits a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks that a task remembers; it starts afresh beyond them.
REMEMBERED = 500_000
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes like the tokenizers library, without adding special tokens.

    Strings of added tokens (such as an end-of-text mark) that occur in a text become
    their own ids, as that library does by default.
    """

    def __init__(self, tokenizer_json: str):
        with open(tokenizer_json, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split != split | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError(f"{tokenizer_json} is not a byte-level BPE tokenizer without prefix space")
        vocab, symbols = model["vocab"], byte_symbols()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.added.values()])
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for content, i in self.added.items():
            self.pieces[i] = content.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.key_type = np.uint32 if self.size < 1 << 16 else np.int64  # the narrower, the faster the search
        self.keys, self.ranks = keys[order].astype(self.key_type), order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.flatnonzero(lengths)
        size = lengths[owner]
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            starts = np.cumsum(size) - size
            pairs = np.zeros(len(symbols), self.key_type)
            pairs[:-1] = symbols[:-1] * self.size + symbols[1:]
            found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.where(self.keys[found] == pairs, self.ranks[found], NO_RANK)
            rank[starts + size - 1] = NO_RANK  # a word's last symbol has no right neighbour
            best = np.minimum.reduceat(rank, starts)
            over = best == NO_RANK
            if over.any():
                stays = np.repeat(~over, size)
                done.append((owner[over], size[over], symbols[~stays]))
                symbols, rank, found = symbols[stays], rank[stays], found[stays]
                owner, size, best = owner[~over], size[~over], best[~over]
                if not len(owner):
                    break
            left = np.flatnonzero(rank == np.repeat(best, size))
            left = left[_every_second(left)]
            word = np.searchsorted(np.cumsum(size), left, side="right")
            symbols[left] = self.merged[found[left]]
            symbols = np.delete(symbols, left + 1)
            size = size - np.bincount(word, minlength=len(size))
        counts = np.zeros(len(words), np.int64)
        if not done:
            return np.zeros(0, np.int32), counts
        owner, size = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done]).astype(np.int32)
        counts[owner] = size
        order = np.argsort(owner, kind="stable")
        return flat[ragged((np.cumsum(size) - size)[order], size[order])], counts

    def decode(self, ids: list[int]) -> str:
        """Text of these ids, special tokens included; ids outside the vocabulary give nothing."""
        size, pieces = self.size, self.pieces
        try:
            data = b"".join(map(pieces.__getitem__, ids))
        except (IndexError, TypeError):
            data = b"".join(pieces[i] for i in ids if i is not None and i < size)
        return data.decode("utf-8", "replace")


def _every_second(left: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (``a a a``), keep the first, third and so on."""
    new_run = np.ones(len(left), bool)
    new_run[1:] = np.diff(left) != 1
    first = np.flatnonzero(new_run)
    in_run = np.arange(len(left)) - np.repeat(first, np.diff(np.append(first, len(left))))
    return in_run % 2 == 0


class _Encoder:
    """Ids of the chunks met so far in one task.

    A string key stands for a space and that string, a one-element tuple for exactly
    its text, and a two-element tuple for an added token.
    """

    def __init__(self, codec: BytePairCodec):
        self.codec = codec
        self.words = regex.compile(WORDS)
        self.before_word = regex.compile(r"(?= \S)")
        self.space_run = regex.compile(r" (?=\s|\Z)")
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(codec.added, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.index: dict = {(content, "added"): i for i, content in enumerate(self.codec.added)}
        self.flat = [np.array(list(self.codec.added.values()), np.int32)]
        self.lengths = [np.ones(len(self.codec.added), np.int64)]

    def chunks(self, text: str) -> list:
        if self.codec.added and any(content in text for content in self.codec.added):
            parts = self.special.split(text)
            return [k for i, p in enumerate(parts) for k in ([(p, "added")] if i % 2 else self.plain_chunks(p))]
        return self.plain_chunks(text)

    def plain_chunks(self, text: str) -> list:
        if self.space_run.search(text):  # a space before white space may belong to a longer token
            return [c[1:] if c[:1] == " " and c[1:2].strip() else (c,) for c in self.before_word.split(text)]
        chunks = text.split(" ")
        chunks[0] = (chunks[0],)
        return chunks

    def learn(self, chunks: list) -> None:
        words = [self.words.findall(c[0] if isinstance(c, tuple) else " " + c) for c in chunks]
        n_words = np.array([len(own) for own in words], np.int64)
        distinct: dict[str, int] = {}
        code = np.fromiter((distinct.setdefault(w, len(distinct)) for own in words for w in own), np.int64, n_words.sum())
        flat, counts = self.codec.merge([w.encode() for w in distinct])
        flat = flat[ragged((np.cumsum(counts) - counts)[code], counts[code])]
        ends = np.concatenate([[0], np.cumsum(counts[code])])[np.concatenate([[0], np.cumsum(n_words)])]
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks))))
        self.flat.append(flat)
        self.lengths.append(np.diff(ends))

    def encode(self, texts: pa.Array) -> pa.Array:
        rows = [self.chunks(t) for t in texts.fill_null("").to_pylist()]
        if len(self.index) > REMEMBERED:
            self.forget()
        if new := list(dict.fromkeys(c for row in rows for c in row if c not in self.index)):
            self.learn(new)
        self.flat, self.lengths = [np.concatenate(self.flat)], [np.concatenate(self.lengths)]
        flat, lengths = self.flat[0], self.lengths[0]
        starts = np.cumsum(lengths) - lengths
        n_chunks = np.array([len(r) for r in rows], np.int64)
        codes = np.fromiter((i for row in rows for i in map(self.index.__getitem__, row)), np.int64, n_chunks.sum())
        size = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(n_chunks)])]
        return list_array(flat[ragged(starts[codes], size)], np.diff(ends))


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have no ids."""

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(codec)
        for texts in batches:
            parts = [encoder.encode(part) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Text of a column of token ids; null arrays give null, ids outside the vocabulary nothing."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array((None if not r.is_valid else codec.decode(r.values.to_pylist()) for r in rows), pa.string())

    return F.arrow_udf(texts, "string")(ids)


def with_tokens(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Documents with ``token_ids``, ``n_tokens`` and ``decoded_text``.

    A null text counts as empty: no ids, 0 tokens, empty decoded text.  Columns of the
    input that already have one of these names are replaced; all others stay.
    """
    ids = docs.withColumn("token_ids", encode(F.coalesce(F.col(text), F.lit("")), codec))
    return ids.withColumns({"n_tokens": F.size("token_ids").cast("long"), "decoded_text": decode("token_ids", codec)})


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document through the 50k byte-level vocabulary.

    Per document: ``doc_id``, number of tokens, SHA-256 of the comma-joined ids and of
    the decoded text, to compare tokenised corpora without storing them.
    """
    codec = BytePairCodec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = with_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), codec)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )
