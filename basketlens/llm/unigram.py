"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word; dynamic
programming over the word's characters carries the best score so far and the number of
pieces on that path.  The segmentation is that of the tokenizers library's ``Unigram``
model behind its ``Metaspace`` pre-tokenizer: scores add up in double precision, and of
equal scores the path with the longest last piece wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import slices

#: Stands for a space, and opens every word.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose count a task remembers; it starts afresh beyond them.
REMEMBERED = 500_000


class UnigramVocabulary:
    """Pieces with scores, as (piece, score) pairs.

    With ``byte_fallback`` an unknown character counts one token for each of its UTF-8
    bytes; without it, neighbouring unknown characters count one token together.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        self.pieces = pieces
        self.byte_fallback = byte_fallback
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Pieces and scores of a sentencepiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in ids], any(map(model.is_byte, ids)))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score in self.pieces:
            if piece:
                found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found


class WordCounter:
    """Number of tokens per word; remembers the words it has met."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.vocabulary = vocabulary
        self.automaton = vocabulary.automaton()
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of one word that opens with ``SPACE``."""
        single, unknown = self.vocabulary.single, self.vocabulary.unknown
        best = [0.0] + [float("-inf")] * len(word)
        pieces = [0] * (len(word) + 1)
        if single.issuperset(word):
            for last, (length, score) in self.automaton.iter(word):
                start = last + 1 - length
                if (total := best[start] + score) > best[last + 1]:
                    best[last + 1] = total
                    pieces[last + 1] = pieces[start] + 1
            return pieces[-1]
        by_end: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.automaton.iter(word):
            by_end[last].append(match)
        ends_unknown = [False] * (len(word) + 1)
        for last, char in enumerate(word):
            end = last + 1
            for length, score in by_end[last]:
                if (total := best[end - length] + score) > best[end]:
                    best[end], pieces[end] = total, pieces[end - length] + 1
            if char not in single and (total := best[last] + unknown) > best[end]:
                best[end], ends_unknown[end] = total, True
                cost = len(char.encode()) if self.vocabulary.byte_fallback else int(not ends_unknown[last])
                pieces[end] = pieces[last] + cost
        return pieces[-1]

    def total(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null and empty texts."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]  # the text's own leading space opens its first word
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            for word in words:
                if word not in known:
                    known[word] = self.count(SPACE + word)
            return sum(map(known.__getitem__, words))


def token_count(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Number of tokens (``long``) of a text column; 0 for null and empty texts."""

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = WordCounter(vocabulary)
        for texts in batches:
            totals: list[int] = []
            for part in slices(texts):
                totals += map(counter.total, part.to_pylist())
                if len(counter.known) > REMEMBERED:
                    counter.known.clear()
            yield pa.array(totals, pa.int64())

    return F.arrow_udf(counts, "long")(text)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document under the 32k piece vocabulary: ``doc_id``, ``source``, ``n_tokens``.

    The figure that budgets a training run; every whole text counts.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = UnigramVocabulary.from_sentencepiece(os.path.join(folder, "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", "source", token_count("text", vocabulary).alias("n_tokens"))
