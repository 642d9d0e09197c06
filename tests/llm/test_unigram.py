"""Counts equal the number of tokens that the tokenizers library's Unigram model gives."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from basketlens.llm.unigram import SPACE, UnigramVocabulary, WordCounter, token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: null, empty, spaces, unknown characters, long words.
TEXTS = [None, "", " ", "  a", "a", "Hello world", "double  space ", "▁literal▁mark", "line\nbreak\tand tab",
         "日本語テキスト 🎉🎉🎉 ∰∰", "x" * 5000, "the quick brown fox " * 2000, "<0x0A> <s> </s> <unk>"]


def library(vocabulary: UnigramVocabulary) -> Tokenizer:
    unigram = models.Unigram(vocabulary.pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    tokenizer = Tokenizer(unigram)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(SPACE, "always", True)
    return tokenizer


def test_public_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(MODEL)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, n long")
    got = {r.doc_id: r.n for r in docs.withColumn("n", token_count("text", vocabulary)).collect()}
    same = library(vocabulary)
    assert [got[i] for i in range(len(TEXTS) * 2)] == [len(same.encode(t or "").ids) for t in TEXTS * 2]
    assert docs.limit(0).withColumn("n", token_count("text", vocabulary)).count() == 0


@pytest.mark.parametrize("fallback", [False, True])
def test_ties_and_unknown_characters(fallback):
    pick = random.Random(5)
    for _ in range(150):
        pieces = {"<unk>": 0.0} | {f"<0x{b:02X}>": -9.0 for b in range(256) if fallback}
        for _ in range(pick.randint(2, 25)):
            pieces["".join(pick.choices("▁abcé", k=pick.randint(1, 4)))] = -float(pick.randint(1, 4))
        vocabulary = UnigramVocabulary(list(pieces.items()), fallback)
        same, counter = library(vocabulary), WordCounter(vocabulary)
        for _ in range(20):
            text = "".join(pick.choices(" aabbccéx", k=pick.randint(1, 14)))
            assert counter.total(text) == len(same.encode(text).ids), (text, pieces)
