"""Token ids and decoded text equal those of the tokenizers library."""

import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from basketlens.llm import bpe
from basketlens.llm.arrow_text import slices

import pyarrow as pa

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts that stress how words are split and merged.
TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "Hello world, it's 12 o'clock!",
    " lead  double   triple \n next\t\ttab \n\n end ",
    "aaaaaaaaaaaaaaaaaaaaa aaaaaaa",
    "über señor ça 日本語 のテキスト 🎉🎉 x y　 z",
    "stop<|endoftext|>go <|endoftext|> on<|endoftext|>",
    "control \x00\x01\x1c\x1d \x85 ​ characters\r\n",
    "x" * 30_000,
    "the quick brown fox " * 3_000,
    "ab" * 5000 + " " * 5000 + "end",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_equals_library_through_spark(spark, codec, library):
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, N_Tokens string, extra int")
    rows = {r.doc_id: r for r in bpe.with_tokens(docs, codec).collect()}
    assert len(rows) == len(TEXTS) * 2
    for i, text in enumerate(TEXTS * 2):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == want, repr(text)[:60]
        assert rows[i].n_tokens == len(want) and rows[i].extra == 7
        assert rows[i].decoded_text == library.decode(want, skip_special_tokens=False) == (text or "")


def test_empty_table(spark, codec):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.with_tokens(docs, codec).count() == 0


def test_decode_of_odd_ids(spark, codec, library):
    rows = [([],), (None,), ([50256, 262],), ([99999999, 262, None],), ([447],), ([222, 262],)]
    got = [r[0] for r in spark.createDataFrame(rows, "ids array<int>").select(bpe.decode("ids", codec)).collect()]
    assert got[:4] == ["", None, "<|endoftext|> the", " the"]
    assert got[4:] == [library.decode(r[0], skip_special_tokens=False) for r in rows[4:]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\tab'sté1.,\x1c "), st.characters(exclude_categories=["Cs"]))), max_size=5))
def test_equals_library_on_any_text(codec, library, texts):
    got = bpe._Encoder(codec).encode(pa.array(texts, pa.string())).to_pylist()
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_slices_cover_all_rows():
    texts = pa.array(["a" * 10, None, "", "b" * 100, "c"]).slice(1)
    parts = list(slices(texts, 50))
    assert pa.concat_arrays(parts).to_pylist() == texts.to_pylist() and len(parts) == 3
