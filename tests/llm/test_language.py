"""Held-out accuracy on the sample documents, and defined results for odd rows."""

import zlib

from pyspark.sql import functions as F

from basketlens.llm import language


def test_held_out_accuracy(spark, sf001):
    rows = language.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = rows.join(truth, "doc_id").collect()
    assert len(got) == truth.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    judged = [r for r in got if r.held_out and r.lang is not None and r.lang_pred != "und"]
    assert len(judged) > 100
    assert sum(r.lang == r.lang_pred for r in judged) / len(judged) > 0.96
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark, odd):
    got = language.document_languages(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert got.where(F.col("lang_pred").isNull() | F.col("score").isNull()).count() == 0


def test_texts_without_letters_and_clashing_columns(spark):
    # Made-up texts in two invented languages.
    words = {"xx": "aba caba daba ", "yy": "zuz yuz wuz "}
    rows = [(i, words[k] * (1 + i % 50), k, 0) for i, k in enumerate(["xx", "yy"] * 100)]
    rows += [(1000, None, "xx", 0), (1001, "", "xx", 0), (1002, "12 34 !?", "xx", 0), (1003, "zuz", None, 0), (1004, "aba " * 50_000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in language.with_language(docs, language.fit_network(docs)).collect()}
    assert len(got) == len(rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "yy" and got[1004].lang_pred == "xx" and got[5].lang == "yy"
    assert sum(got[i].lang_pred == got[i].lang for i in range(200)) >= 198


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.fit_network(docs) is None
    assert [r.lang_pred for r in language.with_language(docs, None).collect()] == ["und", "und"]
    assert language.fit_network(docs.limit(0)) is None
