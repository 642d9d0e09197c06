"""Widespread lines go, once-per-corpus content stays; equal to exact counting in SQL."""

import pytest

from basketlens.llm import repeated_lines

from .duck import rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_exact_counts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = repeated_lines.documents_without_boilerplate(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows(data_dir, repeated_lines.DOCUMENTS_WITHOUT_BOILERPLATE_SQL), key=repr)
    assert sum(r.lines_removed > 0 for r in got) > 10


def test_spread_counts_sites_and_keeps_first(spark):
    # Made-up documents: one line on three sites, one repeated by a single site.
    docs = [
        (1, "shared\nown one\n\n", "a", 5),
        (2, "shared \nlocal", "b", 5),
        (3, "shared\nlocal\nlocal", "b", 5),
        (4, " shared", "c", 5),
        (5, None, "c", 5),
        (6, "", None, 5),
        (7, "shared\nown seven", None, 5),
        (7, "shared\nown seven", None, 5),
        (None, "tail\nshared", "a", 5),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lines_removed long")
    got = repeated_lines.remove_boilerplate(table, min_sites=3)
    assert got.columns == ["doc_id", "text", "source", "lines_removed"]
    assert sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in got.collect()), key=repr) == sorted(
        [(1, "shared\nown one\n\n", 0), (2, "local", 1), (3, "local\nlocal", 1), (4, "", 1), (5, None, 0), (6, "", 0),
         (7, "own seven", 1), (7, "own seven", 1), (0, "tail", 1)], key=repr)
    assert repeated_lines.remove_boilerplate(table.limit(0)).count() == 0


def test_exact_count_near_the_threshold(spark):
    table = spark.createDataFrame(
        [(i, f"on {n} sites", f"site{i}") for n in (95, 99, 100, 101, 105) for i in range(n)], "doc_id long, text string, source string"
    )
    got = repeated_lines.remove_boilerplate(table, min_sites=100).where("text = ''").count()
    assert got == 99 + 100 + 104


def test_only_spark_functions(spark, sf001):
    plan = repeated_lines.documents_without_boilerplate(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
