"""Recall on edited passages against brute force, exact distances, odd rows."""

import random

import numpy as np

from basketlens.llm import leaked_passages as lp


def invented(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices("etaoinshrdlué", k=pick.randint(2, 9))) for _ in range(n))


def edited(pick: random.Random, text: str, share: float) -> str:
    out = list(text)
    for _ in range(int(share * len(text))):
        i = pick.randrange(len(out))
        out[i : i + 1] = pick.choice(([], [pick.choice("abcxyz ")], [out[i], pick.choice("abcxyz")]))
    return "".join(out)


def plain_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def test_distance_equals_plain_table():
    pick = random.Random(2)
    for _ in range(60):
        item, text = invented(pick, pick.randint(1, 8)), invented(pick, pick.randint(1, 12))
        if pick.random() < 0.5:
            text += edited(pick, item, 0.3)
        assert lp.Item(1, item).closest(text)[0] == plain_distance(item, text)


def test_recall_on_edited_passages(spark):
    pick = random.Random(8)
    items = [(i, invented(pick, pick.randint(20, 60))) for i in range(60)]
    docs, want = [], set()
    for doc_id in range(600):
        i, text = pick.choice(items)
        share = pick.choice((0, 0.02, 0.05, 0.1))
        body = edited(pick, text.upper() if pick.random() < 0.2 else text, share)
        if doc_id % 3:
            docs.append((doc_id, invented(pick, 200)))
        else:
            docs.append((doc_id, f"{invented(pick, pick.randint(0, 99))}\n{body}\n{invented(pick, pick.randint(0, 99))}"))
            want.add((doc_id, i))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = lp.find_leaks(table, benchmark).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    assert got <= want and len(got) >= 0.97 * len(want)
    texts, by_id = dict(docs), dict(items)
    for r in rows:
        stretch = texts[r.doc_id][max(0, r.start - 99) : r.start + r.length]
        stretch = "".join(c.lower() if c.isascii() else c for c in stretch).replace("\n", " ")
        assert plain_distance(by_id[r.item_id], stretch) == r.edits
    clean = lp.without_leaks(table, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in got}


def test_exact_passages_of_the_sample(spark, sf001):
    got = {(r.doc_id, r.item_id) for r in lp.leaked_benchmark_items(spark, sf001).collect()}
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    exact = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    assert exact and exact <= got


def test_odd_rows(spark, odd):
    assert lp.leaked_benchmark_items(spark, odd).count() > 0
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "x", 0), (4, "é" * 40_000, 0)], "doc_id long, text string, edits int")
    some = spark.createDataFrame([(1, None), (2, "short"), (3, "é" * 50), (3, "é" * 50)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in lp.find_leaks(docs, some).collect()} == {(4, 3, 0)}
    assert lp.find_leaks(docs, some.limit(0)).count() == 0 and lp.without_leaks(docs, some.limit(0)).count() == 4
    assert lp.find_leaks(docs.limit(0), some).count() == 0


def test_scripts_without_spaces(spark):
    """Invented text of Chinese characters, with the item in the middle of a paragraph."""
    pick = random.Random(3)
    text = lambda n: "".join(chr(pick.randrange(0x4E00, 0x5E00)) for _ in range(n))
    items = [(i, text(60)) for i in range(20)]
    docs = [(i, text(101 + i) + (item if i % 2 else edited(pick, item, 0.1)) + text(150)) for i, item in items]
    found = lp.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_short_items_and_text_starts(spark):
    pick = random.Random(6)
    items = [(i, invented(pick, 20)[: 33 + i % 15] + "e") for i in range(60)] + [(100, "Bern, 1848"), (101, "art")]
    docs = [(i, f"{item} {invented(pick, 20)}") for i, item in items[:60]]
    docs += [(100, "It was in bern,\n1848."), (101, "party"), (102, "Art"), (103, "Bern, 18"), (104, "48")]
    rows = lp.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(60)} | {(100, 100), (102, 101)}
    assert [(r.start, r.length, r.edits) for r in rows if r.doc_id == 100] == [(10, 10, 0)]


def test_recall_up_to_the_edits_allowed():
    pick = random.Random(12)
    for size in (32, 50, 85, 150, 300):
        items = [(i, invented(pick, size)[: size - 1] + "z") for i in range(50)]
        texts = [f"{invented(pick, 30)} {edited(pick, item, share)} {invented(pick, 30)}".encode() for _, item in items for share in (0.15, 0.2)]
        offsets = np.cumsum([0, *map(len, texts)])
        leaks = lp.PassageIndex(items).leaks(lp.folded(np.frombuffer(b"".join(texts), np.uint8)), offsets)
        assert sum(any(r["item_id"] == i // 2 for r in rows) for i, rows in enumerate(leaks)) >= 0.98 * len(texts)
