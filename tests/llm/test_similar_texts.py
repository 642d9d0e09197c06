"""Components equal brute force over all pairs."""

import random
import re

import pytest

from basketlens.llm import similar_texts as sim


def shingles(text: str | None, words: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute_force(docs: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, words) for i, t in docs}
    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j > i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_documents(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sim.document_components(spark, data_dir).collect()}
    assert got == brute_force(docs, 4, 85)


def test_chains_copies_and_odd_rows(spark):
    pick = random.Random(4)
    word = lambda: pick.choice("abcdefgh") + pick.choice("xyz") + str(pick.randint(0, 30))
    docs, text = [], [word() for _ in range(120)]
    for i in range(150):  # each differs a little from the one before: a long chain of links
        text = text[:]
        text[pick.randrange(len(text))] = word()
        docs.append((i, " ".join(text)))
    base = [word() for _ in range(60)]
    for i in range(200, 400):  # a large group around one text, some members too far from it
        own = base[:]
        for _ in range(pick.randint(0, 4)):
            own[pick.randrange(60)] = word()
        docs.append((i, " ".join(own)))
    docs += [(500, None), (501, ""), (502, " \n "), (503, "one two"), (504, "ONE\ttwo"), (505, "one"), (506, "É é"), (507, "é é")]
    docs += [(600 + i, "same words over and over again") for i in range(50)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string")
    for words, percent in ((4, 85), (5, 80), (2, 50)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in sim.similar_texts(table, words, percent).collect()}
        assert got == brute_force(docs, words, percent), (words, percent)
    kept = sim.one_of_each(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(docs, 5, 80).items() if c == i}
    assert sim.similar_texts(table.limit(0)).count() == 0


def test_repeated_ids_lose_no_text(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "xyz")
    rows = [(3, one), (5, one), (5, two), (7, two), (9, two), (9, three), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, sim.one_of_each(docs).collect()), key=repr) == sorted([(3, one), (5, two), (9, three), (9, None)], key=repr)
    alone = spark.createDataFrame([(1, one), (1, two), (1, three), (2, two), (2, three)], "doc_id long, text string")
    assert {one, two, three} == {r.text for r in sim.one_of_each(alone).collect()}
