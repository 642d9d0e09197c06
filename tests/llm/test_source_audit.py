"""Source divergence equals a plain count over all words."""

import re
from collections import Counter, defaultdict

import pytest

from basketlens.llm import source_audit as audit


def brute_force(docs: list[tuple], min_docs: int = 10) -> set[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(words)
        held[lang].update(set(words))
    rows = set()
    for lang, sources in groups.items():
        kept = sorted((w for w, n in held[lang].items() if n >= min_docs), key=lambda w: w.encode())
        total = {s: sum(counts[lang, s][w] for w in kept) for s in sources}
        every = {w: sum(counts[lang, s][w] for s in sources) for w in kept}
        p = lambda n, size: 1 + 10**9 * (n + 2) // (size + 2 * len(kept))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        share = {s: [p(counts[lang, s][w], total[s]) for w in kept] for s in sources}
        whole = [p(every[w], sum(total.values())) for w in kept]
        for s in sources:
            pairs = [(o, sum(map(f, share[s], share[o]))) for o in sources if o != s]
            terms = [(w, f(a, b)) for w, a, b in zip(kept, share[s], whole) if counts[lang, s][w] and a > b]
            for part, items, limit in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                rows |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:limit], 1)}
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_documents(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang", "source").collect()]
    got = [tuple(r) for r in audit.document_source_divergence(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(docs)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(audit, "BLOCK_ROWS", 3)
    monkeypatch.setattr(audit, "CELLS", 4)
    long = "pneumono" * 3
    docs = [
        ("Ab ab\tAB x", "en", "a"), ("ab", "en", "a"), ("", "en", "b"), (None, None, None), ("ab ab", None, "c"), ("ab", "", "d"), ("ab x", "en", "e"),
        (f"{long} {long}s {long[:16]} {long[:8]} {long} é É ß1ß", "en", "e"), (f"{long}s {long[:16]} {long[:8]}", "en", "a"), ("ends", "en", "a"), ("here", "en", "a"),
        ("1 2 3", "de", "a"), ("!", "de", "b"), ("x" * 100_000, "en", "b"),
    ] * 2
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, source string, count int, term int")
    for min_docs in (1, 2, 4):
        assert {tuple(r) for r in audit.source_divergence(table, min_docs).collect()} == brute_force(docs, min_docs)
    assert audit.source_divergence(table.limit(0)).count() == 0
