"""Held-out accuracy over generated layouts, exact text of known pages."""

import html
import random
import re

import pytest

from basketlens.llm import main_text as mt


@pytest.fixture(scope="module")
def field():
    return mt.BlockField()


def test_held_out_layouts(field):
    pick, right, total = random.Random(991), 0, 0
    for _ in range(300):
        page, main = mt.sample_page(pick)
        blocks = mt.leaf_blocks(page, field.names)
        labels = field.labels([m for m, _ in blocks])
        right += sum((text in main) == label for (_, text), label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.985


def test_viterbi_equals_all_labelings(field):
    pick = random.Random(3)
    for _ in range(50):
        blocks = mt.leaf_blocks(mt.sample_page(pick)[0], field.names)[:8]
        masks = [m for m, _ in blocks]

        def value(bits: int) -> float:
            y = [bits >> i & 1 for i in range(len(masks))]
            return sum(field.score(m) for m, k in zip(masks, y) if k) + sum(field.link[a][b] for a, b in zip(y, y[1:]))

        best = max(range(2 ** len(masks)), key=value)
        chosen = sum(k << i for i, k in enumerate(field.labels(masks)))
        assert value(chosen) == pytest.approx(value(best))


def test_known_page(field):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
    <!-- <p>hidden</p> --><div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p><b>First&nbsp;line
       goes <i>on</i><br>here.<br><p>2 &lt; 3, they say.</p><script>var t="</p>";</script><p></p><p>Short.</article>
    <section class="comments"><p>I like this article very much, thank you for it.</p></section><footer>&copy; x &middot; words here.</footer>"""
    assert field.main_text(page) == "A & B\n\nFirst line goes on here.\n\n2 < 3, they say.\n\nShort."


def test_sample_pages(spark, sf001, field):
    """The sample pages keep their text in one article of headings and paragraphs."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r for r in mt.page_texts(spark, sf001).collect()}
    assert len(got) == pages.count()
    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r.html or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        want = [t for p in parts if (t := " ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", p))).split()))]
        assert got[r.page_id].text == "\n\n".join(want)
        assert got[r.page_id].n_chars == len(got[r.page_id].text)


def test_odd_pages(spark, field):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<"), (5, "<div>" * 20_000 + "deep"), (6, "<!-- open"), (7, '<p class="' * 2000), (8, "<article><p>" + "word " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.withColumn("text", mt.main_text("html", field)).collect()}
    assert got[1] == got[2] == got[6] == "" and len(got[8]) == 499_999
    assert pages.limit(0).withColumn("text", mt.main_text("html", field)).count() == 0


def test_drawings_formulas_and_objects(field):
    page = """<article><h1>On circles</h1><p>An icon <svg class="a/b" width=3 /> stands here.</p><svg><text>drawn</text></svg>
    <p>The area is <math><mi>A</mi><mo>=</mo><mi>c</mi><annotation encoding="tex">A=c</annotation></math> for all <math/> of them.</p>
    <p>See <object data="f.pdf"><param name="x">the printed table</object> for more.</p></article>"""
    texts = ["On circles", "An icon stands here.", "The area is A=c for all of them.", "See the printed table for more."]
    assert field.main_text(page) == "\n\n".join(texts)


def test_elements_with_similar_names_and_inline_elements(field):
    page = """<article><h1>Words of a kind</h1><p>One stands alone.</p><svg-icon name="x"></svg-icon><p>Two <title-mark>follow</title-mark> it.</p><style-guide/><p>Three
    <picture><source srcset="a.webp"><img src="a.png"></picture> are here.</p><p>We read <ruby>word<rp>(</rp><rt>sound</rt><rp>)</rp></ruby> and <nobr>go on</nobr> now.</p>
    <p>A film <video src="v.mp4"><track src="t.vtt"></video> ends the page.</p></article>"""
    texts = ["Words of a kind", "One stands alone.", "Two follow it.", "Three are here.", "We read word(sound) and go on now.", "A film ends the page."]
    assert field.main_text(page) == "\n\n".join(texts)
