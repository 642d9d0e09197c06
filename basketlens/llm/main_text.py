"""Main text of web pages.

A page is cut into the leaf blocks of its document tree: runs of text between
block-level tags.  A linear-chain conditional random field labels the blocks "main" or
"other" from the tags and class names around them and from their text, and Viterbi
decoding picks the best labels of the whole page.  The field is trained in numpy on
pages of many layouts that this module writes and therefore knows the labels of.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import slices

#: Elements whose content is never text of the page.
RAW = ("script", "style", "noscript", "template", "svg", "title", "textarea", "iframe", "select", "annotation-xml", "annotation")
#: Elements that stay within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input button object param "
    "picture source audio video track canvas embed map area nobr ruby rb rp rt rtc output meter progress slot blink applet "
    "math mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd maction semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these elements when they are still open.
ENDS = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|annotation)(?=[\s/>])(?:[^>\"'/]++|\"[^\"]*+\"|'[^']*+'|[\"']|/(?!>))*+/>"
    rf"|<(?P<raw>{'|'.join(RAW)})(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class FeatureNames:
    """Bit numbers of features; the set of a block's features is one integer."""

    def __init__(self):
        self.bits: dict[str, int] = {}
        self.growing = True

    def mask(self, *names: str) -> int:
        out = 0
        for name in names:
            if name not in self.bits and self.growing:
                self.bits[name] = len(self.bits)
            if name in self.bits:
                out |= 1 << self.bits[name]
        return out


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """Length, end and share of link text of a block."""
    share = linked / max(1, len(text))
    return (
        f"length {min(len(text), 400).bit_length()}",
        "sentence" if text[-1] in ".!?…\"”" else "no sentence",
        "links" if share > 0.6 else "some links" if share > 0.2 else "no links",
        "copyright" if "©" in text else "plain",
    )


def leaf_blocks(page: str, names: FeatureNames) -> list[tuple[int, str]]:
    """(feature mask, text) of every leaf block in page order; empty blocks are left out."""
    blocks: list[tuple[int, str]] = []
    around = {0: 0}  # features of all open block elements, by depth
    open_tags: list[str] = []
    open_count: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append((around[len(open_tags)] | names.mask(*text_features(text, linked)), text))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while open_tags:
            last = open_tags.pop()
            open_count[last] -= 1
            if last == tag:
                return

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag in INLINE or "-" in tag:  # elements that a page defines itself are inline
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token["end"]
            continue
        flush()
        in_link = False
        if token["end"]:
            if open_count.get(tag):
                close(tag)
            continue
        for ended in ENDS.get(tag, ()):
            if open_count.get(ended) and (open_tags[-1] == ended):
                close(ended)
        if open_count.get("p"):  # a paragraph cannot hold another block
            close("p")
        if tag not in VOID:
            own = [tag]
            if token["attributes"]:
                own += [f".{w}" for m in NAMES.finditer(token["attributes"]) for w in re.split(r"[\s_-]+", "".join(filter(None, m.groups())).lower())]
            around[len(open_tags) + 1] = around[len(open_tags)] | names.mask(*own)
            open_tags.append(tag)
            open_count[tag] = open_count.get(tag, 0) + 1
    parts.append(page[at:])
    flush()
    return blocks


def sample_page(pick: random.Random) -> tuple[str, set[str]]:
    """A page of a random layout with invented words, and the texts of its main blocks."""
    word = lambda: "".join(pick.choices("aeioubcdfglmnprst", k=pick.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(pick.randint(a, b)))
    main: set[str] = set()

    def kept(tag: str, text: str) -> str:
        main.add(text)
        return f"<{tag}>{text}</{tag}>"

    def menu() -> str:
        return "<ul>" + "".join(f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(pick.randint(2, 9))) + "</ul>"

    def named(names: tuple[str, ...], inner: str, tags: tuple[str, ...] = ("div", "section")) -> str:
        tag = pick.choice(tags)
        return f'<{tag} {pick.choice(("class", "id"))}="{pick.choice(names)}">{inner}</{tag}>'

    paragraph = lambda a=1, b=60: f"<p>{words(a, b)}{pick.choice('.!?')}</p>"
    other = {
        "nav": lambda: f"<nav>{menu()}</nav>",
        "menu": lambda: named(("menu", "navbar", "nav", "breadcrumb", "breadcrumbs", "navigation"), menu()),
        "header": lambda: f"<header><h2>{words(1, 5)}</h2>{pick.choice((menu(), paragraph(1, 9)))}</header>",
        "aside": lambda: f"<aside>{pick.choice((menu(), paragraph()))}</aside>",
        "side": lambda: named(("sidebar", "widget", "related", "share", "social", "promo", "newsletter", "tags", "recommended"), pick.choice((menu(), paragraph()))),
        "notice": lambda: named(("cookie", "cookie-notice", "notice", "banner", "consent", "gdpr", "popup", "alert", "modal"), paragraph(3, 30)),
        "advert": lambda: named(("ad", "ads", "advert", "advertisement", "sponsored", "sponsor"), pick.choice((words(2, 20) + ".", paragraph(2, 30)))),
        "form": lambda: f"<form><p>{words(1, 12)}</p><input name=q><button>{word()}</button></form>",
        "comments": lambda: named(("comments", "comment-list", "comment", "responses", "discussion", "replies"), "".join(paragraph() for _ in range(pick.randint(1, 5)))),
        "footer": lambda: pick.choice((f"<footer>&copy; {word()} &middot; {words(1, 15)}.</footer>", f"<footer>{menu()}</footer>", named(("footer", "copyright", "legal"), paragraph(2, 20)))),
    }
    body = [kept(pick.choice(("h1", "h1", "h2")), words(1, 12))]
    for _ in range(pick.randint(1, 14)):
        tag = pick.choice(("p",) * 12 + ("h2", "h3", "li", "blockquote", "pre", "td", "figcaption"))
        text = words(1, pick.choice((3, 12, 80))) + ("" if tag[0] == "h" else pick.choice((".", ".", ".", "!", "")))
        body.append({"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}.get(tag, "{}").format(kept(tag, text)))
    inside = [pick.choice(("advert", "side", "comments", "form", "notice"))] if pick.random() < 0.4 else []
    for name in inside:
        body.insert(pick.randint(1, len(body)), other[name]())
    article = pick.choice((
        "<article>{}</article>", "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>",
        '<div class="content">{}</div>', '<div id="content"><div class="post">{}</div></div>', '<div class="entry-content">{}</div>',
        '<div class="article-body">{}</div>', '<section class="story">{}</section>', '<div role="main">{}</div>',
    )).format("".join(body))
    before = pick.sample(("nav", "menu", "header", "notice", "advert", "form"), pick.randint(0, 4))
    after = pick.sample(("aside", "side", "comments", "advert", "footer", "form"), pick.randint(0, 4))
    page = "".join(other[n]() for n in before) + article + "".join(other[n]() for n in after)
    return f"<!DOCTYPE html><html><head><title>{word()}</title></head><body>{page}</body></html>", main


class BlockField:
    """A two-label chain: one weight per feature, and one per pair of neighbouring labels."""

    def __init__(self, pages: int = 800, seed: int = 17, steps: int = 150, rate: float = 0.1, decay: float = 1e-4):
        pick, self.names = random.Random(seed), FeatureNames()
        rows = []
        for _ in range(pages):
            page, main = sample_page(pick)
            rows.append([(mask, text in main) for mask, text in leaf_blocks(page, self.names)])
        self.names.growing = False
        n, longest, bits = len(rows), max(map(len, rows)), len(self.names.bits)
        masks = {m: i for i, m in enumerate(dict.fromkeys(m for row in rows for m, _ in row))}
        x = np.array([[mask >> b & 1 for b in range(bits)] for mask in masks], float)
        which, y, real = np.zeros((n, longest), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for i, row in enumerate(rows):
            for t, (mask, is_main) in enumerate(row):
                which[i, t], y[i, t], real[i, t] = masks[mask], is_main, True
        self._fit(x, which, y, real, steps, rate, decay)
        self.known: dict[int, float] = {}

    def _fit(self, x, which, y, real, steps: int, rate: float, decay: float) -> None:
        """Adam on the likelihood of the label sequences, by forward and backward sums over all pages at once.

        ``x`` has the features of each distinct block, ``which`` the row of ``x`` for each page and position.
        """
        (n, longest), bits = which.shape, x.shape[1]
        theta = np.zeros(bits + 4)
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        both = (real[:, 1:] & real[:, :-1]).astype(float)
        seen = np.array([[(both * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        for step in range(1, steps + 1):
            score = np.zeros((n, longest, 2))
            score[:, :, 1] = np.where(real, (x @ theta[:bits])[which], 0)
            link = theta[bits:].reshape(2, 2)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                ahead[:, t] += np.where(real[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + link, axis=1), ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(link + (score[:, t + 1] + back[:, t + 1])[:, None], axis=2), 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            is_main = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None]) * real
            pair = ahead[:, :-1, :, None] + link + (score[:, 1:] + back[:, 1:])[:, :, None] - total[:, None, None, None]
            expected = (np.exp(np.minimum(pair, 0)) * both[:, :, None, None]).sum((0, 1))
            missed = np.bincount(which.ravel(), (y * real - is_main).ravel(), len(x))
            slope = np.concatenate([missed @ x, (seen - expected).ravel()]) / n - decay * theta
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        self.weights, self.link = theta[:bits], theta[bits:].reshape(2, 2).tolist()

    def score(self, mask: int) -> float:
        if mask not in self.known:
            self.known[mask] = float(sum(w for b, w in enumerate(self.weights) if mask >> b & 1))
        return self.known[mask]

    def labels(self, masks: list[int]) -> list[bool]:
        """Most likely labels of a page's blocks, by Viterbi decoding."""
        (stay, enter), (leave, remain) = self.link
        other = main = 0.0
        steps = []
        for i, mask in enumerate(masks):
            own = self.score(mask)
            if i == 0:
                other, main = 0.0, own
                continue
            steps.append((main + leave > other + stay, main + remain > other + enter))
            other, main = max(other + stay, main + leave), own + max(other + enter, main + remain)
        out = [main > other] if masks else []
        for step in reversed(steps):
            out.append(step[out[-1]])
        return out[::-1]

    def main_text(self, page: str | None) -> str:
        """Main blocks in page order, separated by an empty line; empty when there are none."""
        blocks = leaf_blocks(page or "", self.names)
        return "\n\n".join(text for (_, text), keep in zip(blocks, self.labels([m for m, _ in blocks])) if keep)


def main_text(page: Column | str, field: BlockField | None = None) -> Column:
    """Main text of a column of HTML; null and empty pages give an empty text."""
    field = field or BlockField()

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([field.main_text(p) for part in slices(pages) for p in part.to_pylist()], pa.string())

    return F.arrow_udf(texts, "string")(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
