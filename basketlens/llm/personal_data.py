"""Personal data in texts: email and IP addresses, payment cards and phone numbers.

Strict patterns find the usual forms; what they find always counts.  Beyond them,
generators with high recall propose spans that may overlap (numbers without country code,
addresses spelled out with "at" and "dot", cards with odd separators), and boosted trees
judge each by its format and the words before it.  A threshold per kind, calibrated for
precision on examples the trees have not seen, selects the spans that are added.

The words before a span and the spelled-out forms are known in English, German, French and
Spanish.  A phone number with dots that starts like an IP address, such as 01.23.45.67.89,
is reported as an address, because what the strict patterns find stays.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import slices
from .boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A run of digits is tried once, from its start, so long runs stay linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def marks(*words: str) -> tuple[str, ...]:
    """Forms that stand for an ``@``, one of which a text with a spelled-out address holds."""
    return tuple(form for word in words for w in (word, word.upper(), word.title()) for form in (f" {w} ", f"{w})", f"{w}]"))


def spelled_out(at: str, dot: str) -> re.Pattern:
    """Addresses with words for the ``@`` and perhaps for the dots."""
    mark = lambda words: rf" ?(?:[(\[] ?(?:{words}) ?[)\]]| (?:{words}) ) ?"
    return re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{mark(at)}[\w-]{{1,63}}(?:(?:{mark(dot)}|\.)[\w-]{{2,63}})+", re.I)


#: Proposals for the trees: (kind, words or marks one of which the text must hold, pattern).
PROPOSALS = (
    ("email", marks("at", "ät"), spelled_out("at|ät", "dot|punkt")),
    ("email", marks("arobase"), spelled_out("arobase", "point")),
    ("email", marks("arroba"), spelled_out("arroba", "punto")),
    ("ip", (":",), re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")),
    ("card", ("",), re.compile(r"(?<![\w.])[0-9]{4}(?:[ ._/-]{1,2}[0-9]{4}){2}[ ._/-]{1,2}[0-9]{1,7}(?![\w])")),
    ("card", ("",), re.compile(r"(?<![\w.])3[0-9]{3}[ ._/-]{0,2}[0-9]{6}[ ._/-]{0,2}[0-9]{4,5}(?![\w])")),
    ("phone", ("",), re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}(?![\w])")),
    ("phone", ("",), re.compile(r"(?<![\w.+-])(?:0[0-9]{8,13}|[1-9][0-9]{9,10})(?!\w|\.[0-9])")),
)
#: Beginnings of words before a number that speak for and against personal data, in English, German, French and Spanish.
FOR = re.compile(
    r"\b(?:tel|tél|phone|call|fax|mobil|cell|ring|reach|whatsapp|contact|e?-?mail|write|card|credit|visa|paid|host|addr"
    r"|ruf|anruf|handy|erreich|kontakt|schreib|karte|kreditkarte|bezahlt"
    r"|appel|portable|joindre|joign|écri|courriel|carte|payé"
    r"|llam|móvil|escrib|correo|tarjeta|pagad)", re.I)
AGAINST = re.compile(
    r"\b(?:order|invoice|version|date|isbn|page|total|price|ref|part|serial|model|score|ratio|year|article|size"
    r"|bestell|rechnung|fassung|datum|seite|summe|preis|teil|serie|modell|jahr|artikel|größe"
    r"|commande|facture|prix|réf|pièce|série|modèle|année|taille"
    r"|pedido|factura|versión|fecha|página|precio|pieza|modelo|año|artículo|tamaño)", re.I)
CONTEXT = 24
#: Precision that a kind's threshold must reach on the calibration examples.
PRECISION = 0.99


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: the local part reaches left as far as it can."""
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the strict patterns find, by kind and then by position."""
    found = [("email", *span) for span in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def proposals(text: str) -> list[tuple[str, int, int]]:
    has_digit = DIGIT.search(text) is not None
    return [
        (kind, *m.span())
        for kind, marks, pattern in PROPOSALS
        if (has_digit or kind == "email") and any(mark in text for mark in marks)
        for m in pattern.finditer(text)
    ]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a proposed span, and the words before it."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    date = len(groups) == 3 and sizes in ([4, 2, 2], [2, 2, 4], [2, 2, 2], [1, 2, 4], [2, 1, 4], [1, 1, 4], [4, 1, 1])
    return [
        KINDS.index(kind), end - start, len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        digits[:1] == "0", span[:1] == "(", span.count("."), span.count("/"), span.count("-"), span.count(":"),
        bool(digits) and luhn(digits), len(set(digits)), date,
        FOR.search(before) is not None, AGAINST.search(before) is not None,
        text[end : end + 1] in ("%", "€", "$", "£"), before.rstrip()[-1:] in ("$", "€", "£", "#", "="),
    ]


#: Words that lead to each kind of personal data, and to other numbers, in the invented texts.
LEADS = {
    "phone": ("tel", "phone", "call me on", "mobile:", "fax", "contact", "reach", "", "Telefon", "Handy:", "ruf an unter", "erreichbar unter",
              "tél.", "appelez le", "portable :", "joignable au", "teléfono", "llame al", "móvil:", "contacto"),
    "email": ("mail", "write to", "contact", "schreib an", "Kontakt:", "écrivez à", "courriel :", "escriba a", "correo:"),
    "card": ("card", "visa", "paid with", "Karte", "bezahlt mit", "carte", "payé avec", "tarjeta", "pagado con"),
    "ip": ("host", "addr", "from"),
}
OTHER_LEADS = ("order", "invoice no", "version", "date", "page", "total", "ref", "part", "serial", "on", "", "", "is", "score", "Bestellung", "Rechnung",
               "Seite", "Artikel", "am", "commande", "facture", "prix", "réf.", "le", "pedido", "factura", "precio", "página", "el")
#: Spelled-out marks for the ``@`` and the dot.
SPELLED = ((" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (ät) ", " Punkt "), (" arobase ", " point "), (" arroba ", " punto "))
#: Usual groups of digits in phone numbers, a 0 standing for itself.
PHONES = (("({}) {}-{}", 3, 3, 4), ("{}-{}-{}", 3, 3, 4), ("{} {} {}", 3, 3, 4), ("0{}/{}{}", 3, 3, 4), ("{}{}{}", 3, 3, 4), ("0{} {}", 2, 7), ("0{}/{}", 3, 7),
          ("0{} {} {} {} {}", 1, 2, 2, 2, 2), ("0{}.{}.{}.{}.{}", 1, 2, 2, 2, 2), ("{} {} {}", 3, 3, 3), ("{} {} {} {}", 2, 3, 2, 2))


def example(pick: random.Random) -> tuple[str, str, int, int, bool]:
    """An invented text with one proposal in it: (text, kind, start, end, is it personal data)."""
    number = lambda *sizes: ["".join(pick.choices("0123456789", k=n)) for n in sizes]
    name = lambda: "".join(pick.choices("abcdefghiklmnoprstuvw", k=pick.randint(3, 9)))
    personal, kind = pick.random() < 0.5, pick.choice(KINDS)
    word = pick.choice(LEADS[kind] if personal else OTHER_LEADS)
    if kind == "email":
        at, dot = pick.choice(SPELLED)
        dot = pick.choice((dot, "."))
        user = pick.choice((name(), f"{name()}.{name()}"))
        span = f"{user}{at}{name()}{dot}{pick.choice(('com', 'org', 'net', 'de'))}" if personal else f"{name()} at {name()}{pick.choice((' dot ', '.'))}{name()}"
        word = word if personal else pick.choice(("look", "stand", "the", name()))
    elif kind == "ip":
        span = ":".join(pick.choices([f"{pick.getrandbits(16):x}" for _ in range(9)], k=8)) if personal else ":".join(number(2, 2, 2, 2))
    elif kind == "card":
        size = pick.choice((14, 15, 16, 16))
        body = "".join(number(15)) if size == 16 else pick.choice(("34", "37") if size == 15 else ("30", "36", "38")) + "".join(number(size - 3))
        last = next(d for d in "0123456789" if luhn(body + d) == personal)
        digits, between = body + last, pick.choice((".", "/", "_", "  ") if size == 16 else (" ", " ", "-", ""))
        span = between.join(re.findall("....", digits) if size == 16 else (digits[:4], digits[4:10], digits[10:]))
    elif personal or (word and pick.random() < 0.3):
        form, *sizes = pick.choice(PHONES)
        span = form.format(*number(*sizes))
    elif pick.random() < 0.25:
        span = "".join(number(pick.choice((10, 10, 11))))
    else:
        span = pick.choice(("{}-{}-{}", "{}.{}.{}", "{}/{}/{}")).format(*number(*pick.choice(((4, 2, 2), (2, 2, 4), (2, 2, 2), (5, 5, 3), (1, 3, 3), (2, 3, 3)))))
    lead = f"{name()} {name()} {word} "
    return f"{lead}{span} {name()}", kind, len(lead), len(lead) + len(span), personal


class SpanJudge:
    """Boosted trees over proposals, with one calibrated threshold per kind."""

    def __init__(self, examples: int = 6000, seed: int = 13):
        pick = random.Random(seed)
        rows = [example(pick) for _ in range(examples)]
        x = np.array([features(*r[:4]) for r in rows], float)
        y, kind = np.array([r[4] for r in rows], float), x[:, 0]
        fitted = np.arange(examples) % 3 > 0
        self.trees = BoostedTrees().fit(x[fitted], y[fitted])
        chance = self.trees.predict(x[~fitted])
        self.thresholds = np.array([_threshold(chance[own], y[~fitted][own]) for own in (kind[~fitted] == k for k in range(len(KINDS)))])

    def added(self, texts: list[str], base: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
        """Selected proposals of each text that overlap neither its base spans nor each other."""
        proposed = [(i, *p) for i, text in enumerate(texts) for p in proposals(text)]
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        if not proposed:
            return out
        x = np.array([features(texts[i], *p) for i, *p in proposed], float)
        chance = self.trees.predict(x)
        picked = np.flatnonzero(chance >= self.thresholds[x[:, 0].astype(int)])
        taken = {i: sorted((s, e) for _, s, e in base[i]) for i in {proposed[k][0] for k in picked}}
        for k in picked[np.argsort(-chance[picked], kind="stable")]:
            i, kind, start, end = proposed[k]
            if all(end <= s or e <= start for s, e in taken[i]):
                taken[i].append((start, end))
                out[i].append((kind, start, end))
        return out


def _threshold(chance: np.ndarray, truth: np.ndarray) -> float:
    """Lowest threshold from which on the precision holds; half-way to 1, as real text is less tidy."""
    order = np.argsort(-chance)
    precise = np.flatnonzero(np.cumsum(truth[order]) / np.arange(1, len(order) + 1) >= PRECISION)
    return float((1 + chance[order][precise[-1]]) / 2) if len(precise) else 2.0


def personal_data(text: Column | str, judge: SpanJudge | None = None) -> Column:
    """Spans of personal data in a text column, in code points with exclusive ends.

    Sorted by kind in the order of ``KINDS``, then by start; ``base`` marks what the strict
    patterns found.  Null and empty texts have none.
    """
    judge = judge or SpanJudge()

    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        for texts in batches:
            rows = []
            for part in slices(texts):
                own = part.fill_null("").to_pylist()
                base = [base_spans(text) for text in own]
                for found, more in zip(base, judge.added(own, base)):
                    both = [(*s, True) for s in found] + [(*s, False) for s in more]
                    both.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    rows.append([dict(zip(("kind", "start", "end", "base"), s)) for s in both])
            yield pa.array(rows, pa.list_(kind))

    return F.arrow_udf(spans, SPANS)(text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_replaced(t, s) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    redacted.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.arrow_udf(redacted, "string")(text, spans)


def _replaced(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            out += [text[at : s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the strict finds, their digest, and all spans."""
    spans = read_table(spark, data_dir, "documents").select("doc_id", personal_data("text").alias("spans"))
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
