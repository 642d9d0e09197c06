"""Base spans equal plain regular expressions; added spans never touch them."""

import re

from hypothesis import given, settings, strategies as st

from basketlens.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and pd_.luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


PIECES = ["a.b", "@", "mail", ".com", ".", "1", "22", "255", "300", "+1", "(", ") ", " ", "-", "4111 1111 1111 1111", "4111111111111111", "é", "x@y.zz", "10.0.0.1", "+1 (988) 555-2485"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_base_equals_plain_patterns(text):
    assert pd_.base_spans(text) == plain_spans(text)


def test_sample_documents(spark, sf001):
    got = {r.doc_id: r for r in pd_.document_personal_data(spark, sf001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        want, row = plain_spans(text or ""), got[doc_id]
        assert [row[f"n_{k}"] for k in pd_.KINDS] == [sum(s[0] == k for s in want) for k in pd_.KINDS]
        assert {":".join(map(str, s)) for s in want} <= set(row.spans.split(","))


def test_added_spans_and_redaction(spark):
    # Made-up contact data.
    docs = spark.createDataFrame(
        [
            (1, "call me on (212) 555-0184 today", "x"),
            (2, "mail jane.doe at example dot com please", "x"),
            (3, "order 2022-01-03 total 1.250 page 12-14", "x"),
            (4, "a@b.co and +1 (988) 555-2485", "x"),
            (5, None, "x"),
            (6, "", "x"),
            (7, "1" * 100_000 + "." * 50_000 + "a" * 100_000, "x"),
        ],
        "doc_id long, text string, spans string",
    )
    found = docs.withColumn("spans", pd_.personal_data("text"))
    got = {r.doc_id: r for r in found.withColumn("clean", pd_.redact("text", "spans")).collect()}
    assert got[1].clean == "call me on <phone> today" and not got[1].spans[0].base
    assert got[2].clean == "mail <email> please"
    assert got[3].spans == [] and got[5].clean is None and got[6].clean == "" and got[7].spans == []
    assert got[4].clean == "<email> and <phone>"
    assert docs.limit(0).withColumn("spans", pd_.personal_data("text")).count() == 0


def test_common_forms_beyond_the_strict_patterns():
    """Addresses and numbers are made up for the test or come from card makers' test numbers."""
    spans = {
        "email": ("name [at] example.com", "jane.doe(at)example.org", "name at example.com"),
        "card": ("3782 822463 10005", "378282246310005", "3056 930902 5904"),
        "phone": ("2125550147", "12125550147"),
    }
    lead = {"email": "please write to", "card": "paid with card", "phone": "call me on"}
    want = [(kind, f"{lead[kind]} {span} today", span) for kind, some in spans.items() for span in some]
    texts = [text for _, text, _ in want] + ["order 2125550147 shipped", "version 378282246310006", "look at figure.one now"]
    found = pd_.SpanJudge().added(texts, [pd_.base_spans(text) for text in texts])
    assert [[(kind, text[a:b]) for kind, a, b in spans] for text, spans in zip(texts, found)] == [[(kind, span)] for kind, _, span in want] + [[]] * 3


# Made-up sentences for the test: personal data stands between braces.
LABELLED = {
    "en": [
        "You can call our office on {020 7946 0123} until five.", "My mobile is {07700 900123}, ask for Ann.", "Fax: {(212) 555-0184}",
        "Please send an e-mail to {ann.lee at example dot org} today.", "The total was 1 250 300 in 2019-2021.", "Invoice 4711-0815-22 of 12.03.2021 is open.",
        "See page 120-135 for version 10.4.22 of the tool.", "We looked at figure 12 and table 33 again.",
    ],
    "de": [
        "Rufen Sie an unter {030 1234567}, gern auch abends.", "Mein Handy hat die Nummer {0171/2345678}.", "Telefon: {089 7654321}",
        "Schreiben Sie bitte an {anna.lang (at) example.de} dazu.", "Die Bestellung 4711 0815 kam am 12.03.2021 an.", "Auf Seite 120-135 steht der Preis von 1.250.300 Mark.",
        "Die Rechnung 2021/03/12 ist offen.", "Das Jahr 2019/2020 war gut.",
    ],
    "fr": [
        "Vous pouvez me joindre au {06 12 34 56 78} le soir.", "Appelez le {01-23-45-67-89} pour un devis.", "Tél. {04 98 76 54 32}",
        "Écrivez à {anne.petit arobase example point fr} pour en savoir plus.", "La commande 4711 0815 du 12/03/2021 est prête.", "Le prix est de 1 250 300 francs.",
        "Voir page 120-135 de la série 2019-2021.", "La facture 2021-03-12 reste ouverte.",
    ],
    "es": [
        "Llame al {612 345 678} por la tarde.", "Mi móvil es el {698 765 432}, gracias.", "Teléfono: {91 123 45 67}",
        "Escriba a {ana.gil arroba example punto es} si tiene dudas.", "El pedido 4711 0815 del 12/03/2021 está listo.", "El precio es de 1.250.300 pesetas.",
        "Véase la página 120-135 de la serie 2019-2021.", "La factura 2021-03-12 sigue abierta.",
    ],
}


def test_added_spans_in_four_languages():
    judge = pd_.SpanJudge()
    for language, sentences in LABELLED.items():
        texts = [s.replace("{", "").replace("}", "") for s in sentences]
        want = {(i, s.split("{")[1].split("}")[0]) for i, s in enumerate(sentences) if "{" in s}
        found = {(i, texts[i][a:b]) for i, spans in enumerate(judge.added(texts, [pd_.base_spans(t) for t in texts])) for _, a, b in spans}
        assert found == want, language
