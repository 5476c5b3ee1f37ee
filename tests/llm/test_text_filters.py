"""Toxicity, personal data and main text on small texts, all made up for these tests."""

import random
import re

import numpy as np
import pytest

from payline.llm import disclosure, toxicity
from payline.llm.main_text import content_side, extract_main_text, main_text


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(1)
    plain = ["river", "stone", "garden", "winter", "letter", "music", "bread", "window", "harbour", "lantern"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["blasted", "blastes", "blaster"])
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.train(frame, frame.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.add_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored) and len(scored) == 100
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "river " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.add_toxicity(odd, model).collect())
    unlabelled = toxicity.train(frame, frame.limit(0).select("doc_id", "toxic"))
    assert all(r.score < 0.5 for r in toxicity.add_toxicity(odd, unlabelled).collect())


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns applied as they are written."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and disclosure.luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }
            if good[kind]():
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_pattern_spans_match_the_plain_patterns():
    rng = random.Random(7)
    parts = ["4111 1111 1111 1111", "4111111111111111", "a.b@c.de", "@", "a@b", ".", "1.2.3.4", "300.1.1.1", "+1 (942) 555-3625", "+", " ", "-", "x", "7", "12", "é", "(", "0.0.0.0"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert disclosure.pattern_spans(text) == plain_spans(text), text
    assert disclosure.luhn("4111111111111111") and not disclosure.luhn("4111111111111112")


def test_telling_terms_are_found_and_blanked(spark):
    rng = random.Random(2)
    plain = ["and", "the", "of", "with", "from", "was", "here", "then"]

    def filler(n):
        return " ".join(rng.choices(plain, k=n))

    # Made-up person and addresses: the surname stands only next to one address.
    rows = [(i, f"{filler(20)} Quennell q@mail.example {filler(20)}") for i in range(6)]
    rows += [(i, f"{filler(15)} x{i}@mail.example {filler(15)}") for i in range(6, 40)] + [(i, filler(60)) for i in range(40, 200)]
    rows += [(0, rows[0][1]), (None, None), (None, ""), (300, "+" * 100_000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    found = disclosure.find_personal_data(frame).collect()
    assert len(found) == len(rows)
    for r in found:
        text = dict(rows).get(r.doc_id) or ""
        assert [text[t.start : t.end] for t in r.terms] == (["Quennell"] if r.doc_id is not None and r.doc_id < 6 else [])
    clean = disclosure.sanitise(frame)
    assert clean.columns == frame.columns and clean.count() == len(rows)
    texts = [r.text for r in clean.collect()]
    assert not any(t and ("Quennell" in t or "@" in t) for t in texts) and texts.count(None) == 1
    assert disclosure.find_personal_data(frame.limit(0)).count() == 0


def documents_with_names(spark, names):
    """Made-up documents of ordinary words, with ``names`` (text by key) among them."""
    rng = random.Random(4)
    plain = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("dan", "fer", "gol", "hin", "jus", "kel", "lom", "mar")]
    rows = [(i, " ".join(rng.choices(plain, k=60))) for i in range(300)]
    rows = [(i, f"{text} {names[i]} {text}" if i in names else text) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_a_term_near_an_entity_that_occurs_once_is_telling(spark):
    # Made-up person and address.
    frame = documents_with_names(spark, {7: "Zmeskall z@mail.example"})
    texts = dict(frame.collect())
    found = {r.doc_id: [texts[r.doc_id][t.start : t.end] for t in r.terms] for r in disclosure.find_personal_data(frame).collect()}
    assert found == {i: ["Zmeskall"] if i == 7 else [] for i in texts}
    # In a single sentence nothing tells rare words from common ones.
    alone = frame.where("doc_id < 0").union(spark.createDataFrame([(1, "please write to z@mail.example before noon")], "doc_id long, text string"))
    assert disclosure.find_personal_data(alone).first().terms == []


def test_telling_terms_are_blanked_wherever_they_stand(spark):
    # Made-up person and address; the name also stands far from the address, and in a text without it.
    far = "Zmeskall z@mail.example " + "kadan lofer migol " * 20 + "ZMESKALL'S zmeskall’s, zmeskall@"
    frame = documents_with_names(spark, {i: "Zmeskall z@mail.example" for i in range(4)} | {7: far, 9: "Zmeskall"})
    clean = {r.doc_id: r.text for r in disclosure.sanitise(frame).collect()}
    assert len(clean) == 300 and [i for i, text in clean.items() if "zmeskall" in text.lower()] == []
    texts = dict(frame.collect())
    found = {r.doc_id: [texts[r.doc_id][t.start : t.end] for t in r.terms] for r in disclosure.find_personal_data(frame).collect()}
    assert found[7] == ["Zmeskall", "ZMESKALL", "zmeskall", "zmeskall"] and found[9] == ["Zmeskall"]


def test_capitals_with_accents_are_the_same_term(spark):
    # Made-up person and address.
    frame = documents_with_names(spark, {i: "Zmüller z@mail.example" for i in range(4)} | {9: "ZMÜLLER"})
    texts = dict(frame.collect())
    found = {r.doc_id: [texts[r.doc_id][t.start : t.end] for t in r.terms] for r in disclosure.find_personal_data(frame).collect()}
    assert found[3] == ["Zmüller"] and found[9] == ["ZMÜLLER"]


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this site. Please accept all of them now.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>er  part<br>goes on.<p>Next.<script>var t="</p>";</script></article>
<section id="comments"><p>I liked this long and very thoughtful article a lot.</p></section><footer>&copy; us"""


def test_main_text(spark):
    assert main_text(PAGE) == "A & B First bolder part goes on. Next."
    frame = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p" * 50_000, "x"), (5, '<a b="' * 50_000, "x")], "page_id long, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(frame).collect())
    assert got == [(1, main_text(PAGE))] * 2 + [(i, "") for i in range(2, 6)]
    assert extract_main_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="has-sidebar"', 'div class="layout no-sidebar"', 'div class="sidebar-right"'])
def test_main_text_in_a_marked_wrapper(wrapper):
    body = PAGE.partition("</head><body>")
    wrapped = f"{body[0]}{body[1]}<{wrapper}>{body[2]}</footer></{wrapper.split()[0]}>"
    assert main_text(wrapped) == main_text(PAGE) != ""


def test_main_text_without_an_article_in_a_form_or_layout():
    text = "This page has one long paragraph of plain text, which no article or main element holds, and it ends here."
    search = '<form action="/search"><p>Type what you are looking for into the field and press the key.</p></form>'
    for start, end in (('<form id="aspnetForm">', "</form>"), ('<div class="has-sidebar">', "</div>")):
        assert main_text(f"<body>{start}<nav><a href=/>Home</a></nav><div><p>{text}</p></div>{end}") == text
    assert main_text(f"<body><article><p>{text}</p>{search}</article>") == text
    assert main_text(f"<body><article><p>{text}</p></article><div class=comments><article><p>{text}</p></article></div>") == text


def test_headings_and_short_items_stay_with_their_paragraphs():
    one = "This page has one long paragraph of plain text, which no article or main element holds, and it ends here."
    menu = "<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>"
    page = f"<body><nav>{menu}</nav><div><h1>Bread at home</h1><p>{one}</p><ul><li>flour<li>water<li>salt</ul><p>{one}</p></div><footer>About us</footer>"
    assert main_text(page) == f"Bread at home {one} flour water salt {one}"


def test_names_inside_an_article_count_as_a_whole():
    parts = [f"<{tag}>This part of the article is about {name}.</{tag.split()[0]}>" for tag, name in (("p class=share-price", "prices"), ("section id=social-policy", "policy"), ("div class=banner-year", "years"))]
    page = f"<body><article><p>It begins.</p>{''.join(parts)}<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p><div class=cookie-notice>We use cookies.</div></article>"
    assert main_text(page) == "It begins. This part of the article is about prices. This part of the article is about policy. This part of the article is about years. So a=2 holds."


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_minimal(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 9))
    terminals = rng.integers(-6, 7, n).tolist()
    edges = [(int(a), int(b), int(rng.integers(1, 5))) for a, b in rng.integers(0, n, (n + 3, 2)) if a != b]

    def cost(side):
        return sum(-min(t, 0) if s else max(t, 0) for t, s in zip(terminals, side, strict=True)) + sum(c for a, b, c in edges if side[a] != side[b])

    assert cost(content_side(terminals, edges)) == min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
