"""Toxicity, main text, personal data and fingerprints on small invented texts."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pytest

from bankwatch.llm import html_text, minhash, personal_data


def invented(draw, rude):
    """Made-up text; the invented words grumpf, blarg and zonk stand for insults."""
    words = [f"word{int(draw.paretovariate(0.6)) % 800}" for _ in range(draw.randrange(40, 200))]
    if rude:
        for _ in range(3):
            words[draw.randrange(len(words))] = draw.choice(["grumpf", "blarg", "zonk"])
    return " ".join(words)


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("just  text &amp; more", "just text & more"),
    ("<nav><a href=x>Home page.</a></nav><article><h1>Head</h1><p>A  first, longer line.<p><b>Next<br>one.</article>"
     "<div class='comments'>Nice read, thanks.</div><footer>Imprint.</footer>", "Head\nA first, longer line.\nNext one."),
    ("<script>if (a<b) x('</p>');</script><p>5 &lt; 6, he said.</p><style>p{}</style><!-- <p>no</p> -->", "5 < 6, he said."),
    ("<p>Before, it said.</p><svg viewBox='0 0 1 1' /><p>After, it said.</p>", "Before, it said.\nAfter, it said."),
    ("<body class='no-sidebar'><article class='post comments-open'><div class='article-header'><h1>A headline, long too.</h1></div>"
     "<p>A first, longer line.</p><div class='share'>Send it.</div></article></body>", "A headline, long too.\nA first, longer line."),
    ("<p title='a > b'>Quoted sign.</p><p id=x'y>Odd quote.</p> <", "Quoted sign.\nOdd quote.\n<"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


PROSE = "<p>" + "Some words, more words, and then. " * 9 + "</p>"
COMMENT = "<p>" + "I read this twice, and then again, well. " * 8 + "</p>"


@pytest.mark.parametrize("page", [
    "<main><h1>Head</h1>{prose}<div class='comment-list'>{comment}{comment}</div></main>",
    "<article><h1>Head</h1>{prose}<section id='comments-area'><h2>Replies</h2>{comment}</section></article>",
    "<main><h1>Head</h1>{prose}<div class='right-sidebar'>{comment}</div></main>",
    "<body><h1>Head</h1>{prose}<div class='site-footer'>{comment}</div></body>",
    "<main class='has-sidebar'><div class='layout right-sidebar'><h1>Head</h1>{prose}</div></main>",
    "<main><h1>Head</h1>{prose}<ol class='comment-list'><li><article class='comment-body'>{comment}</article></li></ol></main>",
    "<div class='content-with-sidebar'><h1>Head</h1>{prose}</div><div id='footer-links'>{comment}</div>",
])
def test_comments_and_sidebars_are_left_out(page):
    text = html_text.main_text(page.format(prose=PROSE * 4, comment=COMMENT))
    assert text.split("\n") == ["Head", *[PROSE[3:-4].strip()] * 4]


def test_headings_keep_their_names():
    page = f"<article><h1>Head</h1>{PROSE}<h2 id='cookie-policy'>On cookies</h2>{PROSE}</article>"
    assert html_text.main_text(page).split("\n")[2] == "On cookies"


@pytest.mark.parametrize("tag", ["div", "font", "p", "li", "td", "a", "article"])
def test_unclosed_tags_take_linear_time(tag):
    started = time.process_time()
    html_text.main_text(f"<{tag}>word " * 100_000)
    assert time.process_time() - started < 20


def test_unmarked_page_keeps_running_text():
    prose = "<div><div><p>" + "</p><p>".join(["Some sentences, with commas, that run on. And on."] * 6) + "</p></div></div>"
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Item</a></li>" for i in range(20)) + "</ul>"
    assert html_text.main_text(menu + prose + menu).count("\n") == 5


@pytest.mark.parametrize("around", ["article", "div", "body"])
def test_short_blocks_of_the_article_stay(around):
    prose = "<p>" + "Some words, more words, and then. " * 9 + "</p>"
    short = "<ul>" + "<li>An item of the list</li>" * 5 + "</ul><table><tr><td>7</td><td>8 m</td></tr></table>"
    menu = "<ul>" + "<li><a href=/x>Item</a></li>" * 9 + "</ul>"
    lines = html_text.main_text(f"{menu}<{around}><h2>Head</h2>{prose * 5}{short}{prose * 5}</{around}>{menu}").split("\n")
    assert len(lines) == 18 and lines[0] == "Head" and lines[6:13] == ["An item of the list"] * 5 + ["7", "8 m"]


def test_pages_with_nulls_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>New text.", "old"), (2, "<p>New text.", "old")],
                                  "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in html_text.extract_main_text(pages).collect()) == [
        (1, ""), (2, "New text."), (2, "New text.")]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        check = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if 12 <= len(digits) <= 19 and check % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_patterns_equal_plain_expressions():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice("a0.@+- 1(2)%_\n4é") for _ in range(60))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("a" * 500_000, "1" * 500_000, "@" * 500_000, "a@" * 200_000, "+1" * 200_000):
        personal_data.pattern_spans(run)


def test_field_learns_shapes_and_adds_spans(odd_docs, no_docs):
    # Invented addresses and numbers.
    draw = random.Random(2)
    lines = []
    for i in range(300):
        words = [f"w{'x' * draw.randrange(5)}" for _ in range(12)]
        if i % 2:
            words[6] = f"name{i}@mail{i % 7}.example.com"
        line = " ".join(words)
        lines.append((line, personal_data.pattern_spans(line)))
    field = personal_data.learn_field(lines)
    text = "wx wxx someone@intranet wx\nwx me@mail.example.com wx"
    (spans,) = personal_data.all_spans([text], field)
    assert (31, 0, 50, True) in spans or (30, 0, 49, True) in spans
    found = personal_data.find_personal_data(odd_docs, field).collect()
    assert len(found) == odd_docs.count()
    assert personal_data.find_personal_data(no_docs, field).count() == 0
    assert len(personal_data.learn_field([]).pairs) == 5


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_fingerprints_estimate_similarity(make_docs, odd_docs, no_docs):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(50)}" for _ in range(n)) for n in (0, 1, 4, 30, 300, 900, 900, 2000)]
    rows = minhash.compare_with_edits(make_docs([(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        half = len(text) // 2
        assert r.edited_text == text[:len(text) - half] + after[:half]
        for other, near in ((r.edited_text, r.near_edited), (after, r.near_next)):
            a, b = shingles(text), shingles(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    found = {r.doc_id: r.fingerprint for r in minhash.fingerprint_documents(odd_docs).collect()}
    assert found[5] == found[6] == found[10] != found[4] and found[1] == found[2] == found[3] == ""
    assert minhash.compare_with_edits(no_docs).count() == 0


def test_every_row_is_edited_with_the_next(make_docs, odd_docs):
    rows = [(2, "cc dd", "a"), (1, "aa", "a"), (1, "aa", "a"), (None, "x y z", "a"), (None, None, "a"), (1, "bbbb", "a")]
    found = minhash.compare_with_edits(make_docs(rows)).collect()
    # The order of the two texts of id 1, and of the two rows without an id, is not promised.
    own = {(2, 5, "cc "), (1, 2, "a"), (1, 4, "bb"), (None, 5, "x y"), (None, 0, "")}
    assert sorted(r.n_chars for r in found) == [0, 2, 2, 4, 5, 5]
    assert {(r.doc_id, r.n_chars, r.edited_text[:r.n_chars - r.n_chars // 2]) for r in found} == own
    assert minhash.compare_with_edits(odd_docs).count() == odd_docs.count()


# Made-up lines, none of which the field has learned from.
OTHER_LINES = """
Send the scan to [email|clara@frontoffice] before noon.
She uses [email|b.novak(at)studio.example] for orders.
Backups report to [email|nightly@store-02] only.
The camera sits at [ip|2001:db8:77::5] in the hall.
Traffic from [ip|fd45:1:2:3::9] was dropped.
They stored [card|4539.1488.0343.6467] in a note.
My card [card|6011.1111.1111.1117] has expired.
Please dial [phone|(0711) 5550-144] for the office.
Her phone is [phone|0176-5550-123] since May.
The shop has [phone|(312) 555-0198] on its sign.
Ask for Tom under [phone|0800-555-0177] today.
Born on 1987-11-02, moved here on 2001-03-15.
The match ended 3:1 after a 1:0 at half-time.
Box 1234.5678.1234.5678 is empty.
ISBN 3-598-21508-8 was reprinted in 2004.
Use vec(i) and mat(i.j) with care.
Trains leave at 07:45:00 and 08:15:30 sharp.
@editor wrote about the 2019-2023 plan.
Release 4.11.2 fixes bug 2291-7.
Prices rose from 1,200.00 to 1,350.75 in a year.
"""


def test_field_finds_other_forms_and_nothing_else():
    field = personal_data.default_field()
    lines = personal_data.labelled_lines(OTHER_LINES, personal_data.KINDS)
    found = personal_data.all_spans([text for text, _ in lines], field)
    got = {(i, *span[:3]) for i, spans in enumerate(found) for span in spans}
    want = {(i, *span) for i, (_, spans) in enumerate(lines) for span in spans}
    # The bracket before a number's first digits is not part of the match.
    got = {(i, s - (lines[i][0][s - 1:s] == "("), k, e) for i, s, k, e in got}
    assert len(got & want) >= 0.8 * len(want) and len(got & want) >= 0.9 * len(got)


def test_best_labels_equal_all_sequences():
    draw = np.random.default_rng(5)
    kinds = len(personal_data.KINDS) + 1
    field = personal_data.ShapeField(draw.normal(size=(3, personal_data.SHAPES, kinds)), draw.normal(size=(kinds, kinds)))
    text = "a1 b@c 12\n+4 x-y\n7 (8) a:b z.z"
    words = personal_data.words_of(text)
    labels, around = personal_data.decode(words, field), personal_data._around(words)
    for first, length in zip(words.first, words.length, strict=True):
        def score(ways, at=first):
            own = sum(field.shapes[i][around[i][at + n], k] for n, k in enumerate(ways) for i in range(3))
            return own + sum(field.pairs[a, b] for a, b in itertools.pairwise(ways))
        best = max(itertools.product(range(kinds), repeat=int(length)), key=score)
        assert tuple(labels[first:first + length]) == best
