"""Learned taggers, page extraction and archives: held-out accuracy, known answers and exact round trips."""

from __future__ import annotations

import random
import re
import time

from ledgerlens.llm import warc
from ledgerlens.llm.main_text import extract, extract_main_text, parse, path_values
from ledgerlens.llm.personal_data import Tagger, exact_spans, find_personal_data, labelled_lines, plausible, train
from ledgerlens.llm.toxicity import Scorer, fit_toxicity, score_toxicity
from ledgerlens.llm.toxicity import train as train_toxicity


def toxic_corpus(size: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up documents; one sentence of a toxic one holds a word with a telling stem."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioustrnl") for _ in range(draw.randint(3, 8)))
    texts, labels = [], []
    for _ in range(size):
        sentences = [[word() for _ in range(8)] for _ in range(draw.randint(1, 12))]
        labels.append(int(draw.random() < 0.3))
        if labels[-1]:
            draw.choice(sentences)[3] = "grobk" + draw.choice("aeiou")
        texts.append(" ".join(" ".join(sentence).capitalize() + "." for sentence in sentences))
    return texts, labels


def test_toxicity_on_held_out_documents():
    scorer = Scorer(train_toxicity(*toxic_corpus(600, 1)), 0.3)
    texts, labels = toxic_corpus(300, 2)
    right = 0
    for text, label in zip(texts, labels, strict=True):
        score, spans = scorer.score(text)
        right += (score >= 0.3) == bool(label)
        if label and spans:
            assert any("grobk" in text[start:end].lower() for start, end, _ in spans)
    assert right >= 285


def test_toxicity_on_odd_rows(spark):
    texts, labels = toxic_corpus(200, 3)
    rows = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (None, "grobka " * 9000)], "doc_id long, text string")
    marks = spark.createDataFrame([*enumerate(labels), (900, 0), (None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {row["doc_id"]: row["toxicity"]["score"] for row in score_toxicity(rows, fit_toxicity(rows, marks)).collect()}
    assert len(scores) == 203 and all(0 <= score <= 1 for score in scores.values())
    assert scores[900] == scores[901] < 0.3 < scores[None]
    untrained = fit_toxicity(rows, marks.limit(0))
    assert score_toxicity(rows, untrained).where("toxicity.score > 0.01").count() == 0


def test_personal_data(spark):
    """All addresses and numbers are made up."""
    tagger = Tagger(train())
    text = "é Write a.b@c.de@f.gh, call +1 (319) 555-5132 or (212) 555-0147. Pay 4111 1111-1111 1111 at 10.0.0.256 or 10.0.0.25.1!"
    spans = [(kind, text[start:end], exact) for kind, start, end, exact in tagger.tag([text])[0]]
    assert spans == [
        ("email", "a.b@c.de", True),
        ("ip", "10.0.0.25", True),
        ("card", "4111 1111-1111 1111", True),
        ("phone", "+1 (319) 555-5132", True),
        ("phone", "(212) 555-0147", False),
    ]
    plain = "In 2020 we sold 404189 items to 12 shops, see page 7. Nothing else happened on 3 May!"
    assert tagger.tag([plain, "", "   "]) == [[], [], []]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text)], "doc_id long, text string")
    assert sorted(len(row["personal"]) for row in find_personal_data(rows).collect()) == [0, 0, 5, 5]


def test_field_finds_what_the_patterns_miss_in_held_out_sentences():
    """Made-up sentences that the labelled table lacks, with data in forms that no exact pattern knows."""
    sentences = [
        "Please dial {phone} if you need help.", "Our office phone is {phone} on weekdays.", "Traffic from {ip} was blocked.",
        "The payment card {card} has expired.", "Her phone number: {phone}", "Part no. {other} fits the older model.",
        "The order number {other} is wrong.", "Between {year} and {year} there were {count} visitors.",
    ]
    tagger, found, wanted = Tagger(train()), set(), set()
    for number, line in enumerate(labelled_lines(sentences * 3, seed=9)):
        plain = re.sub(r"\[\w+:([^]]*)\]", r"\1", line)
        exact = exact_spans(plain)
        found |= {(number, *span[:3]) for span in tagger.tag([plain])[0] if not span[3]}
        for match in re.finditer(r"\[(\w+):([^]]*)\]", line):
            start = plain.index(match[2])
            span = match[1], start, start + len(match[2])
            if span not in exact and plausible(match[1], match[2]):
                wanted.add((number, *span))
    assert len(wanted) > 50
    assert len(found & wanted) >= 0.9 * len(wanted) and len(found & wanted) >= 0.95 * len(found)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>No";</script></head><body>
<header><h1>No site</h1></header><nav><ul><li><a href="/">No</a></li></ul></nav><div class="cookie-notice">No cookies, please.</div>
<div id="main-story"><h2>The  title</h2><p>First &amp; <b>bo</b>ld text, long enough.<br>More, of it.<p>Second one, also with commas, dots.
<ul><li>An item</li></ul></div><aside>No, never.</aside><form>No <input></form><section class="comments"><p>No, I disagree, wholly.</p></section>
<footer>&copy; No</footer></body></html>"""


def test_main_text(spark):
    expected = "The title First & bold text, long enough. More, of it. Second one, also with commas, dots. An item"
    assert extract(PAGE) == expected
    assert extract("<article><h1>T</h1><p>x") == "T x"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>a</nav>"), (4, PAGE), (5, "<p>" * 3000 + "deep")], "page_id long, html string")
    assert [row["main_text"] for row in extract_main_text(rows).orderBy("page_id").collect()] == ["", "", "", expected, "deep"]


def test_nested_lists_and_tables_stay_inside_what_hides_them():
    layout = "<table><tr><td class=sidebar><table><tr><td>Latest news, more.<tr><td>Second, row.</table><td><p>An article, in full.<p>Two, parts.</table>"
    assert extract(layout) == "An article, in full. Two, parts."
    items = "<article><ul><li>First, point.<ul class=related><li>Read this, too.<li>And this.</ul><li>Second, point.</ul></article>"
    assert extract(items) == "First, point. Second, point."


def test_short_parts_of_an_article_stay():
    sentence = "Some words, and a few more of them. "
    paragraph = lambda size: (sentence * size)[:size].strip()
    items = [f"Item {i}" for i in range(60)]
    listed = "<ul>" + "".join(f"<li>{item}" for item in items) + "</ul>"
    table = "<table><tr><th>Size<th>Price<tr><td>10<td>20</table>"
    long, short, huge = paragraph(1500), paragraph(300), paragraph(30000)
    for start, end in (("<article>", "</article>"), ("<div class=page><div class=story>", "</div></div>")):
        page = "<html><body><div class=top><p>Home</div>" + start + "{}" + end + "<div class=low><p>Imprint</div></body></html>"
        parts = f"<h1>Headline</h1><p>{long}<p>{long}<h2>Part</h2>{listed}{table}<p>{long}"
        assert extract(page.format(parts)) == " ".join(["Headline", long, long, "Part", *items, "Size Price 10 20", long])
        quoted = f"<p>{short}" * 20 + f"</p><blockquote>{huge}</blockquote>"
        assert extract(page.format(quoted)) == " ".join([short] * 20 + [huge])


def test_marked_wrappers_show_the_article_inside():
    story = "<h1>Headline</h1>" + "<p>A paragraph, with commas, and a full stop at its end." * 5
    text = " ".join(["Headline"] + ["A paragraph, with commas, and a full stop at its end."] * 5)
    side = "<div class=sidebar><p>Read this, too.</div>"
    comments = "<div class=comments>" + "<article><p>No, I disagree, wholly.</article>" * 40 + "</div>"
    for name in ("content with-sidebar", "has-sidebar", "no-sidebar", "banner"):
        for tag in ("article", "main", "div"):
            page = f"<html><body><div class='{name}'><{tag}>{story}</{tag}>{side}</div>"
            assert extract(page) == text
        assert extract(f"<html><body><div id='{name}'><article>{story}</article></div>{comments}") == text
    related = "<div class=related><article><p>Another story.</article></div>"
    assert extract(f"<html><body><div class=story>{story}</div>{related}") == text


def test_main_text_of_malformed_and_wrapped_pages():
    assert extract("<![foo bar]><p>Some words, and more.<![if x]><![CDATA[ <p>no ]]>") == "Some words, and more."
    story = "<article><h1>Title</h1><p>Words, and more of them.</article>"
    for page in ("<form id=page><div>Menu</div>{}</form>", "<aside>{}</aside>", "<![ x><header>{}</header>"):
        assert extract(page.format(story)) == "Title Words, and more of them."
    assert extract("<form>Name <input> Password <input></form>") == ""


def test_deeply_nested_pages_take_linear_time():
    start = time.perf_counter()
    assert extract("<div>" * 20000 + "<p>Deep, down.") == "Deep, down."
    assert time.perf_counter() - start < 3


def test_what_a_long_block_ends_with_counts():
    """Punctuation beyond the first words of a block decides between it and a block of links."""
    plain = "word " * 100
    page = "<div class=a><p>{}</div><div class=b><span>" + "word " * 10 + "</span></div>"
    assert path_values(own := parse(page.format(plain + "a, b. " * 50)), own.blocks)[2] > path_values(
        own := parse(page.format(plain + "a b " * 75)), own.blocks
    )[2]


def test_exact_spans_equal_a_plain_search():
    """Random made-up text over the characters that the patterns look for, with very long runs."""
    draw = random.Random(4)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def counts(kind: str, found: str) -> bool:
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            odd, even = digits[-1::-2], [2 * d for d in digits[-2::-2]]
            return 16 <= len(digits) <= 19 and (sum(odd) + sum(d // 10 + d % 10 for d in even)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    texts = ["".join(draw.choices("01529 .-+(@a", (9, 9, 9, 9, 9, 4, 6, 3, 2, 1, 2, 3), k=400)) for _ in range(300)]
    texts += ["4111 1111 1111 1111 +1 (555) 010-0199", "1.2.3." + "0" * 4000 + "7", "a@@b.c" + "@h.i" * 50]
    for text in texts:
        expected = [(k, *m.span()) for k, pattern in patterns.items() for m in re.finditer(pattern, text) if counts(k, m[0])]
        assert exact_spans(text) == expected
    assert exact_spans("1.2.3." + "0" * 9000) == [("ip", 0, 9006)]


def test_archives_of_pages_without_keys(spark):
    pages = [(None, "a", "same"), (3, "b", "same"), (3, "b", "same"), (2, "c", "same"), (None, "d", "own"), (None, None, "own"), (7, "e", None)]
    table = spark.createDataFrame([(*page, 1) for page in pages], "page_id long, url string, html string, digest int")
    folder = warc.new_archive_folder(spark)
    index = warc.write_archives(table, folder, "2024-01-01T00:00:00Z")
    found = [(row["id"], row["type"], row["refers_to"]) for row in warc.read_archives(index, folder).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, [
        (None, "revisit", "3"), ("3", "response", None), ("3", "response", None), ("2", "revisit", "3"),
        (None, "response", None), (None, "response", None), ("7", "response", None),
    ]))


def test_archives_return_what_was_written(spark, monkeypatch):
    pages = [(i, f"http://x/{i}", "é\r\n\r\n" * (i % 5) + "page" * (i % 7)) for i in range(90)] + [(90, None, None), (91, "u\n v", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    folder = warc.new_archive_folder(spark)
    index = warc.write_archives(table, folder, "2024-01-01T00:00:00Z")
    records = {row["id"]: row for row in warc.read_archives(index, folder).collect()}
    last = {}
    for key, _, html in pages:
        last[html or ""] = key
    assert len(records) == len(pages)
    for key, _, html in pages:
        record, payload = records[str(key)], (html or "").encode()
        first = last[html or ""]
        assert (record["type"], record["refers_to"]) == (("response", None) if key == first else ("revisit", str(first)))
        assert record["payload_bytes"] == len(payload) and record["payload_digest"] == warc.payload_digest(payload)
        assert record["payload"] == (payload if key == first else None)
    for row in index.collect():
        found = warc.read_record(folder, row["bundle"], row["frame"], row["start"], row["length"])
        assert found == warc.Record(**records[row["id"]].asDict())
    empty = warc.write_archives(table.limit(0), folder, "2024-01-01T00:00:00Z")
    assert warc.read_archives(empty, folder).count() == 0
