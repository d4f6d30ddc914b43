"""Personal data, quality, main text and archives equal brute force or come back unchanged."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from ratecraft.llm.html import best_path, extract_main_text, text_at
from ratecraft.llm.personal_data import find_personal_data, mask_personal_data
from ratecraft.llm.quality import judge_quality
from ratecraft.llm.warc import compressed, read_archives, record, salvage, write_archives
from ratecraft.session import output_folder


def test_personal_data(spark):
    # Made up for the test: no real address, card or account.
    text = "é mail a.b@c.de_x@y.org, 10.0.0.1 1.2.3.999 card 4111 1111 1111 1111 not 4111 1111 1111 1112, +49 (30) 1234-5678"
    other = "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33; call 555-123-4567, id 555-123-4567; ssn 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, other), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, (r.text or "")[s.start:s.end]) for s in r.spans] for r in find_personal_data(rows).collect()}
    assert found[1] == [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    assert found[2] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-123-4567"), ("ssn", "123-45-6789")]
    assert found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked[1].startswith("é mail <email><email>, <ip> 1.2.3.999 card <card> not ") and masked[3] is None and masked[4] == ""


def test_context_words_count_anywhere_near_a_number(spark):
    # Made up for the test: no real numbers.
    texts = {"social security number is 123-45-6789": 1, "my phone number is 555-123-4567": 1, "call me at 555-123-4567": 1,
             "phones: 555-123-4567, 555-123-4568, 555-123-4569, 555-123-4560 and 555-123-4561": 5, "555-123-4567 is my mobile": 1,
             "size 555-123-4567": 0, "call us about order 555-123-4567": 0}
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: len(r.spans) for r in found} == texts


def test_quality_counts(docs, texts, no_docs):
    for row in judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (row.kept and failed)
    assert not judge_quality(no_docs).collect()


def test_text_far_from_its_language_is_dropped(spark):
    plain = [" ".join(f"{a}{b} the of and" for a in "abcdefg" for b in "klmnopq"[k % 7:] + "xyz") for k in range(20)]
    odd = "### $$$ ".join(f"%%{k}&&" for k in range(60))
    rows = spark.createDataFrame([*((k, t, "en") for k, t in enumerate(plain)), (99, odd, "en")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in judge_quality(rows).collect() if not r.kept] == [99]


def test_texts_without_common_words_are_far_from_their_language(spark):
    # Made up for the test: the last text is a list of names, with the same letters as the others.
    names = [f"{a}{b}{c}" for a in "abcdefg" for b in "klmnopq" for c in "xyz"]
    plain = [" ".join(f"{w} the {v} of {w}{v} and" for w, v in zip(names[k:], names[k + 40:k + 80])) for k in range(20)]
    rows = spark.createDataFrame([*((k, t, "en") for k, t in enumerate(plain)), (99, " ".join(names), "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in judge_quality(rows).collect()}
    assert [k for k, r in found.items() if not r.kept] == [99]
    assert not found[99].base_failed and found[99].class_distance < 0.25 < found[99].word_distance


def test_main_text_follows_the_host(spark):
    menu = "<nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
    page = menu + "<div class='text-{k}'><h1>Title {k}</h1><p>Some&nbsp;words &amp; <b>bo</b>ld<br>more words</p></div><div class='box'>{box}</div><footer>end</footer>"
    rows = [(k, "http://a.example/x", page.format(k=k, box="short")) for k in range(9)]
    rows += [(9, "http://a.example/y", page.format(k=9, box="a long box that says far more than the text of this page does, on and on")), (10, None, None), (11, "", "")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k} Some words & bold more words" for k in range(10)} | {10: "", 11: ""}


def test_articles_are_not_excluded_by_a_part_of_their_class():
    for start in ("div id='content' class='has-sidebar'", "main class='no-sidebar'", "article class='post category-social'", "div class='promo-box'"):
        assert text_at(f"<nav>Home</nav><{start}><p>The text</p></{start.split()[0]}>", []) == "The text"
    assert text_at("<div class='post'>The text</div><div class='post-comments'>A reply</div><div class='content sidebar'>More</div>", []) == "The text"


def test_split_articles_stay_whole():
    page = "<body><div class='wrap'><div class='lead'>A lead.</div><div class='rest'>The rest, which is longer.</div></div>{}</body>"
    assert best_path(page.format(""))[0].endswith(">div.wrap")
    assert text_at(page.format("<div>Box</div>"), [best_path(page.format(""))[0]]) == "A lead. The rest, which is longer."
    linked = "<div class='top'><div class='list'><a href='/'>Many other pages</a></div><div class='text'>The text of this page.</div></div>"
    assert text_at(linked, []) == "The text of this page."


def test_archives_come_back(spark):
    long = "<p>é</p>" * 400
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x\r\n\r\nWARC/1.1\r\n" * 3), (None, "u", "none")]
    folder = output_folder(spark, "archive_test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == 7 and not any(r.problem for r in found.values())
    for key, _, html in rows:
        row, payload = found[str(key) if key else ""], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.html) == (("revisit", "2", None) if key == 1 else ("response", None, html or ""))


def test_damaged_archives_keep_later_records():
    # The damage is made for the test.
    plain = [record(str(k), "u", f"payload {k}".encode() * 50, None) for k in range(4)]
    for parts in (plain, [compressed(r) for r in plain]):
        data = bytearray(b"".join(parts))
        data[len(parts[0]) + len(parts[1]) // 2] ^= 0xFF
        found = list(salvage(bytes(data) + b"rest"))
        assert [f.headers.get("warc-record-id") for f in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>", None]
        assert found[1][:2] == (len(parts[0]), len(parts[0]) + len(parts[1])) and found[4].end == len(data) + 4


def test_main_text_of_unusual_pages():
    # Made up for the test: short pages, each with one uncommon way to lay out its article.
    story = "<p>The long article text is here, with words.</p>"
    plain = "The long article text is here, with words."
    pages = {
        f"<article>{story}<figure><table><tr><td>1</td><td>2</td></tr></table><figcaption>Sizes</figcaption></figure></article>": f"{plain} 1 2 Sizes",
        f"<form id='page'><nav>Menu</nav><div id='content'>{story}</div></form><p>(c) 2020</p>": plain,
        f"<div class='elementor-widget-theme-post-content'>{story}</div><p>Other text</p>": plain,
        "<p>Before <img alt=\"a < b\" src='x'> after <a title='x <b>y</b>' href='u'>link</a>.</p>": "Before after link.",
        "<p class=\"open>First words <a href=\"x\">link</a> last.</p>": "First words link last.",
        f"<article>{story}<ol class='commentlist'><li>{plain} {plain}</li></ol></article>": plain,
        "<p>See <a href='/search'>this page</a>, then<span class='ad'>Buy <b>now</b></span> go.</p>": "See this page, then go.",
        f"<article>{story}<form>Your mail <input name='q'></form>{story}</article>": f"{plain} {plain}",
    }
    assert {html: text_at(f"<body>{html}</body>", []) for html in pages} == pages


def test_long_paths_differ_in_their_first_steps():
    deep = "".join(f"<div class='level-{'x' * 40}-{c}'>" for c in "abcdefghijklmno")
    first, second = (best_path(f"<div class='{c}'>{deep}<p>Some words of text.</p>")[0] for c in ("left", "right"))
    assert first != second and max(len(first), len(second)) <= 400
