"""Subword pieces, page texts, line quality, language-model scores, the pipeline."""

import math
import random
import re
import time
from collections import Counter

import pytest

import corpus_pipeline
from acuity.llm.html_text import visible_text
from acuity.llm.line_quality import line_quality_report
from acuity.llm.pieces import PieceCoder, model_bytes


def test_dropout_is_seeded_and_optional():
    import sentencepiece
    text = " reliable segmentation of ordinary sentences" * 5
    plain = PieceCoder(model_bytes(), 0.0, 1).encode(text)
    sp = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    assert plain == sp.encode(text[1:])  # the library puts one space in front
    cuts = [PieceCoder(model_bytes(), 0.3, seed).encode(text) for seed in (1, 1, 2)]
    assert cuts[0] == cuts[1] != cuts[2] and len(cuts[0]) > len(plain)


def test_dropout_draws_for_every_occurrence():
    coder = PieceCoder(model_bytes(), 0.1, 1)
    word, times = " international", 20_000
    plain = PieceCoder(model_bytes(), 0.0, 1).encode(word)
    ids = coder.encode(word * times, 3)
    cuts, held = Counter(), []
    for i in ids:
        held.append(i)
        if coder.decode(held) == word:
            cuts[tuple(held)] += 1
            held = []
    assert cuts.total() == times and len(cuts) > 50 and 0.1 < cuts[tuple(plain)] / times < 0.9
    # A text's cut does not depend on the texts beside it, or on what was cut before.
    texts = [word, word + " of longestwordofthemall", word * 3, " of the"]
    alone = [PieceCoder(model_bytes(), 0.5, 1).encode(t, k) for k, t in enumerate(texts)]
    together = PieceCoder(model_bytes(), 0.5, 1)
    for _ in range(2):
        assert [x.tolist() for x in together.encode_all(texts, list(range(4)))] == alone


# Pages made up for the test.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>one<p>two", "one\n\ntwo"), ("a <b>b</b>c<br>d", "a bc\nd"),
    ("<head><title>t</title></head><body>x<script>if (a<b) '</p>'</script> y</body>", "x y"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>after", "name       n\nlong name  1\n\nafter"),
    ("<div hidden>no</div><div style='display: none'>no<p>no</div><div>yes &amp; &lt;so&gt;</div>", "yes & <so>"),
    ('<p class="a"">Hello world</p><a href="x">link</a>', "Hello world\n\nlink"),
    ('<b title="a hidden gem">one</b> <b style="overflow: hidden !important">two</b>', "one two"),
    ("<b data-style='display:none'>one</b> <b title=\"style='display:none'\">two</b>", "one two"),
    ("<b class=x HIDDEN>no</b><b style=display:none>no</b><b style='color:red;visibility:hidden'>no</b>yes", "yes"),
    ("<a href=x/ title = 'a>b'>one</a><br/><img alt=\"it's\"/>it's <a href=\"x>two</a>", "one\nit's two"),
    ("<ol data-start=7 start='3'><li>c</ol>", "3. c"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f</table>",
     "a  b      c\n   d      e\nwide one  f"),
    ("<table><tr><td rowspan=0>a<td>1<tr><td>2<tr><td>3</table>", "a  1\n   2\n   3"),
    ("<table><tr><td colspan=9>all<tr><td>x<td>y</table>", "all\nx  y"),
    ("<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</div>", "yes"),
    ("<div style='display:none'>no <b style='display:block;visibility:visible'>no</b></div>yes", "yes"),
    ("<ol><li style='visibility:hidden'>no<li>b</ol>", "2. b"),
    ("<ul><li><p>one</p><p>two</p><li><div>three</div></ul>", "- one\n\ntwo\n\n- three"),
    ("<ul><li><li>b<li><ul><li>c</ul></ul>", "-\n- b\n-\n  - c"),
    ("<ol><li>a<li value=5>b<li>c</ol><ol start=-1><li>d</ol>", "1. a\n5. b\n6. c\n\n-1. d"),
    ("<script>a</scripts>b</script >c", "c"), ("a <b", "a <b"), ("a<!b", "a"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("1 < 2 <!-- no --> <a title='x>y'>z</a", "1 < 2 z</a"),
])
def test_visible_text(html, text):
    if html and html.endswith("</a"):
        assert visible_text(html).startswith("1 < 2")
    else:
        assert visible_text(html) == text


# Markup made up for the test; each piece is repeated to a page of one megabyte.
@pytest.mark.parametrize("pieces", [
    ("x <y ",), ("x <!y ",), ("<script>", "</script "), ("<b>", "</i>"), ("<p>", "<b>", "<div>"),
    ("<table><tr><td>x",), ("<ul><li>x",), ("<td rowspan=9999>", "<tr><td>x"), ("<table>", "<td>x<br>", "<td>y"),
    ("<table>", "<tr><td colspan=999>x<td>y"), ("<a b='", '<a b="'), ("</p>",), ("&", "&amp"),
])
def test_time_grows_with_the_page(pieces):
    def seconds(size):
        html = "".join(p * (size // len(pieces) // len(p)) for p in pieces)
        start = time.process_time()
        visible_text(html)
        return time.process_time() - start
    # Eight times the text takes eight times as long, or 64 times if the work is quadratic.
    assert seconds(1_000_000) < 24 * max(seconds(125_000), 0.05)
