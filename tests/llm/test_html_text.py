import re
from html import escape, unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartloom.llm.html_text import extract_text, render
from cartloom.llm.jobs import html_extraction, read_table

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>4</div>5": "Title\n\none two\n\nthree\n\n4\n5",
    "un<b>broken</b> <i> words</i><br>next<br><br>far": "unbroken words\nnext\n\nfar",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>": "* a\n  9. b\n     c\n  10. d\n* e",
    "<b><p>one</b> line</p>": "one line",
    "<dl><dt>term<dd>sense<dt>other</dl>": "term\n  sense\nother",
    "a<pre>\n x  y\n\n<b>z</b></pre>": "a\n\n x  y\n\nz",
    "<table><caption>Sums<tr><th>item<th>n<tr><td>long name<td>12</table>": (
        "Sums\nitem       n\nlong name  12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>c<td>d</table>": (
        "a  wide cell\n   b  d\n   c"
    ),
    "<table><tr><td><table><td>x<td>y</table><td>z</table>": "x  y  z",
    "1 < 2 &amp; &#233; <a title='a>b'>link</a> <b": "1 < 2 & é link",
    "<xmp>&amp; <b></xmp>": "&amp; <b>",
    "<style>a{display:block}</style>one<a>two</a><b style=display:flex>3</b>": "one\ntwo\n3",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>no</style></head>yes",
    '<script>var no = "</p>";</script><!-- <p>no</p> -->yes',
    "<p hidden>no<p>yes",
    "<div style='color: red; DISPLAY: none'><p>no</div>yes",
    "<div style=visibility:hidden>no<b style=visibility:visible>yes</b></div>",
    "<details><summary>yes</summary>no</details>",
    "<template><td>no</template><svg/>yes<!-- no",
    "<table><tr hidden><td>no<tr><td>yes</table>",
]
STYLED_PAGE = (
    "<body class=js><div id=top class='a b'>1 <p>2 <b class=a>3</b></div><b>4</b>"
)
# Maps each style sheet to the words in STYLED_PAGE that remain visible.
STYLE_SHEETS = {
    ".a { display: none }": "4",
    "B.a, #nowhere { DISPLAY: none }": "124",
    ".A, .a.c, p.a { display: none }": "1234",
    "#top b { display: none }": "124",
    "#top > b { display: none }": "1234",
    "html .js>b { display: none }": "123",
    "div * { visibility: hidden } p > .a { visibility: visible }": "134",
    "#top { display: block } .a.b { display: none }": "1234",
    "#top { display: block } .b { display: none !important }": "4",
    "p { display: none } p { display: block }": "1234",
    "@import 'x'; p { content: '}'; display: none } /* b { display: none } */": "14",
    "@media print { div { display: none } } p { display: none }": "14",
    "b:hover, [id=x], :not(i, p, b), i + b { display: none }": "1234",
    "body { display: none } } p { display: none": "14",
}
TAGS = "b p div li ul ol table tr td caption pre h1 a blockquote br".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_text(html):
    assert render(html) == "yes"


@pytest.mark.parametrize("sheet", STYLE_SHEETS)
def test_style_sheets_apply_regardless_of_position(sheet):
    for html in (
        f"<style>{sheet}</style>{STYLED_PAGE}",
        f"{STYLED_PAGE}<style>{sheet}",
    ):
        assert "".join(render(html).split()) == STYLE_SHEETS[sheet]


def test_inline_styles_override_non_important_rules_and_print_styles_are_ignored():
    sheets = "<style>#a{display:none}i{display:none!important}</style>"
    sheets += "<style media=print>u{display:none}</style>"
    body = "<b id=a style=display:inline>1</b><i style=display:inline>2</i><u>3</u>"
    assert render(sheets + body) == "13"


@given(
    st.lists(
        st.sampled_from([*"{};,>*.#()'\" @", "/*", "p", "display:none"]), max_size=30
    )
)
def test_style_sheets_never_hide_root_element(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style>yes<p>") == "yes"


def test_replaces_oversized_character_references():
    assert (
        render(f"a&#{'9' * 5000};b &#{'0' * 5000}65;")
        == "a\N{REPLACEMENT CHARACTER}b A"
    )


@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=60)
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    words = [f"<{i}>" for i in range(len(tags))]
    html = "".join(
        f"<{slash}{tag}> {escape(w)} "
        for (slash, tag), w in zip(tags, words, strict=True)
    )
    assert sorted(re.findall(r"<\d+>", render(html))) == sorted(words)


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td>"])
def test_preserves_text_in_deeply_nested_and_wide_pages(opening):
    assert render("<table>" + f"{opening}word " * 5000).count("word") == 5000


def test_handles_edge_case_rows_and_existing_text_column(spark):
    rows = [(None, None, 1), (2, "", 1), (3, "<p>a", 1), (3, "<p>a", 1)]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string, text int")
    assert [row.text for row in extract_text(pages_df).collect()] == ["", "", "a", "a"]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_report_preserves_visible_characters_in_order(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    for row in html_extraction(spark, sample_dir).join(pages_df, "page_id").collect():
        visible_text = unescape(re.sub("<[^>]*>", "", row.html.partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", row.text) == re.sub(r"[\s*]", "", visible_text)
