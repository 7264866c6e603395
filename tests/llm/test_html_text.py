import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.html_text import extract_text, render_text
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted
from tests.llm.corpus import with_conflicting_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<br>four<div>five</div>six": (
        "Title\n\none two\n\nthree\nfour\n\nfive\nsix"
    ),
    "a<b>b</b> <i> c </i> d&nbsp;&amp;&#233; 1 < 2": "ab c d &é 1 < 2",
    "a<br><br>b<br><div>c<br></div>d": "a\n\nb\nc\nd",
    "<p>a</p><pre>\n x  y\n\n  z</pre>": "a\n\n x  y\n\n  z",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li value=5>c<li><li>d</ol>": (
        "2. a\n1. b\n\n5. c\n7. d"
    ),
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  sense\nnext\n\n  said"
    ),
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>longer one<td>12</table>": (
        "Cap\nName        N\nlonger one  12"
    ),
    "<table><td rowspan=2>a<td>bbb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": (
        "a  bbb  c\n   d    e\nf       g"
    ),
    "<table><tr><td>a<br>bb<td>c<tr><td>漢字<td>d</table>": "a     c\nbb\n漢字  d",
    "<table><tfoot><td>z</tfoot><tr><td><table><td>a<td>b</table><td>c</table>": "a  b  c\nz",
    "<table>stray<tr><td>cell</td></tr></table>": "stray\n\ncell",
    "<table><form><tr><td>a<td>b</tr></form></table>": "a  b",
    "<div style='display:inline'>a</div>b<span style='display: block'>c</span>d": "ab\nc\nd",
    "<h1>a<h2>b</h1>c</p>d</br>e</div></span>f": "a\n\nb\n\nc\n\nd\nef",
}
HIDDEN_HTML = [
    "<head><title>no</title><style>p{}</style><meta charset=x></head>",
    "<script>if (a < b) write('</p>no')</SCRIPT >",
    "<!-- no --><!DOCTYPE html><?no?><!-->",
    "<template><p>no</template><noscript>no</noscript>",
    "<span hidden>no<b>no</b></span>",
    '<span title="a>no" STYLE="color:red; DISPLAY : none">no</span>',
    "<span style='visibility:hidden'>no</span>",
    "<dialog>no</dialog><video>no</video><input value=no><img alt=no>",
    "<svg><title/><desc>no</desc><path/></svg>",
]
TAGS = "p div b a span ul ol li dl dd table tbody tr td caption pre h1 br select option svg".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_text(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_HTML)
def test_excludes_hidden_content(html):
    assert render_text(f"a{html}b") == "ab"


def test_visibility_respects_html_error_recovery():
    assert render_text("<p hidden>no<p>yes") == "yes"
    assert render_text("<p><b hidden>no<p>no</b>yes") == "yes"
    assert render_text("<b hidden>no<p>no</b>yes") == "yes"
    assert (
        render_text("<i style='visibility:hidden'>no<b style='visibility:visible'>yes")
        == "yes"
    )
    assert (
        render_text("<details><summary>yes</summary>no</details><details open>too")
        == "yes\ntoo"
    )
    assert (
        render_text("yes<!-- no")
        == render_text("yes<a href='no>no")
        == render_text("yes<script>no")
        == "yes"
    )


def test_handles_very_long_character_references():
    assert (
        render_text(f"&#{'0' * 5000}65;&#{'9' * 5000};&#x{'f' * 5000};")
        == "A\ufffd\ufffd"
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<%s>", "</%s>"]), st.sampled_from(TAGS)),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    text = render_text(
        "".join(f"{template % tag}[{i}]" for i, (template, tag) in enumerate(tags))
    )
    assert [text.count(f"[{i}]") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td colspan=999>", "<b></i>"]
)
def test_deep_nesting_preserves_text_with_linear_output_size(opening):
    text = render_text(f"{opening}x" * 20_000)
    assert text.count("x") == 20_000 and len(text) < 50 * 20_000


def test_extracts_text_from_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "\ufeff<p>a"),
        (3, "<"),
        (3, "<"),
        (4, "<p>word" * 50_000),
    ]
    result_df = extract_text(
        with_conflicting_columns(
            make_dataframe(spark, "page_id LONG, html STRING", rows)
        )
    )
    expected_texts = ["", "", "a", "<", "<", "\n\n".join(["word"] * 50_000)]
    assert_same_rows(
        result_df, [(row[0], text) for row, text in zip(rows, expected_texts)]
    )


def test_job_strips_markup_and_scripts(spark, small_dir):
    for _, _, text in collect_sorted(jobs.page_texts(spark, small_dir)):
        assert "©" in text and not any(
            part in text for part in ("<p>", "track(", "margin:")
        )
