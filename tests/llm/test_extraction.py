"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.llm.extraction import extract_main_text
from askmill.llm.markup import Page
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"

FIRST = generate_prose(1, 40)
SECOND = generate_prose(2, 30)
NOISE = generate_prose(3, 25)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
BODY_WITH_HEADING = f"<h1>Title</h1>{BODY}"
NOISE_PARAGRAPHS = f"<p>{NOISE}</p>" * 6
MENU = "<ul><li><a href='/'>Home</a><li><a href='/b'>About us</a></ul>"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><article><h1>Title</h1>{BODY}</article>"
    f"<aside>{NOISE}</aside><footer>{NOISE}</footer>",
    f"<div id=top>{MENU}</div><div class='wrap has-sidebar'><div class='post post-17'>"
    f"<h1>Title</h1><div class=text>{BODY}</div></div><div class=sideWidget>{NOISE}</div></div>",
    f"<div id=header><h1>Site</h1></div><div class=k1><h2>Title</h2><div class=k2>{BODY}</div>"
    f"</div><div class=k3><h3>More</h3>{NOISE}</div>",
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{FIRST}<br><br>{SECOND}<tr><td>Small print</table>",
    f"<form><main><article><header><h1>Title</h1><p>By someone</p></header>{BODY}"
    f"<section id=comments><article><p>{NOISE * 9}</p></article></section></article></main></form>",
    f"<article><h1>Title</h1><section><p>{FIRST}</section><div class='ad slot'>{NOISE}</div>"
    f"<form><label>Mail</label><button>Send</button></form><p hidden>{NOISE}</p>"
    f"<section><p>{SECOND}<span class=share> Share</span></section><div>{MENU}</div></article>",
    f"<HEAD><TITLE>T</TITLE><script>if (a<b) x='</div><p>no'</script><style>p>a{{}}</style></HEAD>"
    f"<div class=cookie-notice>{NOISE}</div><DIV title='a>b'><H1>Title</H1><!-- <p>no</p> -->"
    f"<p><b>{FIRST}<br></span><p>{SECOND}<a href='cut off",
]


def article(html):
    page = Page(html)
    return page.text(page.best()) if page.best() else ""


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(html):
    assert article(html) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "html",
    [
        f"<article class='post comments-open'>{BODY_WITH_HEADING}</article><div id=comments>{NOISE_PARAGRAPHS}</div>",
        f"<div class=layout-sidebar><article>{BODY_WITH_HEADING}</article><aside>{NOISE_PARAGRAPHS}</aside></div>",
        f"<form><div class=content>{BODY_WITH_HEADING}</div><div class=comments>{NOISE_PARAGRAPHS}</div></form>",
        f"<form><article><h2>Title</h2>{BODY}</article></form>",
    ],
    ids=["state class", "layout class", "form", "form without h1"],
)
def test_keeps_short_article_inside_boilerplate_like_wrapper(html):
    assert article(html) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "html",
    [
        f"<main><div class=k>{BODY_WITH_HEADING}</div><div class=q>{NOISE_PARAGRAPHS}</div></main>",
        f"<main><article>{BODY_WITH_HEADING}</article><article>{NOISE_PARAGRAPHS}</article></main>",
        f"<article>{BODY_WITH_HEADING}<section><h3>Comments</h3><article>{NOISE_PARAGRAPHS}</article></section>",
        f"<article>{BODY_WITH_HEADING}<div class=q><h3>6 comments</h3>{NOISE_PARAGRAPHS}</div></article>",
        f"<div class=k>{BODY_WITH_HEADING}</div><div class=q><h3>Kommentare</h3>{NOISE_PARAGRAPHS * 9}</div>",
        f"<div><h1><a href='/'>Site</a></h1></div><div class=k><h2>Title</h2>{BODY}</div>{NOISE}",
    ],
    ids=[
        "beside",
        "sibling article",
        "nested article",
        "counted",
        "far longer",
        "site name",
    ],
)
def test_removes_comments_and_boilerplate_without_class_hints(html):
    assert article(html) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "html",
    [
        f"<article><h1>Title</h1><div><div><div><div class=entry-content>{BODY}</article>",
        f"<div class=k><h1>Title</h1><div class=entry-content>{BODY}</div></div>",
        f"<div class=k><div class=a><h1>Title</h1><p>{FIRST}</div><div class=b><p>{SECOND}</div>",
        f"<div class=k><div>Title</div><div>{FIRST}<br>{SECOND}</div></div>",
    ],
    ids=["deep body", "named body", "summary apart", "divs as paragraphs"],
)
def test_keeps_heading_when_body_is_in_separate_container(html):
    assert article(html) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "html",
    [
        f"<div><h1>Site</h1><article><h2>Title</h2>{BODY}</article><div class=q>{NOISE}</div>",
        f"<div><div class=k><h1>Site</h1></div><div class=post><h2>Title</h2>{BODY}</div></div>",
        f"<div class=sidebar><h1>Site</h1>{NOISE_PARAGRAPHS}</div><article><h2>Title</h2>{BODY}</article>"
        f"<footer>{NOISE_PARAGRAPHS}</footer>",
    ],
    ids=["above an article", "in its own box", "in a sidebar"],
)
def test_prefers_article_markup_over_site_heading(html):
    assert article(html) == f"Title\n{FIRST}\n{SECOND}"


def test_keeps_article_section_titled_comments():
    html = f"<article><h1>Title</h1><p>{FIRST}<section><h2>Comments</h2><p>{SECOND}</article>"
    assert article(html) == f"Title\n{FIRST}\nComments\n{SECOND}"


def test_normalizes_text_and_keeps_all_blocks():
    html = (
        "<article><p> a&nbsp;&amp;amp;\n\t&lt;p&gt; &#233;&#x1F642; 1 < 2 </p><p> </p><p>x</p><p>x"
        "<ul><li>un<i>bro</i>ken<li><a href=/>a link</a></ul>tail<pre>1\n2</pre></article>"
    )
    assert article(html) == "a &amp; <p> é🙂 1 < 2\nx\nx\nunbroken\na link\ntail\n1 2"


@pytest.mark.parametrize(
    "part",
    [
        "<header><h2>kept</h2><p>By someone</p></header>",
        "<section><header><div><h3>kept</h3></div><p>Yesterday</p></header></section>",
        "<h2 class=section-header>kept</h2>",
        "<table><tr class=header><th>kept</table>",
        "<pre><code><span class=hl-comment>kept</span></code></pre>",
    ],
)
def test_keeps_article_elements_with_boilerplate_like_names(part):
    assert article(f"<article>{part}{BODY}</article>") == f"kept\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "part",
    [
        "<header class=site-header><h1>Site</h1></header>",
        "<header role=banner><h2>Site</h2></header>",
        "<div class=comments-header><h3>Two comments</h3></div>",
    ],
)
def test_removes_boilerplate_headers_inside_content(part):
    assert article(f"<div id=content>{part}{BODY}</div>") == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize("noise", ["<div>", "<b></i>", "<a x='", "<!--", "<p>", "<"])
def test_parses_pathological_html_in_linear_time(noise):
    assert article(f"<article>kept</article>{noise * 100_000}")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <td> <tr> <li> <a> <h1> <nav> x".split())
    )
)
def test_malformed_html_does_not_produce_extra_text(parts):
    assert article("".join(parts)).count("x") <= parts.count("x")


def test_host_consensus_overrides_outlier_pages_per_template(spark, as_if_large):
    def make_page(template, text):
        return f"<div><div class={template}><p>{text}</div></div><div class=zz><p>{NOISE}</div>"

    texts = [generate_prose(i, 200) for i in range(10)] + ["Short.", ""]
    rows = [
        (i, f"http://a.test/{i}", make_page("xy"[i % 2], text))
        for i, text in enumerate(texts)
    ]
    rows.append((12, "http://b.test/", make_page("x", "Short.")))
    result_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_sorted_rows(
        result_df.select("page_id", "text", "container", "by_consensus")
    ) == [
        *[
            (i, text, f"body > div > div.{'xy'[i % 2]}", True)
            for i, text in enumerate(texts)
        ],
        (12, NOISE, "body > div.zz", False),
    ]


def make_themed_page(theme, text):
    suffix = "".join(chr(ord("a") + digit) for digit in divmod(theme, 26))
    return (
        f"<div><div class=k{suffix}><p>{text}</div></div><div class=zz><p>{NOISE}</div>"
    )


def test_applies_consensus_to_every_host_template(spark, as_if_large):
    texts = [generate_prose(4, 200), generate_prose(5, 200), "Short."] * 50
    rows = [
        (i, f"http://a.test/{i}", make_themed_page(i // 3, text))
        for i, text in enumerate(texts)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_sorted_rows(result_df.select("page_id", "text", "by_consensus")) == [
        (i, text, True) for i, text in enumerate(texts)
    ]


def test_pages_with_same_id_and_url_use_their_own_template_consensus(spark):
    long_text = generate_prose(4, 200)
    pages = [
        (make_themed_page(theme, text), text)
        for theme in (0, 1)
        for text in [long_text] * 3 + ["Hi."] * 2
    ]
    pages += [(make_themed_page(0, "").replace(NOISE, ""), "")] * 2
    expected = [(text, True) for _, text in pages] + [(NOISE, False)]
    rows = [
        (None, "http://a.test/", html)
        for html, _ in [*pages, (make_themed_page(2, "Hi."), NOISE)]
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_sorted_rows(result_df.select("text", "by_consensus")) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    lines = [generate_prose(i, 20) for i in range(10_000)]
    rows = [
        (None, None, None),
        (1, "?", ""),
        (2, None, "<nav>menu</nav>"),
        (3, None, "🙂"),
    ]
    rows += [rows[-1], (4, "http://a.test/", "<p>".join(lines))]
    result_df = extract_main_text(
        add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    expected_texts = ["", "", "", "🙂", "🙂", "\n".join(lines)]
    assert [row[:4] for row in collect_sorted_rows(result_df)] == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
