"""Tests for main-text extraction on synthetic sites with known article text."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.samples import generate_text, rows_of, with_conflicting_columns
from threadmill.llm.outline import parse_outline
from threadmill.llm.site_templates import extract_main_text

BANNER = "Welcome to our made-up site"
IMPRINT = "Run by nobody since 1900"


def extract_content(html: str) -> str:
    return "\n".join(block.text for block in parse_outline(html)[0] if block.is_content)


def make_unmarked_page(seed: int) -> str:
    """Build a page whose banner and imprint are detectable only by repetition across pages."""
    banner = f'<div class="c{seed}"><div>{BANNER}</div></div>'
    return f"{banner}<div><p>{generate_text(30, seed)}</div><div>{IMPRINT}</div>"


def run_extraction(spark, rows) -> Counter:
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return rows_of(extract_main_text(pages_df), "page_id", "url", "text", "n_chars")


def test_removes_boilerplate_only_on_hosts_where_it_repeats(spark, either_size):
    def make_full_text(seed: int) -> str:
        return f"{BANNER}\n{generate_text(30, seed)}\n{IMPRINT}"

    urls = ["http://a.example/", "https://WWW.A.example:8080/x", "//me@a.example?q"] * 2
    cases = [
        (n, url, make_unmarked_page(n), generate_text(30, n))
        for n, url in enumerate(urls)
    ]
    cases += [cases[0]] * 12 + [(None, *cases[1][1:])]
    cases += [(10, "http://b.example/", make_unmarked_page(10), make_full_text(10))] * 9
    cases += [
        (20 + n, None, make_unmarked_page(n), make_full_text(n)) for n in range(6)
    ]
    cases += [(30, "http://a.example/", None, ""), (31, "no address", "", "")]
    cases += [(32, "http://c.example/", "<div>😀" * 20_000, "\n".join("😀" * 20_000))]
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert run_extraction(spark, [case[:3] for case in cases]) == expected


def test_removes_article_blocks_only_if_present_on_most_pages(spark):
    bodies = [
        generate_text(20, n) + "\nA much-quoted line" * (n < 5) for n in range(12)
    ]
    pages = [
        f"<article><p>{body.replace('\n', '<p>')}<p>Pass it on</article>"
        for body in bodies
    ]
    actual = run_extraction(
        spark, [(n, "http://a.example/", html) for n, html in enumerate(pages)]
    )
    assert [text for _, _, text, _ in sorted(actual)] == bodies


def test_removes_each_block_of_deeply_nested_template_once(spark):
    depth = 20_000
    template = "<div>again" * depth + "</div>" * depth
    rows = [
        (n, "http://a.example/", f"{template}<p>{generate_text(30, n)}")
        for n in range(5)
    ]
    result_df = extract_main_text(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    expected = Counter((generate_text(30, n), depth) for n in range(5))
    assert rows_of(result_df, "text", "n_template_blocks") == expected


@pytest.mark.parametrize(
    "wrapper", ['<div class="post-content">', '<div class="share">']
)
def test_extracts_deeply_nested_article_in_full(wrapper):
    assert (
        extract_content(wrapper * 20_000 + "<h1>T</h1>" + "<p>x" * 20_000)
        == "T" + "\nx" * 20_000
    )


def test_handles_empty_table(spark):
    assert not run_extraction(spark, [])


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &amp; simple &#x1F600;&nbsp;&copy", "plain & simple 😀 ©"),
        ("<p> a\n\t<b>b</b>c <br>d<p>e<ul><li>f<li>g</ul>h", "a bc\nd\ne\nf\ng\nh"),
        ('<title>t</title><style>p{}</style><script>a="</p>"</script><!-- c -->x', "x"),
        (
            "<header>h</header><nav>n</nav><p>x<aside>a</aside><form>f</form><footer>z",
            "x",
        ),
        ('<div class="top-ad">a</div><p>x</p><div id="cookieNotice">c</div>', "x"),
        ('<div class="has-sidebar"><p>x</p><div role="navigation">n</div></div>', "x"),
        (
            '<p hidden>a</p><p style="display: none">b</p><p>x <span class="ad">a</span>y',
            "x y",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>x and <a>y</a>',
            "x and y",
        ),
        (
            "<p>o</p><article><header><h1>T</h1></header><p>x<footer>f</article><p>o",
            "T\nx",
        ),
        ('<article>x<div class="comments"><article>c</article></div></article>', "x"),
        ("<article><h1>T</h1>x<article>c</article></article><article>teaser", "T\nx"),
        (
            '<div id="sidebar-wrap"><h1>Title</h1>x<p class="sidebar">s</div>',
            "Title\nx",
        ),
        ('<h1>T</h1>x<div id="comments"><h1>Comments</h1>very many</div>', "T\nx"),
        ("<form>f<main>x</main></form>", "x"),
        (
            "<section><h1>T</h1>a long part</section><section>b</section>",
            "T\na long part\nb",
        ),
        ("<p>o</p><main><p>x</p></main>", "x"),
        (
            "<div>o</div><div><h1>Title</h1><p>body</p></div><div>else</div>",
            "Title\nbody",
        ),
        ('<h1>T</h1><div class="entry-content"><p>x</div><div>else</div>', "T\nx"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        ("a</p></div>b<![broken]>c", "abc"),
    ],
)
def test_strips_markup_and_boilerplate(html, text):
    assert extract_content(html) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > </ <! [ & # ; = " p div li a h1 svg script br x'.split())
    )
)
def test_parses_malformed_html(fragments):
    blocks, subtrees = parse_outline("".join(fragments))
    assert all(0 <= tree.first < tree.stop <= len(blocks) for tree in subtrees)
