"""Test main-text extraction from HTML. All pages and hosts are synthetic."""

import html as markup
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillshelf.llm import tree_matching
from stillshelf.llm.dom import Node, parse_page
from stillshelf.llm.extraction import extract_main_text
from stillshelf.llm.queries import main_text
from stillshelf.llm.tree_matching import align_trees
from stillshelf.llm.wrappers import extract_articles
from tests.llm.corpus import to_multiset, make_random_text, with_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def articles(*pages: str) -> list[list[str]]:
    return extract_articles([parse_page(page) for page in pages])


def make_article_paragraphs(seed: int) -> list[str]:
    return [make_random_text(100 * seed + n, 25) for n in range(1 + seed % 4)]


def wrap_in_tags(texts: list[str], tag: str = "p") -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("plain  text", ["plain text"]),
        (
            "<p>a &amp; b&#33; &lt;i&gt; caf&eacute;\n\t x&#x1F642;",
            ["a & b! <i> café x🙂"],
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", ["\ufffd A \ufffd"]),
        ("<p>un<b>bro</b>ken <a href=x>link</a></p>", ["unbroken link"]),
        (
            "<p><b>one<br>line<br><p>two</p>three<br> <br>four",
            ["one line", "two", "three", "four"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c --><p>x",
            ["x"],
        ),
        (
            "<p>a<span hidden>b</span>c<p style='display: none'>d<p>e<button>f</button>",
            ["ac", "e"],
        ),
        (
            "<p>intro<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e",
            ["intro", *"abcde"],
        ),
        ("</div></p><![odd]><p>a<svg><path/><text>b</text></svg></i>", ["a"]),
        (
            "<form><div class=has-sidebar><article><h1>a</h1><p>b</article></div></form>",
            ["a", "b"],
        ),
        ("<div class='page with-sidebar'><p>a<div class=sidebar>b</div></div>", ["a"]),
        ("<div>" * 3000 + "deep<script>x</script>" + "</div>" * 3000, ["deep"]),
        (
            "<font>" * 50_000 + "<nav>Home Menu</nav><p>story</p><footer>Copyright",
            ["story"],
        ),
        ("<nav>menu</nav><article></article><div class=ad>advert</div>", []),
        ("", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_visible_text_blocks(html, blocks):
    assert articles(html) == [blocks]


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <article> </article> <nav> <h1> <li> <table> <td> <br> <hr> <b> </a> "
    "<script> </script> <svg> <!-- --> <![ <! <? </ < > & &# &#x &#xD800; ; ' = word \x00"
).split(" ") + ["<a href=x>", "<div hidden>", "<p class>", " "]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join), max_size=4
    )
)
def test_malformed_html_yields_normalized_blocks(pages):
    extracted = articles(*pages)
    assert len(extracted) == len(pages)
    assert all(
        block.encode() and block == " ".join(block.split())
        for blocks in extracted
        for block in blocks
    )


def test_table_alignment_scales_linearly_with_row_count(monkeypatch):
    def make_cells(page: int) -> list[list[str]]:
        return [
            [f"{page} {row} {column}" for column in range(12)] for row in range(128)
        ]

    original_prefix_weights = tree_matching.prefix_weights
    calls = []
    monkeypatch.setattr(
        tree_matching,
        "prefix_weights",
        lambda *args: calls.extend(args[0]) or original_prefix_weights(*args),
    )
    pages = [
        "<table>" + "".join(f"<tr>{wrap_in_tags(r, 'td')}" for r in make_cells(n))
        for n in (0, 1)
    ]
    assert articles(*pages) == [
        [cell for row in make_cells(n) for cell in row] for n in (0, 1)
    ]
    assert len(calls) < 16 * 128


def reference_match_weight(left: Node, right: Node) -> int:
    if left.label != right.label:
        return 0
    prev_row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        row = [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + reference_match_weight(left_child, right_child),
                )
            )
        prev_row = row
    return 1 + (left.text == right.text != "") + prev_row[-1]


def make_random_html_tree(rng: random.Random, width: int, depth: int) -> str:
    def make_block(tag: str) -> str:
        if not depth or rng.random() < 0.4:
            return f"<{tag}>{rng.randrange(width)}</{tag}>"
        return (
            f"<{tag}>{make_random_html_tree(rng, rng.randint(1, 5), depth - 1)}</{tag}>"
        )

    return "".join(
        map(make_block, rng.choices(["div", "div", "section", "aside"], k=width))
    )


@pytest.mark.parametrize(
    "width, depth, trials", [(4, 3, 300), (450, 0, 2), (120, 2, 3)]
)
def test_alignment_weight_matches_reference_simple_tree_matching(width, depth, trials):
    for rng in map(random.Random, range(trials)):
        template, page = (
            parse_page(make_random_html_tree(rng, width, depth)) for _ in range(2)
        )
        pairs = align_trees(template, page)
        assert sum(1 + (a.text == b.text != "") for a, b in pairs.items()) == (
            reference_match_weight(template, page)
        )
        assert all(
            a.label == b.label and pairs.get(a.parent) is b.parent
            for a, b in pairs.items()
        )
        matched_nodes = [pairs[node] for node in template.walk() if node in pairs]
        assert matched_nodes == list(
            filter(set(matched_nodes).__contains__, page.walk())
        )


def test_detects_long_shifted_templates_and_deeply_nested_templates():
    boilerplate = [make_random_text(-n, 6) for n in range(1000, 1400)]
    stories = [
        [make_random_text(1000 * n + line, 9) for line in range(10 + 70 * n)]
        for n in range(2, 8)
    ]
    assert (
        articles(*(wrap_in_tags(story + boilerplate) for story in stories)) == stories
    )
    nested_pages = [
        "<div>" * 3000 + wrap_in_tags([boilerplate[0], *make_article_paragraphs(n)])
        for n in range(4)
    ]
    assert articles(*nested_pages) == [make_article_paragraphs(n) for n in range(4)]


@pytest.mark.parametrize("count", [1, 4])
@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post comments-open'>{}{}</article>",
        "<article class=share-enabled>{}{}</article><article class=comment><p>First!</article>",
        "<article class='post sponsored'>{}{}</article>",
        "<div class=social-issues>{}{}</div><div id=forum-comments><p>First!</div>",
        "<article>{}<section id=related-work>{}</section><div id=share-this>Like</div></article>",
        "<article>{}<section id=social-impact>{}</section><p class=related-posts>More</article>",
        "<form><nav>Home</nav><div>{}{}</div><footer>Copyright</footer></form>",
    ],
)
def test_keeps_article_despite_boilerplate_keyword_or_enclosing_form(layout, count):
    stories = [
        [f"Title {n}", make_random_text(n + 40, 30), *make_article_paragraphs(n)]
        for n in range(count)
    ]
    pages = [
        layout.format(f"<h2>{s[0]}</h2><p>{s[1]}</p>", wrap_in_tags(s[2:]))
        for s in stories
    ]
    assert articles(*pages) == stories


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_headings_shared_by_all_articles(tag):
    def make_page(recipe: list[str]) -> str:
        blocks = (
            f"<{t}>{text}</{t}>"
            for t, text in zip(["h1", "h2", "p", "h2", "p"], recipe)
        )
        return (
            f"<h2>Our kitchen</h2><{tag}>{''.join(blocks)}<h2>More recipes</h2></{tag}>"
        )

    recipes = [
        [
            f"Dish {n}",
            "Ingredients",
            make_random_text(n, 9),
            "Method",
            make_random_text(n, 40),
        ]
        for n in range(4)
    ]
    assert articles(*map(make_page, recipes)) == recipes


def test_tree_matching_preserves_order_and_depth_and_prefers_equal_text():
    template = parse_page("<div><p>a<p>end</div><ul><li>x<li>y</ul><h2>late</h2>")
    page = parse_page("<h2>late</h2><div><p>b<p>end<p>c</div><ol><li>x<li>y</ol>")
    pairs = {
        (left.tag, left.text, right.text)
        for left, right in align_trees(template, page).items()
    }
    assert pairs == {
        ("body", "", ""),
        ("div", "", ""),
        ("p", "a", "b"),
        ("p", "end", "end"),
    }


@pytest.mark.parametrize("tag", ["p", "div"])
def test_removes_constant_text_without_markup_hints(tag):
    boilerplate = [make_random_text(-n, 80) for n in (1001, 1002, 1003)]
    pages = [
        f"<div>{wrap_in_tags(boilerplate[:2], tag)}</div>"
        f"<div>{wrap_in_tags([*make_article_paragraphs(n), boilerplate[2]], tag)}</div>"
        for n in range(6)
    ]
    assert articles(*pages) == [make_article_paragraphs(n) for n in range(6)]
    assert boilerplate[0] in articles(pages[0])[0]


def test_uses_majority_content_slot_even_for_short_articles():
    stories = [*map(make_article_paragraphs, range(1, 8)), ["Brief."]]
    pages = [
        f"<div class=x>{make_random_text(n + 50, 8)}</div><h1>Title {n}</h1>"
        f"<div class=y>{wrap_in_tags(story)}</div><div class=z><p>{make_random_text(n + 70, 12)}</p></div>"
        for n, story in enumerate(stories)
    ]
    assert articles(*pages) == [
        [f"Title {n}", *story] for n, story in enumerate(stories)
    ]


@pytest.mark.parametrize("count", [1, 5])
def test_removes_boilerplate_that_varies_between_pages(count):
    def make_page(n: int) -> str:
        noise = make_random_text(n + 900, 200)
        return (
            f"<header><h1>Site {n}</h1></header>"
            f"<div><a href=a>{n}</a> | <a href=b>{noise}</a></div>"
            f"<div id=cookieNotice>{noise}</div><main><article><header><h1>Title {n}</h1></header>"
            f"{wrap_in_tags(make_article_paragraphs(n))}<div class='box ad-slot'>{noise}</div><form>{noise}</form>"
            f"<blockquote>Quote {n}</blockquote></article><aside>{noise}</aside>"
            f"<section class=comments><article><p>{noise}</article></section></main><footer>{n}"
        )

    expected = [
        [f"Title {n}", *make_article_paragraphs(n), f"Quote {n}"] for n in range(count)
    ]
    assert articles(*map(make_page, range(count))) == expected


def test_supports_multiple_layouts_per_host():
    news = [
        f"<div class=a><p>News desk</p>{wrap_in_tags(make_article_paragraphs(n))}</div>"
        for n in range(3)
    ]
    blog = [
        f"<section><h3>My blog</h3>{wrap_in_tags(make_article_paragraphs(n))}</section>"
        for n in range(3, 6)
    ]
    assert articles(*news, *blog) == [make_article_paragraphs(n) for n in range(6)]


def test_near_duplicate_articles_are_not_treated_as_template():
    versions = [
        [*make_article_paragraphs(3), f"{make_random_text(9, 60)} edit{n}"]
        for n in range(8)
    ]
    pages = [
        f"<div>{wrap_in_tags(story)}</div>"
        for story in [*versions, make_article_paragraphs(7)]
    ]
    assert articles(*pages) == [*versions, make_article_paragraphs(7)]


def test_extracts_edge_case_rows_regardless_of_cohort_size(table):
    def make_page(blocks: list[str]) -> str:
        return f"<div><p>Welcome to this site</p>{wrap_in_tags(blocks)}</div>"

    long_article = [make_random_text(n, 3) for n in range(5000)]
    rows = [
        (
            n,
            f"HTTPS://Big.example.com:80/{n}",
            make_page(make_article_paragraphs(n)),
            make_article_paragraphs(n),
        )
        for n in range(60)
    ]
    rows += [
        rows[0],
        (61, "//big.example.com?long", make_page(long_article), long_article),
        (None, "http://big.example.com", None, []),
        (62, None, "<p>no address", ["no address"]),
        (63, "not a url", "", []),
        *[(None, None, None, [])] * 40,
    ]
    pages_df = with_colliding_columns(table(PAGES_SCHEMA, [row[:3] for row in rows]))
    expected = Counter(
        (page_id, url, "\n\n".join(blocks)) for page_id, url, _, blocks in rows
    )
    assert to_multiset(extract_main_text(pages_df)) == expected
    assert to_multiset(extract_main_text(pages_df, cohort_pages=16)) == expected


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []


def test_sample_page_text_matches_article_element(spark, small_data):
    expected = Counter()
    for page in pq.read_table(f"{small_data}/pages.parquet").to_pylist():
        article_html = re.search(
            "<article[^>]*>(.*)</article>", page["html"], re.DOTALL
        )[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h[1-6])>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(markup.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        to_multiset(main_text(spark, small_data), "page_id", "url", "text", "n_chars")
        == expected
    )
