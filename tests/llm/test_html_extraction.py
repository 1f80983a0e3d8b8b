"""Test wrapper inference and main text extraction on synthetic sites and against the test pages' article elements."""

import html
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermart.llm.html_extraction import extract_main_text, infer_wrappers
from covermart.llm.markup import parse_page
from covermart.llm.queries import html_extraction
from covermart.llm.wrappers import bind, infer_wrapper, parse_expression
from tests.llm.support import random_text, table
from tests.support import row_multiset

PAGE_SCHEMA = "url string, html string"
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav>
        <main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{other}</div><form><p>Sign up</p></form></article>
        <section id="comments"><p>{chatter}</p></section></main>
        <aside>{other}</aside><footer>{other}</footer>""",
    "named": """<div class="page has-sidebar"><div id="menu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}</div></div><div class="sidebar"><p>{other}</p></div></div>""",
    "bare": """<div>{links}</div><div>{other}</div><div><h1>{title}</h1>{body}<div>Tell a friend!</div></div>
        <div><div><h4>Ann</h4><p>{other}</p></div><div><h4>Bo</h4><p>{chatter}</p></div></div>
        <div><p>{terms}</p></div>""",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>{terms}</table>",
}
FRAGMENTS = '<p>|</p>|<div class=a>|</div>|<li>|<h2>|<br>|<!--|-->|<|>|"|x|&'.split("|")


def make_site_pages(template_name, rng, num_pages=6):
    """Yield (url, html, expected text) for one template. All pages share the same long terms boilerplate."""
    terms = random_text(rng, 400)
    for page_number in range(num_pages):
        title = random_text(rng, 4)
        blocks = [
            (rng.choice(["p", "p", "h2"]), random_text(rng, 30))
            for _ in range(rng.randint(2, 7))
        ]
        page = TEMPLATES[template_name].format(
            links="".join(
                f'<a href="/{i}">{random_text(rng, 2)}</a> '
                for i in range(rng.randint(2, 5))
            ),
            title=title,
            body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
            other=random_text(rng, 12),
            chatter=random_text(rng, 150),
            terms=terms,
        )
        yield f"https://{template_name}.example/{page_number}", page, "\n".join(
            [title, *(text for _, text in blocks)]
        )


def wrapper_of(*pages):
    return str(infer_wrapper(parse_page(page)[0] for page in pages))


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "body(h1(#)?p(#))"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "body(ul(li(#)+))"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "body((dt(#)dd(#))+)"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "body(h1(#)p(#)*)"),
        (["<h2>a</h2><p>b<p>c<h2>d</h2><p>e"], "body((h2(#)p(#)+)+)"),
    ],
)
def test_mismatches_become_optional_and_repeated_terms(pages, expected):
    assert wrapper_of(*pages) == wrapper_of(*reversed(pages)) == expected
    assert str(parse_expression(expected, range(9))) == expected


def test_strips_markup_and_decodes_html_entities():
    page = (
        """<title>t</title><script>var a = "</p>";</script><p title='a > b'>fish &amp;\n <b>ch</b>ips&#33;
        <!-- <p>no</p> --><style>p {}</style><p>1 < 2<br>&#x1F600;&nbsp; &#"""
        + "9" * 5_000
    )
    assert [block.text for block in parse_page(page)[1]] == [
        "fish & chips!",
        "1 < 2",
        "😀 �",
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_inference_preserves_all_text_blocks(pages):
    parsed_pages = [parse_page(page) for page in pages]
    wrapper = infer_wrapper(expression for expression, _ in parsed_pages)
    assert sum(len(slot.seen) for slot in wrapper.slots()) == sum(
        len(blocks) for _, blocks in parsed_pages
    )


def test_large_wrapper_still_merges_slots_of_later_layouts():
    class_names = map("".join, product("abcdefghijklm", repeat=3))
    large_page = "".join(f"<div class={name}>text</div>" for name in class_names)
    later_pages = [
        f"<section><{tag}>own</{tag}><pre>shared</pre></section>"
        for tag in ("h1", "h2", "h3")
    ]
    wrapper = infer_wrapper(parse_page(page)[0] for page in [large_page, *later_pages])
    page = parse_page(later_pages[0])[0]
    bind(wrapper, page)
    assert [len(slot.seen) for slot in page.slots()] == [1, 3]


def test_extracts_articles_from_every_template(spark):
    rng = random.Random(1)
    pages = [page for name in TEMPLATES for page in make_site_pages(name, rng)]
    pages += [
        (f"https://mixed.example/{i}", *page[1:]) for i, page in enumerate(pages[:12])
    ]
    extracted_df = extract_main_text(
        table(spark, [page[:2] for page in pages], PAGE_SCHEMA)
    )
    text_by_url = dict(extracted_df.select("url", "text").collect())
    assert text_by_url == {url: text for url, _, text in pages}


def test_keeps_template_headings_followed_by_article_content(spark):
    template = """<article><h1>Dish {0}</h1><div class="cookieBar">No. {0}</div><h2>Ingredients</h2>
        <ul><li>{0} eggs<li>salt</ul><p><a href="/{0}">See also {0}</a></p>
        <h3>Share</h3><nav>{0}</nav></article>"""
    pages = [(f"https://recipes.example/{n}", template.format(n)) for n in range(3)]
    expected = [
        (f"Dish {n}\nIngredients\n{n} eggs\nsalt\nSee also {n}",) for n in range(3)
    ]
    assert row_multiset(
        extract_main_text(table(spark, pages, PAGE_SCHEMA)).select("text")
    ) == Counter(expected)


def test_handles_edge_case_pages(spark):
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    cases = [
        ("https://null.example/", None, ""),
        ("https://empty.example/", "", ""),
        ("https://menu.example/", "<nav>only a menu</nav>", ""),
        (None, "no markup at all", "no markup at all"),
        *[
            (
                "https://copies.example/",
                "<h2>Same</h2><p>on every copy</p>",
                "Same\non every copy",
            )
        ]
        * 4,
        ("https://deep.example/", "<div>" * 5_000 + "far down", "far down"),
        (
            "https://long.example/",
            "<p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    extracted_df = extract_main_text(
        table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    assert row_multiset(extracted_df.select("url", "html", "text", "host")) == Counter(
        (*case, "junk") for case in cases
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_removes_boilerplate_at_any_nesting_depth(spark):
    template = """<nav>Menu {0}</nav><article><h1>Title {0}</h1><p>Story {0}</p><div class=ad>Buy {0}</div>
        </article><div class=comments>Reply {0}</div><footer>Foot {0}</footer>"""
    cases = [
        (
            f"https://deep{depth}.example/{n}",
            "<div>" * depth + template.format(n),
            f"Title {n}\nStory {n}",
        )
        for depth in (0, 60, 5_000)
        for n in range(2)
    ]
    cases.append(
        (
            "https://deep5000.example/other",
            "<div>" * 5_000 + "<nav>Menu</nav><p>Plain",
            "Plain",
        )
    )
    parts = [f"part {i}" for i in range(3_000)]
    unclosed_divs = "".join(
        f"<div class={'ab'[i % 2]}>{part}" for i, part in enumerate(parts)
    )
    cases.append(
        ("https://unclosed.example/", unclosed_divs + "<footer>Foot", "\n".join(parts))
    )
    extracted_df = extract_main_text(
        table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    text_by_url = dict(extracted_df.select("url", "text").collect())
    assert [url for url, _, text in cases if text_by_url[url] != text] == []


def test_wrapper_counts_all_host_pages_across_partitions(spark):
    bodies = ["<h1>t</h1>" * (i % 2) + "<p>x" * (1 + i % 3) for i in range(300)]
    pages = [(f"https://big.example/{i}", body) for i, body in enumerate(bodies)]
    (wrapper,) = infer_wrappers(
        table(spark, pages, PAGE_SCHEMA).repartition(4)
    ).collect()
    assert wrapper.expression == "body(h1(#)?p(#)+)"
    assert [slot_stats.pages for slot_stats in wrapper.evidence] == [150, 300]


def test_html_extraction_query_returns_article_text_for_every_page(spark, medium):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{medium}/pages.parquet").collect()
    expected = Counter(
        (
            row.page_id,
            row.url,
            extract_article_text(row.html),
            len(extract_article_text(row.html)),
        )
        for row in pages
    )
    assert row_multiset(html_extraction(spark, medium)) == expected
