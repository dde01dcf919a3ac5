import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.frames import create_local_dataframe
from skyledger.llm import plans
from skyledger.llm.html_outline import Outline
from skyledger.llm.site_templates import extract_main_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text, with_clashing_columns


def collect_extracted_texts(spark, pages, **options):
    rows = [(i, *page) for i, page in enumerate(pages)]
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def story(seed):
    return " ".join(generate_text(seed, 30).split())


def make_non_semantic_page(seed, body):
    """Build a page with no semantic markup identifying the article."""
    return (
        f'<div class="c{seed}"><div>Welcome to <b>our</b> site</div>'
        f"<div>Offer {seed % 2}</div></div>"
        f"<div>{body}<p>All rights reserved.</p></div>"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_repeated_subtrees_only_within_same_host(spark, broadcast_bytes):
    pages = [
        (f"http://A.example/{i}", make_non_semantic_page(i, f"<p>{story(i)}"))
        for i in range(8)
    ]
    pages += [
        (url, make_non_semantic_page(0, "<p>Alone"))
        for url in ("http://b.example/", None, "none")
    ]
    texts = collect_extracted_texts(
        spark, pages, trust_markup=False, broadcast_bytes=broadcast_bytes
    )
    full_text = "Welcome to our site Offer 0 Alone All rights reserved."
    assert texts == [*map(story, range(8)), full_text, full_text, full_text]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_templates_per_site_section(spark, broadcast_bytes):
    # The notices are synthetic test data.
    notices = {
        "": "Prices may change.",
        "de/": "Ohne Gewähr.",
        "sport/": "Scores are unofficial.",
    }
    page_specs = [
        (section, notice) for section, notice in notices.items() for _ in range(6)
    ]
    pages = [
        (
            f"http://a.example/{section}{i}",
            make_non_semantic_page(i, f"<p>{story(i)}</p><p>{notice}</p>"),
        )
        for i, (section, notice) in enumerate([*page_specs, ("blog/", notices["de/"])])
    ]
    texts = collect_extracted_texts(
        spark, pages, trust_markup=False, broadcast_bytes=broadcast_bytes
    )
    assert texts == [*map(story, range(18)), f"{story(18)} Ohne Gewähr."]


def test_duplicate_articles_and_shared_quotes_are_not_boilerplate(spark):
    bodies = [[story(0)]] * 12 + [[story(i), "A famous line."] for i in range(1, 5)]
    bodies += [[story(i)] for i in range(5, 12)]
    pages = [
        (
            f"http://a.example/{i}",
            make_non_semantic_page(i, "".join(f"<p>{p}</p>" for p in body)),
        )
        for i, body in enumerate(bodies)
    ]
    assert collect_extracted_texts(spark, pages) == list(map(" ".join, bodies))


def test_markup_rules_remove_page_specific_boilerplate(spark):
    cases = {
        None: "",
        "": "",
        "just  text &amp; 1 < 2": "just text & 1 < 2",
        "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>A": "A",
        "<p>un<b>bro</b>ken<br>next\n\t line<p><i>open<p>caf&eacute;&#33;&nbsp;&#x1F600;": (
            "unbroken next line open café! 😀"
        ),
        "<header>H</header><nav>N</nav><p>A</p><aside>S</aside><form>F</form><footer>E": "A",
        "<div>Outside</div><article><header><h1>Title</h1></header><p>A <a href=x>link</a>": (
            "Title A link"
        ),
        '<article>A<div class="ad-slot">Buy</div>B<span class="shareBar">Share</span></article>': (
            "A B"
        ),
        '<article>A</article><div id="comments"><article>First!</article></div>': "A",
        '<div class="has-sidebar"><p>A</p><div role="navigation">N</div><p hidden>H</div>': "A",
        "<form><div>Bar</div><main><p>A</main></form>": "A",
        "<ul><li><a href=/>Home</a> |<li>One<li>Two</ul><table><tr><td>x<td>y<tr><td>z": (
            "One Two x y z"
        ),
        "<form><div class=sidebar-left><h1>Title</h1><p>Whole story<div id=ad>Buy</div></div>": (
            "Title Whole story"
        ),
        "<header><h1>Site</h1></header><p>Story": "Story",
        f"<![odd]>a&#{'9' * 5000};b": "a\ufffdb",
        "<div>Sale</div><div><h1>Title</h1><p>The story goes<p>on and on</div><div><p>Nice!": (
            "Title The story goes on and on"
        ),
        "<div><h1>A very long title</h1></div><p>Short": "A very long title Short",
        "<nav>Only a menu</nav>": "",
        "<div>" * 20_000 + "deep": "deep",
        "<p>word</p>" * 20_000: " ".join(["word"] * 20_000),
    }
    pages = [(f"http://site{i}.example/", page) for i, page in enumerate(cases)]
    assert collect_extracted_texts(spark, pages) == list(cases.values())


TAG_SOUP = "<p> </p> <b> </b> <li> <svg> </svg> </div> <div> <![ <! & x".split()


@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_subtree_ranges_stay_in_bounds_for_malformed_html(fragments):
    outline = Outline("".join(fragments))
    assert all(
        0 <= start < end <= len(outline.blocks) for _, start, end, _ in outline.subtrees
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "http://a.example/", "<div>A</div>")] * 5 + [(None, None, "B")]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")
        == [(None, "B")] + [(1, "A")] * 5
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    extracted_df = plans.main_texts(spark, sample_dir)
    assert collect_sorted_rows(
        extracted_df, "page_id", "url", "text", "n_chars"
    ) == sorted(
        (
            p["page_id"],
            p["url"],
            extract_article(p["html"]),
            len(extract_article(p["html"])),
        )
        for p in pages
    )
