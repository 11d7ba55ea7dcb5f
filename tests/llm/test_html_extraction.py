"""Test main-text extraction on synthetic pages and against the sample's known template."""

import html
import re

import pytest

from basketlens.llm.html_extraction import select_consensus_paths, extract_main_text
from basketlens.llm.html_outline import PageOutline
from basketlens.llm.queries import page_main_texts
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import collect_ordered_by_id, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

ARTICLE_TEXT = "A long enough sentence about nothing much."


def get_main_text(page: str) -> str:
    outline = PageOutline(page)
    path = outline.best_path()
    return "" if path is None else outline.text_at(path)


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return make_df(
        spark, "page_id long, url string, html string", rows_with_ids
    ).coalesce(2)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;lt; b&#233;<b>c</b>\n d<br>e<p>f < g", "a &lt; béc d e\n\nf < g"),
        ('<script>s="</p>x"</script><!-- <p>no --><P title="a>b">yes<style>p{}', "yes"),
        ("<article><h1>T</h1><ul><li>a<li>b</ul>tail</article>", "T\n\na\n\nb\n\ntail"),
        ("<nav>menu</nav><footer>legal</footer><header><h1>Site</h1></header>", ""),
        (
            "<article>a<aside>x</aside><div class='ad-slot'>x</div><p hidden>x<p>b",
            "a\n\nb",
        ),
        (
            "<article><header><h1>T</h1>by someone</header><p>a<form>x</form></article>",
            "T\n\na",
        ),
        (
            f"<article>a</article><div id=comments><article>{ARTICLE_TEXT}</article></div>",
            "a",
        ),
        (
            f"<form><div class=sidebar-left><h1>T</h1><p>{ARTICLE_TEXT}</div></form>",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<div>hi</div><div><h1>T</h1><div class=body>{ARTICLE_TEXT}</div></div>",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=a><a href=/>{ARTICLE_TEXT * 2}</a></div><div class=b>{ARTICLE_TEXT}</div>",
            ARTICLE_TEXT,
        ),
        (
            "<div class='has-sidebar tag-social'><p>a</p><div class=sidebar>x</div></div>",
            "a",
        ),
        ("</div></b>plain text", "plain text"),
    ],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert get_main_text(page) == expected


@pytest.mark.parametrize(
    "part",
    ["<section>{}</section>", "<div>{}</div>", "<div class=row><div>{}</div></div>"],
)
def test_extracts_full_article_split_across_classless_containers(part):
    links = "<ul><li><a href=/>Home.</a> | <a href=/more>More</a></ul>"
    sections = [
        "A lead.",
        f"<h1>T</h1>{ARTICLE_TEXT * 20}",
        links,
        f"<aside>{ARTICLE_TEXT}</aside>",
        "<p>The end",
    ]
    page = f"<div class=post>{''.join(map(part.format, sections))}</div>"
    assert get_main_text(page) == f"A lead.\n\nT\n\n{ARTICLE_TEXT * 20}\n\nThe end"


def test_parses_pathological_markup_in_linear_time():
    assert get_main_text("<div>" * 100_000 + "deep") == "deep"
    assert get_main_text("text" + '<a b="' * 100_000) == "text"
    assert (
        get_main_text("<b>" * 50_000 + "text" + "</i>" * 50_000 + "<!--" * 50_000)
        == "text"
    )
    assert get_main_text(f"&#{'9' * 5_000};&#{'0' * 5_000}65;") == "\ufffdA"


def test_host_consensus_overrides_incorrect_page_level_path(spark):
    def make_page(page_number: int, story: str, comments: str) -> str:
        return f'<div class="story n{page_number}">{story}</div><div class="talk">{comments}</div>'

    misleading_page = make_page(9, "Short.", ARTICLE_TEXT)
    rows = [(f"http://A.org/{i}", make_page(i, ARTICLE_TEXT, "Hi.")) for i in range(3)]
    rows += [
        ("http://a.org/9", misleading_page),
        ("http://b.org/9", misleading_page),
        (None, misleading_page),
    ]
    rows += [("http://a.org/other", "<main>Other template</main>")]
    pages_df = make_pages_df(spark, rows)
    consensus_df = select_consensus_paths(pages_df)
    assert_rows_equal(consensus_df, [("a.org", ["/div.n.story"])])
    expected = [
        *[ARTICLE_TEXT] * 3,
        "Short.",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "Other template",
    ]
    assert (
        collect_ordered_by_id(
            extract_main_text(pages_df, consensus_df), "text", "page_id"
        )
        == expected
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    html_pages = [
        None,
        "",
        " <p> ",
        "<p>same",
        "<p>same",
        f"<p>{ARTICLE_TEXT}" * 40_000,
    ]
    pages_df = make_pages_df(spark, [("http://a.org/", page) for page in html_pages])
    pages_df = with_conflicting_columns(pages_df, "text", "host", "_host", "_paths")
    extracted_df = extract_main_text(pages_df, select_consensus_paths(pages_df))
    expected = ["", "", "", "same", "same", "\n\n".join([ARTICLE_TEXT] * 40_000)]
    assert_rows_equal(
        extracted_df["text", "host", "_host"],
        [(text, "mine", "mine") for text in expected],
    )
    assert (
        extract_main_text(
            pages_df.limit(0), select_consensus_paths(pages_df.limit(0))
        ).collect()
        == []
    )


def test_sample_main_text_matches_article_blocks(spark, sample):
    expected = []
    for page_id, url, page in collect_rows(read_corpus_table(spark, sample, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_main_texts(spark, sample).drop("path", "by_consensus"), expected
    )
