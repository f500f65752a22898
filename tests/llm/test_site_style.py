"""Tests for main-text extraction. The sites and their pages are synthetic."""

import html
import re
from collections import Counter

import pytest

from lapsewise.llm.page_outline import parse_outline
from lapsewise.llm.queries import page_main_text
from lapsewise.llm.site_style import extract_main_text
from lapsewise.llm.tables import read_corpus
from tests.llm.support import (
    SAMPLE,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import as_dicts, get_data_dir


def load_sample_articles() -> dict[int, str]:
    articles = {}
    for page in read_sample_rows("pages"):
        inner_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(split_words(html.unescape(part)))
            for part in re.split("<[^>]*>", inner_html)
        )
        articles[page["page_id"]] = "\n".join(filter(None, blocks))
    return articles


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}" for line in text.split("\n"))


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = make_corpus_df(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    extracted_df = extract_main_text(
        add_conflicting_columns(pages_df, "text", "page", "host", "noisy"), **options
    )
    return [row["text"] for row in as_dicts(extracted_df.orderBy("page_id"))]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;</p>d<br>e",
            ["a bc &lt; é\xa0", "d", "e"],
        ),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', ["x"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<p>a<span hidden>b</span><svg><text>c</text></svg>d</div></p>", ["ad"]),
        ("1 < 2 &#" + "9" * 5000 + "; <a href='cut off", ["1 < 2 \ufffd"]),
    ],
    ids=["references", "invisible", "unclosed", "hidden", "broken"],
)
def test_parsed_blocks_match_browser_rendering(markup, blocks):
    assert [block.text for block in parse_outline(markup)[1]] == blocks


def test_extracts_articles_from_sample_pages(spark):
    rows = as_dicts(page_main_text(spark, get_data_dir(SAMPLE)))
    assert {row["page_id"]: row["text"] for row in rows} == load_sample_articles()
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_style_tree_alone_preserves_articles_and_is_exact_on_article_heavy_sites(spark):
    pages_df = read_corpus(spark, get_data_dir(SAMPLE), "pages")
    rows = as_dicts(extract_main_text(pages_df, trust_markup=False))
    articles = load_sample_articles()
    article_margin_by_host = Counter()
    for row in rows:
        visible_chars = sum(len(block.text) for block in parse_outline(row["html"])[1])
        article_margin_by_host[row["url"].split("/")[2]] += (
            len(articles[row["page_id"]]) - 0.6 * visible_chars
        )
        assert articles[row["page_id"]] in row["text"]
    article_heavy_rows = [
        row for row in rows if article_margin_by_host[row["url"].split("/")[2]] > 0
    ]
    assert len(article_heavy_rows) >= 0.99 * len(rows)
    assert all(row["text"] == articles[row["page_id"]] for row in article_heavy_rows)


def test_learns_unmarked_site_template_despite_duplicate_pages(spark, like_a_cluster):
    def build_page(seed: int) -> str:
        ad_html = f"<div><div>Offer number {seed % 2}</div></div>"
        article_html = to_html_paragraphs(
            f"{generate_text(seed, 60)}\nThanks for reading"
        )
        return f"<div>Home | About</div>{ad_html}<div id=p{seed}>{article_html}</div><div>Imprint</div>"

    seeds = [*range(30), *[0] * 60]
    texts = extract_texts(
        spark, [("http://a.test/", build_page(seed)) for seed in seeds]
    )
    assert texts == [f"{generate_text(seed, 60)}\nThanks for reading" for seed in seeds]


def test_removes_marked_boilerplate_and_handles_edge_cases(spark):
    article = generate_text(1, 120)
    long_text = generate_text(2, 100_000)
    semantic_html = (
        "<header>Site</header><div class='layout has-sidebar'><article><header><h1>Title</h1>"
        f"</header>{to_html_paragraphs(article)}<div class=ad-slot>Buy</div><form>Join</form>"
        "<section id=comments><article>First!</article></section></article><div>More</div></div>"
    )
    pages = [
        ("http://one.test/", semantic_html),
        (
            None,
            f"<ul><li><a href=/>Home</a></ul>{'<div>' * 3000}{to_html_paragraphs(long_text)}",
        ),
        (
            "http://twins.test/a",
            f"<div>Menu</div><div>{to_html_paragraphs(article)}</div>",
        ),
        (
            "http://twins.test/b",
            f"<div>Menu</div><div>{to_html_paragraphs(article)}<p>x</div>",
        ),
        ("http://blank.test/", None),
        ("http://blank.test/", ""),
    ]
    expected = [f"Title\n{article}", long_text, article, f"{article}\nx", "", ""]
    assert extract_texts(spark, pages) == expected


def test_main_branch_keeps_full_article_and_excludes_unmarked_comments(spark):
    body = generate_text(1, 240)
    ending = generate_text(2, 24)
    comment = generate_text(3, 60)
    body_html = to_html_paragraphs(body)
    ending_html = to_html_paragraphs(ending)
    layouts = [
        f"<div><section>{body_html}</section><section>{ending_html}</section></div>",
        f"<div><div>{body_html}</div>{ending_html}</div>",
        f"<div><div class=a>{body_html}</div><div class=a>{ending_html}</div></div>",
    ]
    pages = [
        f"{layout}<div><div>{to_html_paragraphs(comment)}</div></div>"
        for layout in layouts
    ]
    pages.append(
        f"<form><nav>Menu</nav><div><h1>Title</h1><div>{body_html}</div></div></form>"
    )

    texts = extract_texts(
        spark, [(f"http://{i}.test/", page) for i, page in enumerate(pages)]
    )

    assert texts == [f"{body}\n{ending}"] * 3 + [f"Title\n{body}"]


@pytest.mark.parametrize("trust_markup", [True, False])
def test_preserves_lead_and_body_on_site_with_one_very_long_page(spark, trust_markup):
    layouts = [
        ("<main><div class=lead><p>{}</div><div class=body>{}</div></main>", 36),
        ("<div><div class=lead><p>{}</div><div class=body>{}</div></div>", 4),
        ("<div><div><p>{}</div></div><div><div>{}</div></div>", 4),
        ("<div><div class=lead>{}</div><div class=body>{}</div></div>", 48),
    ]
    pages, expected = [], []
    for site, (layout, lead_words) in enumerate(layouts):
        for seed, body_words in enumerate([84, 84, 84, 20_000]):
            lead = generate_text(100 + seed, lead_words).replace("\n", " ")
            body = generate_text(seed, body_words)
            article_html = layout.format(lead, to_html_paragraphs(body))
            pages.append(
                (
                    f"http://{site}.test/",
                    f"<div>Home</div>{article_html}<div><p>Imprint</div>",
                )
            )
            expected.append(f"{lead}\n{body}")
    assert extract_texts(spark, pages, trust_markup=trust_markup) == expected


def test_preserves_full_article_marked_by_main_tag_or_role(spark):
    body = generate_text(1, 240)
    inner_html = f"<div>In short</div><div class=body>{to_html_paragraphs(body)}</div>"
    pages = [
        (None, f"<main>{inner_html}</main>"),
        (None, f"<div role=main>{inner_html}</div>"),
    ]
    assert extract_texts(spark, pages) == [f"In short\n{body}"] * 2


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []
