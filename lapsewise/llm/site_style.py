"""Extract the main text of web pages by comparing pages from the same site.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003).
The pages of a host are merged into a site style tree, where elements with the same DOM path share
a node. Entropy measures how much a node's presentation and content vary across pages, and its
importance is that entropy times its average text length per page. Importance is summed over
subtrees. Each page keeps the subtree that holds most of the importance and the entire article,
excluding low-entropy nodes; menus, ads and footers fall in other subtrees.

The tree is a DataFrame with one row per node, built by aggregation, so it scales to any host size.
"""

from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lapsewise.llm.frames import (
    null_to_empty,
    unwrap_columns,
    workspace,
    wrap_columns,
    wrapped_column,
)
from lapsewise.llm.page_outline import (
    Element,
    subtree_totals,
    find_boilerplate_elements,
    parse_outline,
)
from lapsewise.llm.urls import url_host
from lapsewise.operators.joins import join_lookup
from lapsewise.sources.scratch import materialize

CONTENT_WEIGHT = 0.9
# A subtree is minor if it is below this share of both the site's average page and the current page.
MINOR_SHARE = 0.25

_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_CONTENT = pa.struct({"block": pa.int64(), "chars": pa.int64()})
_NODE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "content": pa.list_(_CONTENT)}
)


class _NodeScore(NamedTuple):
    entropy: float
    importance: float


def extract_main_text(
    pages: DataFrame,
    main_share: float = 0.6,
    min_entropy: float = 0.35,
    trust_markup: bool = True,
) -> DataFrame:
    """Add ``text``, the main text of each ``html``, grouping pages into sites by ``url`` host.

    The text comes from the deepest subtree that holds ``main_share`` of the page's importance
    without splitting an article, excluding nodes below ``min_entropy``. High-entropy sibling
    paragraphs, such as a lead next to the body, are kept unless they are minor and in a separate
    container after the article. Scripts, styles and markup are stripped. The remaining blocks have
    character references decoded and whitespace collapsed, and are joined with newlines.

    User comments vary as much as articles do, and a single-page site has nothing to compare. With
    ``trust_markup``, elements marked up as comments, ads or similar, link lists, and anything
    outside a marked article therefore get no importance; that article's own text is always kept.

    A null or empty page yields empty text, and long or malformed pages are parsed in full. A page
    without a host is treated as its own site. Duplicate pages count once in the tree, but each row
    gets its text. An existing ``text`` column is overwritten and others pass through. Empty input
    returns an empty DataFrame.
    """
    if not 0.5 < main_share <= 1:
        raise ValueError("main_share must lie in (0.5, 1]")
    page_key = F.unhex(F.md5(F.concat_ws("/", url_host("url"), null_to_empty("html"))))
    with workspace(pages.sparkSession, "page-nodes") as materialize_result:
        site_pages = pages.select(
            page_key.alias("page"), url_host("url").alias("host"), "html"
        )
        site_pages = site_pages.where("host != ''")
        outlines = materialize(
            site_pages.select("page", _page_nodes().alias("nodes")), "outlines"
        )
        element_nodes = outlines.select(
            "page", F.posexplode("nodes.node").alias("element", "node")
        )
        page_scores = join_lookup(
            element_nodes, _build_style_tree(outlines), "node"
        ).groupBy("page")
        page_scores = materialize_result(
            page_scores.agg(
                F.collect_set(F.struct("element", *_NodeScore._fields)).alias("nodes")
            )
        )

    def extract_page(html: str | None, nodes: list[dict] | None) -> str:
        elements, blocks = parse_outline(html or "")
        site_scores = {node.pop("element"): _NodeScore(**node) for node in nodes or ()}
        scores = _score_elements(elements, site_scores, min_entropy, trust_markup)
        main_elements = (
            _find_main_subtree(elements, scores, main_share, trust_markup)
            & scores.keys()
        )
        return "\n".join(text for element, text in blocks if element in main_elements)

    @F.arrow_udf("string")
    def extract_batch(htmls: pa.Array, node_lists: pa.Array) -> pa.Array:
        texts = [
            extract_page(html.as_py(), nodes.as_py())
            for html, nodes in zip(htmls, node_lists)
        ]
        return pa.array(texts, pa.string())

    scored_pages = wrap_columns(pages, page=page_key).join(page_scores, "page", "left")
    return unwrap_columns(
        scored_pages, text=extract_batch(wrapped_column("html"), "nodes")
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``entropy`` (0 to 1) and ``importance`` for nodes that have text and multiple pages.

    The logarithm base is the node's page count. The presentation term is the entropy of the node's
    styles. The content term is one minus the entropy of each block's distribution over pages,
    averaged with block length as the weight.
    """
    distinct_outlines = outlines.select("nodes").distinct()
    nodes = materialize(distinct_outlines.select(F.inline("nodes")), "nodes")
    count = F.col("count")
    total_chars = F.col("count") * F.col("chars")
    styles = nodes.groupBy("node", "style").count().groupBy("node")
    style_stats = styles.agg(
        F.sum(count).alias("pages"),
        _weighted_mean(F.log(count), count).alias("style_spread"),
    )
    blocks = (
        nodes.select("node", F.inline("content"))
        .groupBy("node", "block", "chars")
        .count()
    )
    content_stats = blocks.groupBy("node").agg(
        F.sum(total_chars).alias("text_chars"),
        _weighted_mean(F.log(count), total_chars).alias("block_spread"),
    )
    spread = CONTENT_WEIGHT * F.col("block_spread") + (1 - CONTENT_WEIGHT) * F.col(
        "style_spread"
    )
    entropy = F.round(1 - F.try_divide(spread, F.log("pages")), 6)
    importance = entropy * F.col("text_chars") / F.col("pages")
    node_stats = style_stats.where("pages > 1").join(content_stats, "node")
    return node_stats.select(
        "node", entropy.alias("entropy"), importance.alias("importance")
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _page_nodes() -> Column:
    """Map each ``html`` element to its node id in the ``host`` tree, style hash and text blocks."""

    @F.arrow_udf(from_arrow_type(pa.list_(_NODE)))
    def map_to_tree(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        nodes = [
            _extract_nodes(host.as_py(), html.as_py() or "")
            for host, html in zip(hosts, htmls)
        ]
        return pa.array(nodes, pa.list_(_NODE))

    return map_to_tree("host", "html")


def _extract_nodes(
    host: str, html: str
) -> list[tuple[int, int, list[tuple[int, int]]]]:
    elements, blocks = parse_outline(html)
    contents = [set() for _ in elements]
    for element, text in blocks:
        contents[element].add((_hash(text), len(text)))
    # Siblings with the same signature are matched by position, across pages with the same count.
    sibling_counts = Counter(
        (element.parent, element.tag, element.names) for element in elements
    )
    seen, nodes = Counter(), []
    for element, content in zip(elements, contents):
        signature = element.parent, element.tag, element.names
        seen[signature] += 1
        parent_id = nodes[element.parent][0] if nodes else host
        node_id = _hash(
            f"{parent_id}/{element.tag}{element.names}/{seen[signature]}/{sibling_counts[signature]}"
        )
        nodes.append((node_id, _hash(" ".join(element.style)), sorted(content)))
    return nodes


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _score_elements(
    elements: list[Element],
    site_scores: dict[int, _NodeScore],
    min_entropy: float,
    trust_markup: bool,
) -> dict[int, _NodeScore]:
    """Return the entropy and importance of each element whose text may belong to the article."""
    boilerplate = find_boilerplate_elements(elements) if trust_markup else ()
    scores = {
        idx: site_scores.get(idx, _NodeScore(1.0, element.chars))
        for idx, element in enumerate(elements)
        if element.chars and idx not in boilerplate
    }
    candidates = {
        idx: score
        for idx, score in scores.items()
        if score.entropy >= min_entropy or (trust_markup and elements[idx].is_article)
    }
    # On near-duplicate pages even the article has low entropy, but it holds most of the text.
    half_chars = sum(element.chars for element in elements) / 2
    fallback = {
        idx: _NodeScore(1.0, elements[idx].chars)
        for idx in scores
        if elements[idx].chars > half_chars
    }
    return candidates or fallback


def _find_main_subtree(
    elements: list[Element],
    scores: dict[int, _NodeScore],
    main_share: float,
    trust_markup: bool,
) -> set[int]:
    """Descend from the root while a child holds ``main_share``, and return the final subtree.

    The descent stops at an element that is a complete article: it is marked up as one, directly
    contains prose or repeated sections, or descending would drop a headline or other article text.
    """

    def sum_subtrees(value_fn: Callable[[Element, _NodeScore], float]) -> list[float]:
        values = {idx: value_fn(elements[idx], score) for idx, score in scores.items()}
        return subtree_totals(
            elements, (values.get(idx, 0) for idx in range(len(elements)))
        )

    importance = sum_subtrees(lambda _, score: score.importance)
    # One very long page skews the site averages, but not a subtree's weight on this page.
    page_weight = sum_subtrees(lambda element, score: score.entropy * element.chars)
    n_headlines = sum_subtrees(lambda element, _: "h1" in element.style)
    n_prose = sum_subtrees(lambda element, _: _has_prose(element))
    children = defaultdict(set)
    for idx, element in enumerate(elements):
        children[element.parent].add(idx)
    section_counts = Counter(
        (element.parent, element.tag, element.names)
        for idx, element in enumerate(elements)
        if importance[idx] and (element.names or element.tag == "section")
    )
    article_roots = {
        parent for (parent, _, _), count in section_counts.items() if count > 1
    }
    article_roots |= {idx for idx in scores if _has_prose(elements[idx])}
    if trust_markup:
        article_roots |= {
            idx for idx, element in enumerate(elements) if element.is_article
        }

    def would_drop_article_text(idx: int) -> bool:
        parent = elements[idx].parent
        is_minor = all(
            totals[parent] - totals[idx] < MINOR_SHARE * totals[0]
            for totals in (importance, page_weight)
        )
        # If this subtree has a headline and all the prose, sibling text is unmarked boilerplate.
        if n_headlines[idx] and n_prose[idx] == n_prose[parent]:
            return trust_markup and not is_minor
        # Otherwise sibling text is separate only if its container follows the article's container.
        siblings = [
            sibling for sibling in children[parent] - {idx} if page_weight[sibling]
        ]
        is_separate = all(
            n_prose[idx] > 1 and sibling > idx and sibling not in scores
            for sibling in siblings
        )
        return parent in scores or not (is_minor and is_separate)

    main_root, subtree = 0, {0}
    for idx, element in enumerate(elements):
        has_main_share = importance[idx] >= main_share * importance[0] > 0
        can_descend = (
            element.parent == main_root
            and main_root not in article_roots
            and n_headlines[idx] == n_headlines[0]
        )
        if has_main_share and can_descend and not would_drop_article_text(idx):
            main_root, subtree = idx, {idx}
        elif element.parent in subtree:
            subtree.add(idx)
    return subtree


def _has_prose(element: Element) -> bool:
    return not _PROSE_TAGS.isdisjoint(element.style)
