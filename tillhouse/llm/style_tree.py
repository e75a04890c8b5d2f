"""Main text extraction from web pages using a per-site style tree.

Pages from the same host are merged into one tree. A node whose children or text are the same across
pages belongs to the site template; a node that varies carries content. Both kinds of variation are
measured as entropy. See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data
Mining" (2003).

The tree is a table with one row per node, built by aggregation, so no task has to hold a full site.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.html_tree import Block, Page, digest, normalize_numbers
from tillhouse.llm.tasks import Columns, broadcast_if_small, map_chunks, stored
from tillhouse.operators.skew import salted_join

# Maximum length of a text that may be treated as a template with a date or count filled in.
_TEMPLATE_CHARS = 200


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for pruning branches of a site's style tree from its pages.

    A branch is pruned if its importance is below ``min_importance``, or if it has a fixed position
    in the layout and less than ``min_information`` of its parent's information (e.g. a rotating
    ad). Only branches on at least ``min_pages`` pages are considered, regardless of site size.

    ``min_share`` does not affect results. Few branches appear on that fraction of a site's pages,
    so they are joined to all its pages as one list. Rarer branches are joined only to the pages
    that contain them.

    Entropy is uninformative for sites with few pages, and classifies reader comments as content.
    With ``trust_markup``, anything a page marks up as boilerplate or places outside its article is
    also removed, and no part of that article is pruned for low information.
    """

    min_importance: float = 0.4
    min_information: float = 0.15
    min_pages: int = 3
    min_share: float = 0.01
    trust_markup: bool = True


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``node``, with its page count and ``lineage`` to the root.

    ``presentation`` is the entropy of the node's child sequences, and ``content`` is the entropy of
    its text blocks, weighted by ``chars``. Both range from 0 (identical on all pages) to 1
    (different on every page, or present on only one).
    """
    schema = "lineage array<long>, is_running_text boolean, feature long, chars long, pages long"
    partial_counts = map_chunks(
        pages.select(_site_key(), "html"), _count_node_features, schema, "html"
    )
    features = partial_counts.groupBy("lineage", "is_running_text", "feature", "chars")
    page_count, chars = col("pages"), col("chars")
    style_page_count = when(chars == 0, page_count)
    nodes = (
        features.agg(F.sum(page_count).alias("pages"))
        .groupBy("lineage", "is_running_text")
        .agg(
            F.sum(style_page_count).alias("pages"),
            F.sum(page_count * chars).alias("chars"),
            F.sum(style_page_count * log(page_count)).alias("style_sameness"),
            F.sum(page_count * chars * log(page_count)).alias("text_sameness"),
        )
    )

    def entropy(log_sum_col: str, weight: Column) -> Column:
        return 1 - nvl(try_divide(log_sum_col, weight * log(page_count)), lit(0))

    return nodes.select(
        element_at("lineage", -1).alias("site"),
        col("lineage")[0].alias("node"),
        "lineage",
        "is_running_text",
        "pages",
        "chars",
        entropy("style_sameness", page_count).alias("presentation"),
        when(chars > 0, entropy("text_sameness", chars)).alias("content"),
    )


def compute_branch_importance(tree: DataFrame, attenuation: float = 0.9) -> DataFrame:
    """Compute the ``importance`` of the branch rooted at each ``node`` of a style tree.

    Importance is a weighted average of the branch's highest content entropy and the node's own
    presentation entropy. Running text uses its parent's presentation entropy if that is higher, so
    a recurring heading among paragraphs with varying layouts counts as part of the article.

    ``information`` is the branch's entropy-weighted text length per page as a fraction of its
    parent's, and ``setting`` is the parent's presentation entropy.
    """
    descendants = tree.select(explode("lineage").alias("node"), "content", "chars")
    branch_aggs = F.max("content").alias("richest"), F.sum(
        expr("content * chars")
    ).alias("amount")
    branches = tree.join(
        descendants.groupBy("node").agg(*branch_aggs), "node"
    ).withColumns({"amount": col("amount") / col("pages"), "parent": get("lineage", 1)})
    branches = stored(branches)
    parents = branches.select("node", "presentation", "amount").toDF(
        "parent", "setting", "whole"
    )
    weighted_entropy = attenuation * col("richest") + (1 - attenuation) * col(
        "presentation"
    )
    return salted_join(branches, parents, ["parent"], "left").select(
        *tree.columns,
        "setting",
        greatest(weighted_entropy, when(col("is_running_text"), col("setting"))).alias(
            "importance"
        ),
        try_divide("amount", "whole").alias("information"),
    )


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. A null page or one without text gives an empty string. A page
    whose URL has no host is treated as its own site. Tree pruning is skipped if it would remove all
    of a page's text, e.g. on a site whose pages are all duplicates. There is no limit on page
    length or nesting depth. Duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output.
    """
    tree = stored(build_style_tree(pages))
    site_sizes = tree.filter("node = site").select(
        "site", col("pages").alias("site_pages")
    )
    is_template = col("importance") < config.min_importance
    has_fixed_position = ~col("is_running_text") & (
        col("setting") < config.min_importance
    )
    is_minor = has_fixed_position & (col("information") < config.min_information)
    prune_candidates = compute_branch_importance(tree).filter(is_template | is_minor)
    prunable = salted_join(prune_candidates, site_sizes, ["site"]).filter(
        col("pages") >= config.min_pages
    )
    is_common = col("pages") >= config.min_share * col("site_pages")
    flag_cols = is_template.alias("is_template"), is_common.alias("is_common")
    boilerplate = stored(prunable.select("site", "node", *flag_cols))

    def extract_row_text(row: dict) -> str:
        template_nodes = {*(row["template"] or ()), *(row["rare_template"] or ())}
        minor_nodes = {*(row["minor"] or ()), *(row["rare_minor"] or ())}
        return _extract_page_text(
            Page(row["site"], row["html"]), template_nodes, minor_nodes, config
        )

    def extract_batch_text(rows: pa.RecordBatch) -> Iterator[Columns]:
        yield [
            rows["page_id"],
            rows["url"],
            list(map(extract_row_text, rows.to_pylist())),
        ]

    pages_with_site = pages.select(
        col("page_id").cast("long"), "url", "html", _site_key()
    )
    pages_with_rare_nodes = _with_rare_boilerplate(
        pages_with_site, boilerplate.filter("not is_common"), config
    )
    annotated_pages = salted_join(
        pages_with_rare_nodes,
        _listed(boilerplate.filter("is_common"), "site"),
        ["site"],
        "left",
    )
    return map_chunks(
        annotated_pages,
        extract_batch_text,
        "page_id long, url string, text string",
        "html",
    )


def _listed(boilerplate: DataFrame, key_col: str) -> DataFrame:
    """Collect the distinct ``template`` and ``minor`` (low-information) nodes per ``key_col``."""
    is_template = col("is_template")
    node = col("node")
    node_lists = boilerplate.groupBy(key_col).agg(
        collect_set(when(is_template, node)).alias("template"),
        collect_set(when(~is_template, node)).alias("minor"),
    )
    return stored(node_lists)


def _with_rare_boilerplate(
    pages: DataFrame, rare_nodes: DataFrame, config: PruningConfig
) -> DataFrame:
    """Add the ``rare_template`` and ``rare_minor`` nodes that contain each page's text blocks."""
    if rare_nodes.isEmpty():
        null_array = lit(None).cast("array<long>")
        return pages.withColumns(
            {"rare_template": null_array, "rare_minor": null_array}
        )

    def get_node_keys(row: dict) -> list[int]:
        blocks = _get_candidate_blocks(Page(row["site"], row["html"]), config)
        return list({key for block in blocks for key in block.element.node.lineage()})

    def extract_batch_nodes(rows: pa.RecordBatch) -> Iterator[Columns]:
        yield [rows["page"], list(map(get_node_keys, rows.to_pylist()))]

    # Hash collisions are harmless: pages share node lists, but each prunes only its own nodes.
    keyed_pages = pages.withColumn("page", xxhash64("page_id", "url", "html"))
    sites = broadcast_if_small(stored(rare_nodes.select("site").distinct()))
    affected_pages = salted_join(keyed_pages, sites, ["site"], "left_semi").select(
        "page", "site", "html"
    )
    page_nodes = stored(
        map_chunks(
            affected_pages, extract_batch_nodes, "page long, nodes array<long>", "html"
        )
    )
    matched_nodes = salted_join(
        page_nodes.select("page", explode("nodes").alias("node")), rare_nodes, ["node"]
    )
    node_lists = _listed(matched_nodes, "page").toDF(
        "page", "rare_template", "rare_minor"
    )
    return salted_join(keyed_pages, node_lists, ["page"], "left").drop("page")


def _site_key() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
    )
    host_hash = xxhash64(regexp_replace(host, r":\d*$", ""))
    return (
        when(host != "", host_hash).otherwise(xxhash64("url", "page_id")).alias("site")
    )


def _count_node_features(rows: pa.RecordBatch) -> Iterator[Columns]:
    """Count a batch's pages per node and style or text feature. Styles have ``chars`` set to 0."""
    page_counts: Counter[tuple] = Counter()
    for row in rows.to_pylist():
        page = Page(row["site"], row["html"])
        node_attrs = {
            key: (tuple(n.lineage()), n.is_running_text)
            for key, n in page.nodes.items()
        }
        page_counts.update(
            (*node_attrs[n.key], digest(" ".join(n.children)), 0)
            for n in page.nodes.values()
        )
        page_counts.update(
            {
                (*node_attrs[b.element.node.key], *_text_feature(b.text))
                for b in page.blocks
            }
        )
    yield [*map(list, zip(*page_counts, strict=True)), list(page_counts.values())]


def _text_feature(text: str) -> tuple[int, int]:
    if len(text) <= _TEMPLATE_CHARS and 2 * len(
        template := normalize_numbers(text)
    ) > len(text):
        text = template
    return digest(text), len(text)


def _extract_page_text(
    page: Page, template_nodes: set[int], minor_nodes: set[int], config: PruningConfig
) -> str:
    pruned_in_article = template_nodes
    pruned_elsewhere = template_nodes | minor_nodes

    def is_content(block: Block) -> bool:
        element = block.element
        is_article_text = (
            element.tag == "h1" or config.trust_markup and element.in_article
        )
        return (pruned_in_article if is_article_text else pruned_elsewhere).isdisjoint(
            element.node.lineage()
        )

    blocks = _get_candidate_blocks(page, config)
    return "\n".join(block.text for block in list(filter(is_content, blocks)) or blocks)


def _get_candidate_blocks(page: Page, config: PruningConfig) -> list[Block]:
    return (
        _filter_content_by_markup(page.blocks) if config.trust_markup else page.blocks
    )


def _filter_content_by_markup(blocks: list[Block]) -> list[Block]:
    """Return the blocks that the page's markup identifies as content.

    A wrapper may be named after a sidebar it contains, so the article that holds the headline is
    never treated as boilerplate.
    """
    elements = (block.element for block in blocks)
    max_boilerplate_level = min(
        (e.furniture for e in elements if e.tag == "h1" and e.in_article), default=0
    )
    content = [
        block for block in blocks if block.element.furniture <= max_boilerplate_level
    ]
    return (
        [block for block in content if block.element.in_article]
        or [
            block
            for block in content
            if block.element.in_main and not block.is_mostly_links
        ]
        or [block for block in content if not block.is_mostly_links]
    )
