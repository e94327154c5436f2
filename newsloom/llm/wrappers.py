"""Main-text extraction by wrapper induction.

The most common layouts of a host are merged into one tree, and every page of the host is aligned
with it by simple tree matching. Text that fills the same slot on most pages is template text. The
rest is content, unless the markup identifies it as boilerplate: adverts, menus and comments also
vary from page to page, so alignment alone cannot distinguish them from the article.

A section or language edition has its own template, however small its share of the host. Wrappers
are therefore also induced for each layout and each top-level folder.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import cache, reduce
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm import tree_matching
from newsloom.llm.dom import HEADINGS, Block, Node, Page, Shape
from newsloom.llm.frames import (
    attach,
    temp_column_name,
    store,
    store_with_metrics,
    make_struct_udf,
    with_struct_fields,
)
from newsloom.operators.skew import join_lookup, top_per_group

# Max layouts merged per tree, regardless of size. Other layouts are still aligned and counted.
MERGED_LAYOUTS = 5

_SLOT_SHARE = 0.7
_GROUP_SHARE = 0.3
_PAGES_WITH_ONE_HEADLINE = 5
_MIN_SUBGROUP_HEADLINES = 5
# Most articles in a small subgroup may share a passage by chance, so smooth by adding this many
# pages without the text. Small subgroups must then be unanimous, while large ones need not be.
_SMOOTHING_PAGES = 2
_WHOLE_HOST = "host"
_FOLDER = "folder:"
_LAYOUT = "layout:"
_PROSE_TAGS = HEADINGS | {"p"}
_BLOCKS_TYPE = "array<struct<place: int, text: bigint>>"
_OUTLINE_SCHEMA = f"layout string, headline bigint, body bigint, blocks {_BLOCKS_TYPE}"
_VOTES_SCHEMA = "ballots array<struct<slot: int, text: bigint>>"


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a ``tree`` and ``template`` per ``host`` and ``group`` from ``url`` and ``html``.

    A group is a whole host, or a subgroup of its pages with the same layout or top-level folder.
    Text belongs to the template if it fills its slot on 70% of the pages that have the slot and on
    30% of the group's pages. Exact duplicates count once. To keep near-duplicate articles out of
    the template, the text must also appear with two distinct headlines or five distinct bodies in
    a host, or five distinct headlines in a subgroup. Smaller subgroups require stronger agreement.
    Rows whose URL has no host are ignored.
    """
    df = pages.select(_host().alias("host"), _folder_group().alias("folder"), "html")
    df = df.filter("host IS NOT NULL")
    outlines = with_struct_fields(
        df, make_struct_udf(_extract_outlines, _OUTLINE_SCHEMA)("html")
    )
    groups = F.array(F.lit(_WHOLE_HOST), "folder", _layout_group(F.col("layout")))
    group_pages = outlines.withColumn("group", F.explode(F.array_compact(groups)))
    keys = ["host", "group"]
    is_host = F.col("group") == _WHOLE_HOST
    # Versions of one article can dominate a small subgroup, so deduplicate subgroups by headline.
    body_key = F.when(is_host, F.col("body")).alias("body")
    representative = F.min(F.struct("layout", "blocks")).alias("page")
    articles = group_pages.groupBy(*keys, "headline", body_key).agg(representative)
    articles = store(articles.select(*keys, "headline", "body", "page.*"))

    layout_counts = articles.groupBy(*keys, "layout").count()
    top_layouts = top_per_group(
        layout_counts, keys, [F.desc("count"), "layout"], MERGED_LAYOUTS
    )
    ranked_layouts = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "layout")))["layout"], ","
    )
    group_sizes = articles.groupBy(*keys).count()
    group_sizes = group_sizes.filter(
        is_host | (F.col("count") >= _MIN_SUBGROUP_HEADLINES)
    )
    trees = (
        top_layouts.groupBy(*keys)
        .agg(ranked_layouts.alias("layouts"))
        .join(group_sizes, keys)
    )
    trees = with_struct_fields(
        trees, make_struct_udf(_merge_layouts, "tree string")("layouts")
    ).drop("layouts")
    trees = store_with_metrics(trees)

    joined = join_lookup(
        articles, trees, keys, spread_by=["headline", "body"], key_size="count"
    )
    slot_votes = F.inline(
        make_struct_udf(_compute_slot_votes, _VOTES_SCHEMA)("tree", "layout", "blocks")[
            "ballots"
        ]
    )
    votes = joined.select(
        *keys, F.col("count").alias("n_pages"), "headline", slot_votes
    )
    votes = votes.groupBy(*keys, "n_pages", "slot", "text").agg(
        F.count("*").alias("votes"),
        F.expr("min(headline) != max(headline) AS headlines_vary"),
    )
    has_host_support = F.expr(f"headlines_vary OR votes >= {_PAGES_WITH_ONE_HEADLINE}")
    has_support = F.when(is_host, has_host_support).otherwise(
        F.col("votes") >= _MIN_SUBGROUP_HEADLINES
    )
    # Few texts can meet this frequency threshold, so the lists collected below stay small.
    frequent = votes.filter(f"votes >= {_GROUP_SHARE} * n_pages").filter(has_support)
    by_slot = frequent.groupBy(*keys, "slot").agg(
        F.max("votes").alias("filled"),
        F.collect_list(F.struct("text", "votes")).alias("texts"),
    )
    slot_texts = by_slot.select("*", F.inline("texts")).dropna(subset="text")
    smoothed_total = F.col("filled") + F.when(is_host, 0).otherwise(_SMOOTHING_PAGES)
    slot_texts = slot_texts.filter(
        F.col("votes") >= F.expr(str(_SLOT_SHARE)) * smoothed_total
    ).groupBy(*keys)
    templates = slot_texts.agg(
        F.collect_list(F.struct("slot", "text")).alias("template")
    )
    return trees.frame.drop("count").join(templates, keys, "left")


def with_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add ``text``: the blocks of each page's article, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    HTML and pages without an article produce an empty string. If the URL is null or the host has
    no wrapper, extraction relies on the markup alone. An ``article`` element that is mostly
    template text is treated as a reprint and kept whole. Folder and layout templates are ignored
    if applying them would leave only headings.
    """
    wrapper = F.to_json(F.struct("tree", "template")).alias("wrapper")
    serialized = wrappers.dropna(subset="template").select("host", "group", wrapper)
    layout = make_struct_udf(_extract_outlines, _OUTLINE_SCHEMA)("html")["layout"]
    groups = {_FOLDER: _folder_group(), _LAYOUT: _layout_group(layout)}
    count_exprs = (
        f"count_if(startswith(`group`, '{prefix}')) AS `{prefix}`" for prefix in groups
    )
    serialized = store_with_metrics(serialized, *count_exprs)
    # Computing a page's layout costs an extra parse, so skip it unless layout templates exist.
    subgroups = [group for prefix, group in groups.items() if serialized.totals[prefix]]

    df, wrapper_cols = pages, []
    for group in (F.lit(_WHOLE_HOST), *subgroups):
        wrapper_cols.append(temp_column_name(df))
        lookup = replace(
            serialized,
            frame=serialized.frame.withColumnRenamed("wrapper", wrapper_cols[-1]),
        )
        df = attach(df, lookup, {"host": _host(), "group": group}, spread_by="url")
    extracted = make_struct_udf(_extract_main_texts, "text string")(
        "html", *wrapper_cols
    )
    return with_struct_fields(df, extracted).drop(*wrapper_cols)


def _host() -> Column:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(host, F.lit(""))


def _folder_group() -> Column:
    folder = F.regexp_extract("url", r"^[^/?#]*//[^/?#]*/([^/?#]+)/", 1)
    return F.concat(F.lit(_FOLDER), F.nullif(folder, F.lit("")))


def _layout_group(layout: Column) -> Column:
    return F.concat(F.lit(_LAYOUT), F.hex(F.xxhash64(layout)))


def _extract_outlines(htmls: pa.Array) -> Iterator[tuple]:
    def build_outline(page: Page) -> tuple:
        blocks = _find_candidate_blocks(page)
        headlines = [
            page.title,
            *(block.text for block in blocks if block.node.tag == "h1"),
        ]
        body_hash = _hash("\n".join(block.text for block in blocks))
        block_hashes = [(block.node.place, _hash(block.text)) for block in blocks]
        return (
            serialize(page.shape),
            _hash("\n".join(headlines)),
            body_hash,
            block_hashes,
        )

    serialize = cache(_serialize_layout)
    return zip(*(build_outline(Page(html or "")) for html in htmls.to_pylist()))


def _merge_layouts(layouts: pa.Array) -> list[list[str]]:
    trees = (
        reduce(tree_matching.merge, json.loads(f"[{text}]"))
        for text in layouts.to_pylist()
    )
    return [list(map(_serialize_layout, trees))]


def _serialize_layout(shape: Shape) -> str:
    return json.dumps(shape, separators=(",", ":"))


def _map_layout_to_slots(layout: str, tree: str) -> list[int]:
    return tree_matching.map_nodes_to_slots(json.loads(layout), json.loads(tree))


def _compute_slot_votes(
    trees: pa.Array, layouts: pa.Array, blocks: pa.Array
) -> list[list[list[tuple]]]:
    """Return each page's votes: one per distinct (slot, text), plus one (slot, null) per slot."""
    align = cache(_map_layout_to_slots)
    block_hashes = zip(
        *(field.to_numpy().tolist() for field in blocks.flatten().flatten())
    )
    alignments = map(align, layouts.to_pylist(), trees.to_pylist())
    votes = []
    for slots, n_blocks in zip(alignments, blocks.value_lengths().to_pylist()):
        slot_texts = {
            (slots[pos], text_hash) for pos, text_hash in islice(block_hashes, n_blocks)
        }
        votes.append([*slot_texts, *{(slot, None) for slot, _ in slot_texts}])
    return [votes]


def _extract_main_texts(htmls: pa.Array, *wrappers: pa.Array) -> list[list[str]]:
    get_predicate = cache(_make_template_predicate)
    texts = []
    for html, *page_wrappers in zip(
        htmls.to_pylist(), *(column.to_pylist() for column in wrappers)
    ):
        page = Page(html or "")
        blocks = _find_candidate_blocks(page)
        host_mask, *subgroup_masks = (
            get_predicate(wrapper)(page, blocks) for wrapper in page_wrappers
        )
        content = _drop_template_blocks(
            page, blocks, list(map(any, zip(host_mask, *subgroup_masks)))
        )
        if all(block.node.tag in HEADINGS for block in content):
            content = _drop_template_blocks(page, blocks, host_mask)
        texts.append(
            "\n\n".join(block.text for block in _select_article_blocks(page, content))
        )
    return [texts]


def _make_template_predicate(
    wrapper: str | None,
) -> Callable[[Page, list[Block]], list[bool]]:
    """Return a function that flags which of a page's blocks match the wrapper's template."""
    fields = json.loads(wrapper or "{}")
    template = {(entry["slot"], entry["text"]) for entry in fields.get("template", ())}
    align = cache(
        lambda shape: _map_layout_to_slots(_serialize_layout(shape), fields["tree"])
    )

    def match_template(page: Page, blocks: list[Block]) -> list[bool]:
        if not template:
            return [False] * len(blocks)
        slots = align(page.shape)
        return [(slots[b.node.place], _hash(b.text)) in template for b in blocks]

    return match_template


def _drop_template_blocks(
    page: Page, blocks: list[Block], template_mask: list[bool]
) -> list[Block]:
    reprinted = (
        _find_reprinted_nodes(page, blocks, template_mask) if any(template_mask) else ()
    )
    return [
        b
        for b, is_template in zip(blocks, template_mask)
        if not is_template or b.node in reprinted
    ]


def _find_reprinted_nodes(
    page: Page, blocks: list[Block], template_mask: list[bool]
) -> set[Node]:
    """Return the nodes in ``article`` if its body is mostly template by block count and length."""
    article_nodes = set()
    for node in page.nodes:
        if node.tag == "article" or node.parent in article_nodes:
            article_nodes.add(node)
    lengths = {True: [], False: []}
    for block, is_template in zip(blocks, template_mask):
        if block.node in article_nodes and block.node.tag not in HEADINGS:
            lengths[is_template].append(len(block.text))
    is_reprint = all(agg(lengths[True]) > agg(lengths[False]) for agg in (len, sum))
    return article_nodes if is_reprint else set()


def _find_candidate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate and link lists.

    Nodes that enclose the page's ``main``, or an ``article`` with a headline, are not boilerplate.
    """
    enclosing = set()
    for node in page.nodes:
        if node.tag == "main":
            enclosing.update(node.lineage())
        elif node.tag == "h1":
            articles = [
                ancestor for ancestor in node.lineage() if ancestor.tag == "article"
            ]
            enclosing.update(articles[-1].lineage() if articles else ())
    boilerplate = set()
    for node in page.nodes:
        if (node.is_furniture or node.parent in boilerplate) and node not in enclosing:
            boilerplate.add(node)
    candidates = (block for block in page.blocks if block.node not in boilerplate)
    return [
        block
        for block in candidates
        if block.node.tag in _PROSE_TAGS or not block.is_links
    ]


def _select_article_blocks(page: Page, blocks: list[Block]) -> list[Block]:
    """Return the content blocks inside the article container, plus the headline."""
    weights = Counter()
    for block in blocks:
        weights[block.node] += len(block.text)
    for node in reversed(page.nodes[1:]):
        weights[node.parent] += weights[node]
    headlines = [block.node for block in blocks if block.node.tag == "h1"]
    article_nodes = {
        _find_article_container(
            page, weights, {n for node in headlines for n in node.lineage()}
        )
    }
    for node in page.nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    if article_nodes.isdisjoint(headlines):
        article_nodes.update(headlines[:1])
    return [block for block in blocks if block.node in article_nodes]


def _find_article_container(
    page: Page, weights: Counter, headline_ancestors: set[Node]
) -> Node:
    """Return the ``article``, or the deepest element with most content and no prose siblings."""
    container = page.nodes[0]
    for tag in ("article", "main"):
        matches = (node for node in page.nodes if node.tag == tag)
        candidates = [
            n
            for n in matches
            if n in headline_ancestors or 3 * weights[n] >= weights[container]
        ]
        if candidates:
            container = max(
                candidates, key=lambda node: (node in headline_ancestors, weights[node])
            )
            break
    while container.tag != "article":
        children = [
            node for node in page.nodes if node.parent is container and weights[node]
        ]
        heaviest = max(children, key=weights.get, default=None)
        if (
            not children
            or not heaviest.shapes
            or 3 * weights[heaviest] < 2 * weights[container]
        ):
            break
        if any(
            child.tag == "p" or child.tag == heaviest.tag == "section"
            for child in children
        ):
            break
        container = heaviest
    return container


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
