"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed element subtrees. Spark counts the subtrees per
host and per section (the first directory in the URL path). Subtrees that recur across many pages of
a host or section are removed from all its pages. Page-specific boilerplate, such as ads and reader
comments, can't be detected by frequency, so it is filtered by markup: tags, roles and class names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.batches import flat_map_rows
from skyledger.llm.columns import let, null_to_empty
from skyledger.llm.html_outline import UNMARKED, parse_outline
from skyledger.llm.skew import salted_join
from skyledger.llm.urls import extract_host, extract_path
from skyledger.workspace import materialize_to_parquet

BROADCAST_THRESHOLD_BYTES = 32 << 20

_SCOPES = ("host", "section")
_OUTLINES_SCHEMA = (
    "page_id long, url string, host string, section string, content long, "
    "blocks array<struct<text:string,zone:byte>>, "
    "subtrees array<struct<hash:long,first:int,end:int,is_prose:boolean>>"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum page count and fraction, per host or section, for a subtree to count as template."""

    min_pages: int
    min_share: float

    def holds(self) -> Column:
        n_pages = F.col("n_pages")
        return (n_pages >= self.min_pages) & (
            n_pages >= self.min_share * F.col("scope_pages")
        )


def extract_main_text(
    pages: DataFrame,
    layout_threshold: TemplateThreshold = TemplateThreshold(2, 0.2),
    prose_threshold: TemplateThreshold = TemplateThreshold(4, 0.75),
    trust_markup: bool = True,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return `page_id`, `url`, the `text` extracted from `html`, and `n_template_blocks` per page.

    Character references are decoded, whitespace is collapsed and blocks are joined with one space.
    Articles quote each other, so paragraphs and subtrees that contain most of a page's text use
    `prose_threshold`; other subtrees use `layout_threshold`. Duplicate pages count once, so an
    article is retained however often it is repeated. If `trust_markup` is false, only templates
    are removed.

    Null HTML yields empty text. A page without a host has no template. Every row is returned, even
    with a null id. Templates are broadcast up to `broadcast_bytes`; above that, the join is salted.
    """
    url = F.col("url")
    scoped_pages = pages.select(
        F.col("page_id").cast("long"),
        url,
        extract_host(url),
        _extract_section(url),
        null_to_empty("html"),
    )
    outlines = materialize_to_parquet(
        flat_map_rows(scoped_pages, _parse_outline_row, _OUTLINES_SCHEMA),
        "outlines",
        "zstd",
    )
    templates = materialize_to_parquet(
        _detect_templates(outlines, layout_threshold, prose_threshold), "templates"
    )
    joined = _with_templates(outlines, templates, broadcast_bytes)

    blocks = F.col("blocks")
    template_indices = F.col("deleted")
    remaining_indices = F.array_except(
        F.transform(blocks, lambda _, i: i), template_indices
    )
    remaining_blocks = F.transform(remaining_indices, lambda i: blocks[i])
    content_blocks = (
        let(remaining_blocks, _select_content_blocks)
        if trust_markup
        else remaining_blocks
    )
    return joined.withColumn("deleted", _template_block_indices()).select(
        "page_id",
        "url",
        F.array_join(content_blocks["text"], " ").alias("text"),
        F.size(template_indices).cast("long").alias("n_template_blocks"),
    )


def _extract_section(url: Column) -> Column:
    """Return the host and first path directory. A host's root-level pages share one section."""
    return F.concat_ws(
        "/", extract_host(url), F.regexp_extract(extract_path(url), "^/([^/]*)/", 1)
    )


def _parse_outline_row(
    page_id: int | None, url: str | None, host: str, section: str, html: str
) -> Iterator[tuple]:
    outline = parse_outline(html)
    best_zone = max([UNMARKED, *(zone for _, zone in outline.blocks)])
    content_texts = [text if zone == best_zone else "" for text, zone in outline.blocks]
    offsets = list(accumulate(map(len, content_texts), initial=0))
    subtrees = [
        (
            digest,
            start,
            end,
            is_prose or 2 * (offsets[end] - offsets[start]) > offsets[-1],
        )
        for digest, start, end, is_prose in outline.subtrees
    ]
    content_hash = xxh64_intdigest("".join(content_texts).encode()) >> 1
    yield page_id, url, host, section, content_hash, outline.blocks, subtrees


def _detect_templates(
    outlines: DataFrame,
    layout_threshold: TemplateThreshold,
    prose_threshold: TemplateThreshold,
) -> DataFrame:
    """Return the subtree hashes that meet each threshold, per `scope` (host or section).

    A hash must occur in a fixed fraction of pages, so the number of hashes per scope is bounded by
    its mean subtrees per page divided by that fraction, regardless of page count.
    """
    distinct_pages = (
        outlines.where(F.col("host") != "")
        .select(*_SCOPES, "content", F.array_distinct("subtrees.hash").alias("hashes"))
        .withColumn("scope", F.explode(F.array(*_SCOPES)))
        .groupBy("scope", "content")
        .agg(F.min("hashes").alias("hashes"))
    )
    page_counts = distinct_pages.groupBy("scope").agg(F.count("*").alias("scope_pages"))
    recurring_subtrees = (
        distinct_pages.select("scope", F.explode("hashes").alias("hash"))
        .groupBy("scope", "hash")
        .agg(F.count("*").alias("n_pages"))
        .where(
            F.col("n_pages")
            >= min(layout_threshold.min_pages, prose_threshold.min_pages)
        )
    )
    return (
        salted_join(
            materialize_to_parquet(recurring_subtrees, "subtrees"),
            page_counts,
            ["scope"],
            spread_by="hash",
        )
        .where(layout_threshold.holds() | prose_threshold.holds())
        .groupBy("scope")
        .agg(
            F.collect_list(F.when(layout_threshold.holds(), F.col("hash"))).alias(
                "layout"
            ),
            F.collect_list(F.when(prose_threshold.holds(), F.col("hash"))).alias(
                "prose"
            ),
        )
    )


def _with_templates(
    outlines: DataFrame, templates: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Left-join templates to the outlines as `of_host` and `of_section`, null where unmatched."""
    hashes = F.struct("layout", "prose")
    host_templates, section_templates = (
        templates.select("scope", hashes).toDF(s, f"of_{s}") for s in _SCOPES
    )
    row_bytes = F.octet_length("scope") + 8 * (F.size("layout") + F.size("prose")) + 64
    if (
        len(_SCOPES) * (templates.agg(F.sum(row_bytes)).first()[0] or 0)
        <= broadcast_bytes
    ):
        joined = outlines.join(F.broadcast(host_templates), "host", "left")
        return joined.join(F.broadcast(section_templates), "section", "left")
    # Join host and section templates first so the pages are shuffled once instead of twice.
    sections = materialize_to_parquet(outlines.select(*_SCOPES).distinct(), "sections")
    template_lookup = salted_join(sections, host_templates, ["host"], "section", "left")
    template_lookup = template_lookup.drop("host").join(
        section_templates, "section", "left"
    )
    return salted_join(outlines, template_lookup, ["section"], "page_id", "left")


def _template_block_indices() -> Column:
    """Return the indices of a page's blocks that fall within a host or section template subtree."""

    def is_template(subtree: Column) -> Column:
        def matches_template(template: Column) -> Column:
            hashes = F.when(subtree["is_prose"], template["prose"]).otherwise(
                template["layout"]
            )
            return F.array_contains(hashes, subtree["hash"])

        return matches_template(F.col("of_host")) | matches_template(
            F.col("of_section")
        )

    index_ranges = F.transform(
        F.filter("subtrees", is_template),
        lambda tree: F.sequence(tree["first"], tree["end"] - 1),
    )
    return F.array_distinct(F.flatten(index_ranges))


def _select_content_blocks(blocks: Column) -> Column:
    """Select article blocks, falling back to main-area blocks and then to unmarked blocks."""
    best_zone = F.greatest(F.array_max(blocks["zone"]), F.lit(UNMARKED))
    return let(
        best_zone, lambda zone: F.filter(blocks, lambda block: block["zone"] == zone)
    )
