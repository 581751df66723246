"""Main text extraction from web pages by site-level boilerplate removal.

Every DOM subtree is hashed and counted per host. A subtree that appears on many of a host's pages
is treated as part of the site template and removed, regardless of its markup. Page-specific
boilerplate, such as reader comments, never repeats and is detected from its markup instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundlake.llm import batches
from fundlake.llm.page_outline import parse_outline
from fundlake.llm.url_filters import extract_url_host
from fundlake.operators.joins import lookup_join
from fundlake.session import materialize

_OUTLINE_SCHEMA = "blocks array<string>, subtrees array<struct<hash:long, start:int, end:int, is_prose:boolean>>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and share of a host's distinct pages on which a template subtree must appear."""

    min_pages: int
    min_share: float

    def reached(self) -> Column:
        """Return whether a subtree found on ``n_pages`` of ``host_pages`` meets both thresholds."""
        required_pages = F.greatest(
            F.lit(self.min_pages), F.col("host_pages") * self.min_share
        )
        return F.col("n_pages") >= required_pages


def extract_main_text(
    pages: DataFrame,
    widget_thresholds: TemplateThresholds = TemplateThresholds(3, 0.01),
    prose_thresholds: TemplateThresholds = TemplateThresholds(4, 0.6),
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_templates`` per input row.

    The text has one line per block, with character references decoded and whitespace collapsed.
    ``n_templates`` counts the removed subtrees. ``widget_thresholds`` applies to non-prose subtrees
    and is low because sites rotate their widgets. ``prose_thresholds`` is high because articles
    quote each other. Pages with the same article are counted once, so duplicate articles are not
    mistaken for templates.

    Null or empty HTML yields an empty text. A page without a host is cleaned using only its markup.
    Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are
    ignored.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_outline(html) for html in html_batch.to_pylist()], arrow_type
        )

    outlines = pages.select(
        "page_id",
        "url",
        F.nullif(extract_url_host(F.col("url")), F.lit("")).alias("host"),
        batches.map_chunks(
            batches.sanitize_text("html"), parse_batch, _OUTLINE_SCHEMA
        ).alias("outline"),
    )
    outlines = materialize(
        outlines.select("*", "outline.*").drop("outline"), "outlines", "zstd"
    )
    templates = materialize(
        _find_site_templates(outlines, widget_thresholds, prose_thresholds), "templates"
    )

    matched_hashes = F.array_intersect(
        "subtrees.hash", F.coalesce("templates", F.array())
    )
    # Wrap in a generator so this is evaluated once per page and not inlined into the lambda below.
    hashes_generator = F.explode(F.array(matched_hashes))
    joined = outlines.join(templates, "host", "left").withColumn(
        "present", hashes_generator
    )
    template_subtrees = F.filter(
        "subtrees", lambda subtree: F.array_contains("present", subtree["hash"])
    )
    template_ranges = F.transform(
        template_subtrees,
        lambda subtree: F.sequence(subtree["start"], subtree["end"] - 1),
    )
    content_indices = F.array_except(
        F.transform("blocks", lambda _, i: i), F.flatten(template_ranges)
    )
    extracted = joined.select(
        "page_id",
        "url",
        F.array_join(
            F.transform(content_indices, lambda i: F.get("blocks", i)), "\n"
        ).alias("text"),
        F.size("present").cast("long").alias("n_templates"),
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_templates")


def _find_site_templates(
    outlines: DataFrame,
    widget_thresholds: TemplateThresholds,
    prose_thresholds: TemplateThresholds,
) -> DataFrame:
    """Return each host's template subtree hashes as a ``templates`` array.

    Each template must appear on a minimum share of the host's pages. Regardless of page count, the
    array size is therefore bounded by the subtrees across one article's pages divided by that share.
    """
    article_hash = F.xxhash64(F.array_compact("blocks")).alias("article")
    pages = outlines.where(F.col("host").isNotNull()).select(
        "host", article_hash, "subtrees"
    )
    host_page_counts = pages.groupBy("host").agg(
        F.count_distinct("article").alias("host_pages")
    )
    subtree_counts = (
        pages.select("host", "article", F.inline("subtrees"))
        .groupBy("host", "hash")
        .agg(
            F.count_distinct("article").alias("n_pages"),
            F.bool_or("is_prose").alias("is_prose"),
        )
        .where(
            F.col("n_pages")
            >= min(widget_thresholds.min_pages, prose_thresholds.min_pages)
        )
    )
    is_template = F.when(F.col("is_prose"), prose_thresholds.reached()).otherwise(
        widget_thresholds.reached()
    )
    template_subtrees = lookup_join(subtree_counts, host_page_counts, ["host"]).where(
        is_template
    )
    return template_subtrees.groupBy("host").agg(
        F.collect_list("hash").alias("templates")
    )
