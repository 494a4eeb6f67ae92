"""Learn field selectors for a redesigned portal from refetched pages of ads whose values are already stored.

Candidate selectors are generated for every text node. When a node's cleaned text matches a field's stored value,
the ad counts as a vote for those selectors. Each day's best selector is then compared with the current one.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, col, desc, expr, when

from gleanery.operators.keyed import first_per_key
from gleanery.operators.selectors import (
    extract_field_texts,
    clean_field_texts,
    with_document,
)
from gleanery.operators.tables import get_shuffle_partitions
from gleanery.plans.ads.extraction import AD_FIELDS
from gleanery.plans.ads.stored import stored_ads
from gleanery.plans.ads.validation import FIELD_PARSERS
from gleanery.plans.crawl.layouts import (
    LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.sources.tables import read_table

_TAG_AND_TEXT = re.compile(r"<(/?)([^\s>]+)[^>]*>([^<]*)")
_LABEL = re.compile(r'[^"\d]{2,40}')
_NODES_TYPE = (
    "ARRAY<STRUCT<text STRING, selectors ARRAY<STRUCT<path STRING, position INT>>>>"
)
_ARROW_SELECTOR = pa.struct({"path": pa.string(), "position": pa.int32()})
_ARROW_NODES = pa.list_(
    pa.struct({"text": pa.string(), "selectors": pa.list_(_ARROW_SELECTOR)})
)


def extract_text_nodes(document: Column) -> Column:
    """Extract each text node with its candidate selectors: one from its two innermost tags and one per anchor label."""

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_text_nodes(document.as_py())) for document in documents],
            _ARROW_NODES,
        )

    return arrow_udf(extract_batch, _NODES_TYPE)(document)


def _iter_text_nodes(document: str) -> Iterator[tuple[str, list[tuple[str, int]]]]:
    """Yield (text, selectors) pairs. A label (an element with only short, digit-free text) anchors its next sibling."""
    tag_stack = []
    anchor_stack = []
    match_counts = Counter()
    leaf_text = anchor = None
    for is_closing_tag, tag, text in _TAG_AND_TEXT.findall(document):
        text = unescape(text)
        if is_closing_tag:
            del tag_stack[-1], anchor_stack[-1]
            is_label = leaf_text and _LABEL.fullmatch(leaf_text)
            anchor = (
                f'//{tag}[text()="{leaf_text}"]/following-sibling::*[1]//text()'
                if is_label
                else None
            )
            leaf_text = None
        elif tag[0] not in "!?":
            tag_stack.append(tag)
            anchor_stack.append(anchor)
            leaf_text, anchor = text, None
        if text:
            paths = {
                f"//{'/'.join(tag_stack[-2:])}/text()",
                *filter(None, anchor_stack),
            }
            match_counts.update(paths)
            yield text, [(path, match_counts[path]) for path in paths]


def build_labelled_pages(
    pages: DataFrame, listings: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Join each stored ad's largest page per day to its stored values, so that each ad gets one vote per day."""
    fetches = filter_pages(pages, layouts, "ad", "price").filter("html != ''")
    ad_key = dispatch_by_portal(
        layouts, lambda layout: layout.ad_key(pages["url"])
    ).alias("url")
    page_sizes = fetches.select(
        "portal",
        ad_key,
        expr("date(fetched_at) AS fetch_date"),
        "seq",
        expr("octet_length(html) AS n_bytes"),
    )
    daily_pages = first_per_key(
        page_sizes, ["url", "portal", "fetch_date"], [desc("n_bytes"), "seq"]
    ).drop("n_bytes")
    ads = (
        stored_ads(listings)
        .withColumnRenamed("zip", "zip_code")
        .select("url", *AD_FIELDS)
    )
    # Shuffle the HTML once: the same partitioning serves deduplication, the join and parallel parsing.
    page_html = (
        fetches.select("seq", "html")
        .repartition(get_shuffle_partitions(daily_pages), "seq")
        .dropDuplicates(["seq"])
    )
    return page_html.hint("merge").join(daily_pages.join(ads, "url"), "seq")


def count_selector_votes(
    pages: DataFrame, listings: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count the ads for which each selector extracts the stored value, per portal, day and field.

    ``n_missed`` counts how many of those ads the current selector gets wrong. The row with a null selector counts
    all ads that have a stored value.
    """
    document, text = col("document"), col("text")
    current_texts = dispatch_by_portal(
        layouts, lambda layout: extract_field_texts(document, layout.fields)
    )
    current_matches = dispatch_by_portal(
        layouts,
        lambda layout: _get_matching_fields(
            clean_field_texts(col("in_use"), layout.fields)
        ),
    )
    node_matches = dispatch_by_portal(
        layouts,
        lambda layout: _get_matching_fields(
            {n: f.clean(text) for n, f in layout.fields.items()}
        ),
    )
    stored_fields = expr(
        "array("
        + ", ".join(f"IF({name} IS NULL, NULL, '{name}')" for name in AD_FIELDS)
        + ")"
    )
    return (
        with_document(build_labelled_pages(pages, listings, layouts))
        .withColumns({"in_use": current_texts, "nodes": extract_text_nodes(document)})
        .withColumn("found", array_compact(current_matches))
        # Append a null sentinel node to each page to count every field that has a stored value.
        .selectExpr("*", "inline(array_append(nodes, NULL))")
        .withColumn(
            "given",
            array_compact(when(text.isNull(), stored_fields).otherwise(node_matches)),
        )
        .selectExpr("*", "explode_outer(given) AS field_name")
        .filter("field_name IS NOT NULL")
        .selectExpr("*", "inline_outer(selectors)")
        .groupBy("portal", "fetch_date", "field_name", "path", "position")
        .agg(
            expr("count(*) AS n_ads"),
            expr("count_if(NOT array_contains(found, field_name)) AS n_missed"),
        )
    )


def _get_matching_fields(texts: Mapping[str, Column]) -> Column:
    """Return an array holding each field's name if its cleaned text matches the stored value, and null otherwise."""
    values = {
        name: FIELD_PARSERS[name](text) if name in FIELD_PARSERS else text
        for name, text in texts.items()
    }
    return array(*(when(value == col(name), name) for name, value in values.items()))


def choose_best_selectors(
    votes: DataFrame, min_ads: int = 3, min_gain: float = 0.25
) -> DataFrame:
    """Choose the best selector per portal, day and field from the output of `count_selector_votes`.

    A selector ``should_replace`` the current one if it recovers at least ``min_ads`` ads and at least ``min_gain``
    times as many as the current one matches. If none qualifies, the selector with the most matches is reported.
    """
    # Positional selectors break when a page omits a row, so prefer label-anchored ones unless they are clearly worse.
    weight_sql = "IF(contains(path, 'following-sibling'), 1, 0.8)"
    build_top_selector_sql = "max(struct({} * {} AS score, n_ads, n_missed, path, position)) FILTER (WHERE path IS NOT NULL)".format
    daily_stats = votes.groupBy("portal", "fetch_date", "field_name").agg(
        expr(f"{build_top_selector_sql('n_ads', weight_sql)} AS most_right"),
        expr(f"{build_top_selector_sql('n_missed', weight_sql)} AS most_recovering"),
        expr("sum(IF(path IS NULL, n_ads, 0)) AS n_ads"),
        expr("sum(IF(path IS NULL, n_ads - n_missed, 0)) AS n_right_in_use"),
    )
    should_replace_sql = (
        f"most_recovering.n_missed >= greatest({min_ads}, {min_gain} * n_right_in_use)"
    )
    return (
        daily_stats.filter("most_right IS NOT NULL")
        .selectExpr(
            "*", f"IF({should_replace_sql}, most_recovering, most_right) AS best"
        )
        .selectExpr(
            "portal",
            "fetch_date",
            "field_name",
            "best.path",
            "best.position",
            "n_ads",
            "best.n_ads AS n_right",
            "n_right_in_use",
            "best.n_missed AS n_recovered",
            f"{should_replace_sql} AS should_replace",
        )
    )


def apply_learned_selectors(
    layout: Layout, selectors: DataFrame, fetch_date: date
) -> Layout:
    """Return the layout with one day's replacements from `choose_best_selectors`. Old selectors become fallbacks."""
    candidates = selectors.filter(
        (selectors["portal"] == layout.portal) & (selectors["fetch_date"] == fetch_date)
    )
    updated_fields = {}
    for row in candidates.filter("should_replace").take(len(layout.fields)):
        field = layout.fields[row.field_name]
        updated_fields[row.field_name] = replace(
            field, path=row.path, position=row.position, fallbacks=field.nodes
        )
    return replace(layout, fields={**layout.fields, **updated_fields})


def relearn_field_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the best selector for each portal, day and field, and flag those that outperform the current one."""
    pages, listings = (
        read_table(spark, data_dir, table) for table in ("fetched_pages", "listings")
    )
    return choose_best_selectors(count_selector_votes(pages, listings))
