"""Archive fetched pages for later re-extraction, storing a URL's HTML only when it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.keyed import find_hot_keys, skew_join
from gleanery.operators.sequences import (
    SequenceSpec,
    build_slice_id_sql,
    with_run_number,
)
from gleanery.operators.tables import union_sources
from gleanery.sources.folders import checkpoint, scratch_table
from gleanery.sources.store import Append, Store, Upsert
from gleanery.sources.tables import column_names, read_table

VERSION_COLUMNS = (
    "url",
    "version_no",
    "seq",
    "first_date",
    "last_date",
    "n_fetches",
    "html_bytes",
)

# Columns from a version's first fetch that are needed for re-extraction.
_FIRST_FETCH_COLUMNS = ("seq", "portal", "kind", "canton")


def build_fetch_sequence_spec(pages: DataFrame, key: str) -> SequenceSpec:
    """Build a `SequenceSpec` that partitions pages by ``key`` and orders them by fetch time."""
    epoch_millis_sql = (
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)"
    )
    return SequenceSpec(
        key, ("fetched_at", "seq"), build_slice_id_sql(pages, epoch_millis_sql)
    )


def page_versions(fetches: DataFrame) -> DataFrame:
    """Collapse consecutive fetches of a URL with the same ``digest`` into one version row.

    Expects deduplicated fetches without HTML.
    """
    return (
        with_run_number(
            fetches, build_fetch_sequence_spec(fetches, "url"), "digest", "version_no"
        )
        .groupBy("url", "version_no", "digest")
        .agg(
            expr(
                f"min(struct(fetched_at, {', '.join(_FIRST_FETCH_COLUMNS)})) AS first"
            ),
            expr("date(max(fetched_at)) AS last_date"),
            expr("count(*) AS n_fetches"),
        )
        .selectExpr("*", "first.*", "date(first.fetched_at) AS first_date")
        .drop("first", "fetched_at")
    )


def archive_pages(pages: DataFrame, target: str | None = None) -> Store:
    """Upsert pages into the ``page_versions`` table, partitioned by ``first_date``.

    The ``page_fetches`` table logs every fetch without its HTML, which allows for duplicate and late-arriving pages
    and lets `read_archived_pages` reconstruct every fetch. Versions are computed from digests. Only new or changed
    versions are written, and HTML is shuffled only once, for that write.
    """
    store = Store(pages.sparkSession, target)
    fetched = pages.filter("html IS NOT NULL")
    new_fetches = fetched.selectExpr("*", "unhex(sha2(html, 256)) AS digest").drop(
        "html"
    )
    contents = fetched
    if "page_versions" in store:
        new_fetches = checkpoint(
            new_fetches.join(store.read("page_fetches"), "seq", "left_anti").distinct()
        )
        if new_fetches.isEmpty():
            return store
        versions = _find_changed_versions(new_fetches, store)
        contents = union_sources(contents, store.read("page_versions"))
    else:
        new_fetches = checkpoint(new_fetches.distinct())
        versions = page_versions(new_fetches).selectExpr("*", "seq AS html_seq")
    versions_with_html = _with_html(versions, contents).selectExpr(
        "*", "bigint(octet_length(html)) AS html_bytes"
    )
    upsert = Upsert(
        versions_with_html, ["url", "version_no"], partition_by=["first_date"]
    )
    return store.commit({"page_fetches": Append(new_fetches), "page_versions": upsert})


def read_archived_pages(store: Store) -> DataFrame:
    """Return every archived fetch joined with its HTML, in the ``fetched_pages`` schema."""
    versions = store.read("page_versions")
    fetches = scratch_table(
        _salted_lookup(
            store.read("page_fetches"), _get_html_seqs(versions), ["url", "digest"]
        )
    )
    contents = versions.selectExpr("seq AS html_seq", "html").hint("merge")
    return _salted_lookup(fetches, contents, ["html_seq"]).select(
        column_names("fetched_pages")
    )


def _find_changed_versions(new_fetches: DataFrame, store: Store) -> DataFrame:
    """Return versions added or changed by the new fetches; ``html_seq`` identifies a page with their HTML."""
    urls = new_fetches.select("url").distinct()
    stored_fetches = _salted_lookup(
        store.read("page_fetches"), urls, ["url"], "left_semi"
    )
    stored_versions = _salted_lookup(
        store.read("page_versions"), urls, ["url"], "left_semi"
    )
    versions = page_versions(checkpoint(new_fetches.unionByName(stored_fetches)))
    changed = versions.join(
        stored_versions,
        ["url", "version_no", "seq", "last_date", "n_fetches"],
        "left_anti",
    )
    return skew_join(
        changed,
        _get_html_seqs(union_sources(new_fetches, stored_versions)),
        ["url", "digest"],
    )


def _salted_lookup(
    fetches: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join with hot keys salted by ``seq``, since withdrawn ads redirect to one page and skew the fetches."""
    return skew_join(
        fetches, lookup, keys, how, hot=find_hot_keys(fetches, keys), salt="seq"
    )


def _get_html_seqs(pages: DataFrame) -> DataFrame:
    return pages.groupBy("url", "digest").agg(expr("min(seq) AS html_seq"))


def _with_html(versions: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each version to its HTML.

    The merge hint prevents an oversized broadcast: HTML compresses so well that Spark underestimates its size.
    """
    contents = pages.selectExpr("seq AS html_seq", "html").dropDuplicates(["html_seq"])
    return versions.join(contents.hint("merge"), "html_seq").drop("html_seq")


def archive_page_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the fetched pages, storing a URL's HTML only when it changes. Returns the archive without HTML."""
    store = archive_pages(read_table(spark, data_dir, "fetched_pages"), target)
    return store.read("page_versions").select(*VERSION_COLUMNS)
