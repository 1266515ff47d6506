"""Extract the main text of web pages by comparing each with other pages from the same host."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from stillshelf.llm.columns import sanitize_text
from stillshelf.llm.crowds import salt_duplicate_rows
from stillshelf.llm.dom import parse_page
from stillshelf.llm.wrappers import extract_articles
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def _extract_page_group(pages: pa.Table) -> pa.Table:
    html_docs = pages["html"].to_pylist()
    distinct_html = sorted(set(html_docs))
    articles = dict(
        zip(
            distinct_html,
            extract_articles([parse_page(html) for html in distinct_html]),
        )
    )
    texts = pa.array(["\n\n".join(articles[html]) for html in html_docs], pa.string())
    return pages.select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    The text is the article's blocks in document order, separated by blank lines; it is empty if the
    page is null or has no article. Each host's pages are hash-partitioned into cohorts of at most
    roughly ``cohort_pages`` pages and ``cohort_bytes`` bytes. Wrapper induction runs on all pages
    of each cohort, so a large host is spread across many tasks.

    A host's only page is extracted from its own structure alone. Pages without a usable URL are
    treated as one host. Duplicate rows and rows with a null id each get their text, and ties
    between regions are broken independently of row order. Pages are parsed in full regardless of
    length or nesting depth, other columns are ignored, and empty input gives empty output.
    """
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1).alias("host")
    with_host_df = pages.select(
        "page_id", "url", host, sanitize_text("html").alias("html")
    )
    cohorts_needed = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    cohort_counts_df = with_host_df.groupBy("host").agg(
        ceil(cohorts_needed).alias("cohorts")
    )
    large_hosts_df = materialize(cohort_counts_df.filter(col("cohorts") > 1))
    row_bytes = greatest(octet_length("html"), lit(cohort_bytes // cohort_pages))
    cohort = pmod(
        xxhash64("page_id", "url", "html", "repeat"), coalesce("cohorts", lit(1))
    )
    schema = (
        with_host_df.select("page_id", "url").schema.toNullable().add("text", "string")
    )
    return (
        salt_duplicate_rows(with_host_df, row_bytes, cohort_bytes)
        .join(broadcast_if_small(large_hosts_df), "host", "left")
        .select(*with_host_df.columns, cohort.alias("cohort"))
        .groupBy("host", "cohort")
        .applyInArrow(_extract_page_group, schema)
    )
