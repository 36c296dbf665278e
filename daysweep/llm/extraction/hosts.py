"""Infer one wrapper per host from all its pages, and use it to extract each page's article."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
)

from daysweep.llm.extraction.content import extract_main_text
from daysweep.llm.extraction.markup import parse_page
from daysweep.llm.extraction.wrappers import (
    Pattern,
    format_pattern,
    from_json,
    generalise,
    to_json,
    prune_wrapper,
)
from daysweep.llm.support.batches import Columns, map_batches, map_batch_iterator
from daysweep.llm.support.scratch import materialize
from daysweep.llm.support.words import sanitize_text

MAX_WRAPPER_NODES = 600

_N_SALT_BUCKETS = 256
_PRUNE_INTERVAL_PAGES = 16
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_WRAPPER_SCHEMA = "host string, n_pages long, wrapper string, expression string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper per host in `pages` (url, html), returning (host, n_pages, wrapper, expression).

    Pages are never shuffled. Each task builds partial wrappers from the pages it reads. These are
    merged in two stages, using a salt to spread skewed hosts across tasks. Pages whose URL has no
    host are dropped and extra columns are ignored. Empty input produces empty output.
    """
    host_pages = _with_host(pages).filter(col("host") != "").select("host", "html")
    salt = spark_partition_id() % _N_SALT_BUCKETS
    wrappers = map_batches(
        host_pages, _infer_partial_wrappers, _WRAPPER_SCHEMA
    ).withColumn("salt", salt)
    for keys in (["host", "salt"], ["host"]):
        partitioned = wrappers.drop("expression").repartition(*keys)
        wrappers = map_batch_iterator(
            partitioned.sortWithinPartitions("host", "wrapper"),
            _merge_partial_wrappers,
            _WRAPPER_SCHEMA,
        )
    return materialize(wrappers)


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract the article from each row of `pages` (page_id, url, html) as (page_id, url, text).

    The text includes the headline. Character references are decoded, whitespace is collapsed, and
    blocks are joined with a space. Pages are never truncated, and null or empty HTML produces an
    empty string. Pages without a wrapper fall back to single-page extraction. Null and duplicate
    IDs and URLs are preserved and extra columns are ignored. Empty input produces empty output.

    Spark broadcasts the wrappers if they are small enough. Otherwise, adaptive query execution
    splits the join partitions of skewed hosts.
    """
    joined = _with_host(pages, "page_id").join(
        wrappers.select("host", "wrapper"), "host", "left"
    )
    inputs = joined.select(col("page_id").cast("long"), "url", "html", "wrapper")
    return map_batches(
        inputs, _extract_text_batch, "page_id long, url string, text string"
    )


def _with_host(pages: DataFrame, *extra_columns: str) -> DataFrame:
    url = col("url").cast("string")
    host = coalesce(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))
    return pages.select(*extra_columns, url, sanitize_text("html"), host.alias("host"))


def _infer_partial_wrappers(pages: pa.RecordBatch) -> Columns:
    sorted_pages = pages.sort_by("host")
    hosts = sorted_pages["host"].to_pylist()
    htmls = sorted_pages["html"].to_pylist()
    patterns = ((host, 1, parse_page(html).pattern) for host, html in zip(hosts, htmls))
    return list(map(list, zip(*_merge_patterns_by_host(patterns))))


def _merge_partial_wrappers(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in portions for row in batch.to_pylist())
    patterns = (
        (row["host"], row["n_pages"], from_json(row["wrapper"])) for row in rows
    )
    for row in _merge_patterns_by_host(patterns):
        yield [[value] for value in row]


def _merge_patterns_by_host(
    patterns: Iterable[tuple[str, int, Pattern]],
) -> Iterator[tuple]:
    """Merge each host's consecutive patterns, keeping only the accumulated wrapper in memory."""
    for host, host_patterns in groupby(patterns, itemgetter(0)):
        wrapper, total_pages = None, 0
        for i, (_, n_pages, pattern) in enumerate(host_patterns):
            wrapper = generalise(wrapper, pattern) if wrapper else pattern
            total_pages += n_pages
            if i % _PRUNE_INTERVAL_PAGES == 0:
                wrapper = prune_wrapper(wrapper, MAX_WRAPPER_NODES)
        wrapper = prune_wrapper(wrapper, MAX_WRAPPER_NODES)
        yield host, total_pages, to_json(wrapper), format_pattern(wrapper)


def _extract_text_batch(pages: pa.RecordBatch) -> Columns:
    load_wrapper = lru_cache(maxsize=256)(from_json)
    pairs = zip(pages["html"].to_pylist(), pages["wrapper"].to_pylist())
    texts = [
        extract_main_text(html, load_wrapper(wrapper) if wrapper else None)
        for html, wrapper in pairs
    ]
    return pages["page_id"], pages["url"], texts
