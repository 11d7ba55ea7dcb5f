"""Main-text extraction from HTML using per-host consensus on the content container."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from basketlens.frames import unique_column_name
from basketlens.llm.batches import as_strings, sliced_udf, with_struct_fields
from basketlens.llm.columns import url_host
from basketlens.llm.html_outline import PageOutline
from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize

EXTRACTION_TYPE = pa.struct(
    [("text", pa.string()), ("path", pa.string()), ("by_consensus", pa.bool_())]
)


def select_consensus_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_percent: int = 20,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return a materialized table of consensus container ``paths`` per ``host``, most votes first.

    Each row, including duplicates, votes for the generalised path of its top-scoring container. A
    path needs at least ``min_votes`` votes and ``min_percent`` of its host's total, which bounds
    the number of templates per host. Ties are ordered by path. Pages without a host or content are
    ignored. Votes are partially aggregated before the shuffle, so large hosts do not cause skew.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")

    def find_best_paths(batch: pa.Array) -> pa.Array:
        return pa.array(
            [PageOutline(html).best_path() for html in as_strings(batch)], pa.string()
        )

    page_paths = pages.select(
        url_host(url_col).alias("host"),
        sliced_udf(lambda: find_best_paths, pa.string())(html_col).alias("path"),
    )
    valid_paths = page_paths.filter((col("host") != "") & col("path").isNotNull())
    votes = materialize(
        valid_paths.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    ranked = sort_array(collect_list(struct((-col("votes")).alias("rank"), "path")))
    consensus_paths = (
        splittable_join(votes.filter(col("votes") >= min_votes), host_totals, "host")
        .filter(100 * col("votes") >= min_percent * col("turnout"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )
    return materialize(consensus_paths, "host-paths")


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its source ``path``, and a ``by_consensus`` flag.

    Uses the first of the host's consensus paths that contains text on the page, falling back to
    the page's top-scoring container (the first on a tie). Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are excluded. Character references
    are decoded, whitespace and ``<br>`` within a block collapse to one space, and blocks are
    separated by a blank line.

    Null, empty or content-free HTML yields empty text and a null path; a null URL only skips the
    consensus lookup. Malformed markup and pages of any length or depth are parsed in full.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    output names are overwritten.

    Pages are shuffled only if ``host_paths`` is too large to broadcast, in which case skewed hosts
    are split across partitions.
    """
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    lookup = host_paths.select(
        col("host").alias(host_col), col("paths").alias(paths_col)
    )
    pages_with_paths = splittable_join(
        pages.withColumn(host_col, url_host(url_col)), lookup, host_col
    )

    def extract_batch(batch: pa.StructArray) -> pa.Array:
        htmls, consensus_paths = batch.flatten()
        return pa.array(
            list(map(_extract, as_strings(htmls), consensus_paths.to_pylist())),
            EXTRACTION_TYPE,
        )

    extracted = sliced_udf(lambda: extract_batch, EXTRACTION_TYPE)(
        struct(html_col, paths_col)
    )
    return with_struct_fields(pages_with_paths, extracted).drop(host_col, paths_col)


def _extract(html: str, winners: list[str] | None) -> tuple[str, str | None, bool]:
    outline = PageOutline(html)
    for path in winners or []:
        if text := outline.text_at(path):
            return text, path, True
    path = outline.best_path()
    return ("" if path is None else outline.text_at(path)), path, False
