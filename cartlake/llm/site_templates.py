"""Extract the main text of web pages by removing boilerplate repeated across a site.

Each block of a page is hashed together with its subtree, and the hashes are counted per host.
Subtrees found on many of a host's pages form its template (Gibson, Punera and Tomkins, "The volume
and evolution of web page templates", 2005). Frequency counts cannot detect boilerplate that never
repeats, such as reader comments or the menu of a single-page host, so the page's own markup is used
to remove the rest.

Pages are parsed twice instead of being stored as trees, and only hashes are shuffled for counting.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    make_valid_utf8,
    octet_length,
    size,
    when,
)

from cartlake.llm import arrays
from cartlake.llm.frames import Workspace, stage, utf8_bytes
from cartlake.llm.markup import ARTICLE, FRAME, ParsedPage
from cartlake.llm.url_filter import url_host

HTML_BYTES_AT_ONCE = 2**22
MAX_BROADCAST_BYTES = 2**25
# Sentinel zone for the extra row emitted per page, used to count each host's pages.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages for a subtree to count as template.

    Outside a declared article a small fraction is enough, since ads and menus rotate. Inside it, a
    subtree must appear on nearly every page, so that quotations and reprints are preserved. The
    fractions also bound a host's template size: at most the mean number of blocks per page divided
    by the smallest fraction.
    """

    min_pages: int = 3
    around_article: float = 0.01
    without_article: float = 0.5
    inside_article: float = 0.8


def find_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the keys of recurring subtrees as ``template``, for each ``host`` that has any.

    Duplicate pages count once, even if their ads differ. Pages without a host are ignored.
    """
    pages_with_host = (
        _prepare_pages(pages, url_column, html_column)
        .filter("host != ''")
        .select("host", "html")
    )
    occurrences = pages_with_host.mapInArrow(
        _extract_subtrees, "host string, page long, zone int, subtree long"
    )
    zone = col("zone")
    min_fraction = (
        when(zone == FRAME, thresholds.around_article)
        .when(zone == ARTICLE, thresholds.inside_article)
        .otherwise(thresholds.without_article)
    )
    with Workspace(pages.sparkSession, "templates") as workspace:
        page_counts = occurrences.groupBy("host", "zone", "subtree").agg(
            count_distinct("page").alias("pages")
        )
        candidates = workspace.stage(
            page_counts.filter(col("pages") >= thresholds.min_pages)
        )
        host_totals = candidates.filter(zone == _WHOLE_PAGE).select(
            "host", col("pages").alias("total")
        )
        return stage(
            candidates.filter(zone != _WHOLE_PAGE)
            .join(host_totals, "host")
            .filter(col("pages") >= min_fraction * col("total"))
            .groupBy("host")
            .agg(collect_list("subtree").alias("template"))
        )


def extract_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    trust_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` (subtrees removed) per page.

    The text has one line per block, with character references decoded and whitespace collapsed to
    single spaces; a line break also ends a block. By default, ``templates`` are computed from
    ``pages``. If ``trust_markup`` is false, only the template and content that a browser would not
    render as text are removed.

    Null or empty HTML yields empty text, and there is no limit on page length or nesting depth. A
    page without a host has no template. Every row is returned, even with a null or duplicate id.
    Other columns are ignored.
    """
    if templates is None:
        templates = find_templates(
            pages, url_column=url_column, html_column=html_column
        )
    estimated_bytes = templates.agg(
        F.sum(size("template") * 8 + octet_length("host") + 64)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        templates = broadcast(templates)

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "html", HTML_BYTES_AT_ONCE):
            template_by_host, results = {}, []
            for row, host in enumerate(batch["host"].to_pylist()):
                if host not in template_by_host:
                    keys = batch["template"][row : row + 1].flatten()
                    template_by_host[host] = set(keys.to_numpy().tolist())
                page = ParsedPage(batch["html"][row].as_py())
                results.append(
                    page.text(template_by_host[host], keep_frame=not trust_markup)
                )
            texts, removed_counts = zip(*results)
            columns = [
                batch["page_id"],
                batch["url"],
                pa.array(texts),
                pa.array(removed_counts),
            ]
            yield pa.record_batch(
                columns, ["page_id", "url", "text", "n_template_blocks"]
            )

    prepared = _prepare_pages(
        pages, url_column, html_column, col(id_column).cast("long")
    )
    return (
        prepared.toDF("url", "host", "html", "page_id")
        .join(templates, "host", "left")
        .mapInArrow(
            extract_batches,
            "page_id long, url string, text string, n_template_blocks long",
        )
    )


def _prepare_pages(
    pages: DataFrame, url_column: str, html_column: str, *extra_columns
) -> DataFrame:
    url = make_valid_utf8(col(url_column).cast("string"))
    html = make_valid_utf8(utf8_bytes(html_column).cast("string"))
    return pages.select(
        url.alias("url"),
        url_host(url).alias("host"),
        html.alias("html"),
        *extra_columns,
    )


def _extract_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        [
            ("host", pa.string()),
            ("page", pa.int64()),
            ("zone", pa.int32()),
            ("subtree", pa.int64()),
        ]
    )
    for batch in arrays.split_batches(batches, "html", HTML_BYTES_AT_ONCE):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = ParsedPage(html)
            page_hash = page.identity()
            rows.append((host, page_hash, _WHOLE_PAGE, 0))
            rows += [
                (host, page_hash, block.zone, block.key) for block in page.subtrees()
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
