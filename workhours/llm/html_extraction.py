"""Main text of web pages, by removing the templates of their sites.

Pages of a site share menus, headers, footers and notices. The hash of every element's subtree is counted over
the pages of its host, and over those in the same first folder, as sections of a site have templates of their own;
subtrees that recur on many pages of either are template and are deleted. Menus and other parts
around an article are compared by their shape, as their words may differ from page to page. Boxes inside articles are
template if they recur under different titles; an article's paragraphs stay even if many pages repeat them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.llm.batches import map_arrow
from workhours.llm.expressions import text_or_empty
from workhours.llm.html_tree import main_text, parse, signatures
from workhours.llm.stored import stored

MIN_PAGES = 5  # a template recurs on so many pages of a host or folder at least,
MIN_SHARE = 0.1  # and on this share of them


def host(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    found = F.regexp_extract(url.cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def folder(url: Column) -> Column:
    """The host in a URL with the first folder of its path; null if the page lies in no folder."""
    found = F.regexp_extract(url.cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^/?#]+)/", 1)
    return F.when(found != "", F.concat(host(url), found))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per site, the signatures of its template subtrees, from ``pages`` (host, folder, html).

    A site is a host or a folder of one. Signatures are counted on the map side first, and only those with the needed
    share are put into a list. A site has at most 1 / ``min_share`` times as many templates as a page has elements,
    whatever its size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            outside, boxes, titles = zip(*(signatures(parse(html.as_py())) for html in batch.column(1)))
            lists = [pa.array(map(sorted, found), pa.list_(pa.int64())) for found in (outside, boxes)]
            columns = [batch.column(0), *lists, pa.array(titles, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["sites", "outside", "boxes", "title"])

    sites = F.array_compact(F.array("host", "folder")).alias("sites")
    each = map_arrow(pages.select(sites, "html"), run, "sites array<string>, outside array<long>, boxes array<long>, title long")
    # The page itself counts under a null signature, so that one pass gives the pages of a site as well.
    outside = F.array_append("outside", F.lit(None).cast("long"))
    listed = lambda found, title: F.transform(found, lambda s: F.struct(s.alias("signature"), title.alias("title")))
    found = F.concat(listed(outside, F.lit(None).cast("long")), listed(F.col("boxes"), F.col("title")))
    each = each.select("sites", F.explode(found).alias("found")).select(F.explode("sites").alias("site"), "found.*")
    by_title = each.groupBy("site", "signature", "title").agg(F.count("*").alias("n"))
    # Parts outside articles count once per page, boxes inside them once per title.
    times = F.when(F.col("title").isNull(), F.col("n")).otherwise(1)
    counted = by_title.groupBy("site", "signature").agg(F.sum(times).alias("n"))
    counted = stored(counted.where(F.col("n") >= min_pages), "signature_counts")
    sizes = counted.where("signature is null").select("site", F.col("n").alias("pages"))
    many = counted.where("signature is not null").join(sizes, "site").where(F.col("n") >= min_share * F.col("pages"))
    return many.groupBy("site").agg(F.collect_list("signature").alias("templates"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    Blocks of text are joined by an empty line; white space inside a block becomes one space. Null or empty HTML
    gives an empty text. Pages without a host in their URL count as one site. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = ({*(a.as_py() or ()), *(b.as_py() or ())} for a, b in zip(batch.column(3), batch.column(4)))
            texts = [main_text(parse(html.as_py()), t) for html, t in zip(batch.column(2), templates)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        text_or_empty(F.col(html_col)).alias("html"),
        host(F.col(url_col)).alias("host"),
        folder(F.col(url_col)).alias("folder"),
    )
    # Joined from a table, Spark knows the templates' size: few are sent to the pages, and with many, a host that has
    # a large share of all pages is split over several tasks.
    templates = stored(site_templates(rows), "site_templates")
    for site in ("host", "folder"):
        rows = rows.join(templates.toDF(site, f"{site}_templates"), site, "left")
    joined = rows.select("page_id", "url", "html", "host_templates", "folder_templates")
    return map_arrow(joined, run, "page_id long, url string, text string, n_chars long")
