"""Boilerplate lines by their frequency within one site.

A line that a large share of a site's pages contain is furniture of the site,
however rare it is elsewhere. For each site, the number of different pages that
contain a line is divided by the site's number of different pages, and lines
over a ratio are dropped from all of the site's pages.

Copies say nothing about a site's furniture: a document that stands there a
hundred times would turn its own text into boilerplate. So a page counts only if
enough of it stands in lines of its own, which few other pages of the site hold.
Exact copies are one page; those with small changes consist of common lines.

Lines travel as digests that are counted before the shuffle, and what is dropped
comes back as one short list for each site. Texts are never shuffled unless that
list is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.set_join import sized
from marketstar.session import shared_dir

#: Share of a site's pages above which a line counts as boilerplate.
MAX_RATIO = 0.02
#: Fewest pages that must contain a line: on a site of three pages, every line has a high ratio.
MIN_PAGES = 5
#: Share of a page's characters that must stand in lines of its own for the page to count.
OWN_SHARE = 0.2


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _page_lines(docs: DataFrame, site_col: str, text_col: str) -> DataFrame:
    """The different lines of every page that are not blank: ``site``, ``page``, ``line`` and ``chars``."""
    text = docs[text_col]
    lines = F.array_distinct(F.filter(F.transform(_lines(text), F.trim), lambda x: x != ""))
    page = F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))
    each = docs.where(docs[site_col].isNotNull()).select(docs[site_col].alias("site"), page.alias("page"), F.explode(lines).alias("text"))
    return each.select("site", "page", _digest(F.col("text")).alias("line"), F.length("text").alias("chars"))


def site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with boilerplate: ``site`` and ``lines``, the digests of its boilerplate lines.

    Lines are compared without leading and trailing blanks; blank lines never
    count. Pages with less than OWN_SHARE of their text in lines that fewer than
    ``min_pages`` rows of the site hold are left out of both counts.
    """
    shared_dir(docs.sparkSession)
    lines = _page_lines(docs, site_col, text_col)
    common = lines.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).checkpoint()
    marked = lines.join(sized(common), ["site", "line"], "left")
    own = F.sum(F.when(F.col("n").isNull(), F.col("chars")).otherwise(0))
    pages = marked.groupBy("site", "page").agg(
        own.alias("own"), F.sum("chars").alias("chars"), F.collect_set(F.when(F.col("n").isNotNull(), F.col("line"))).alias("held")).where(
        F.col("own") >= OWN_SHARE * F.col("chars")).select("site", "held").checkpoint()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counted = pages.select("site", F.explode("held").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    return (counted.where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """All rows with boilerplate lines cut out of their text.

    Returns ``row``, a struct of the unchanged columns, ``text``, the text that
    is left, and ``n_dropped``, the number of lines cut. No row is ever removed:
    a page of nothing but boilerplate keeps an empty text. Rows without a site
    stay as they are, a null text stays null, and copies of a document don't
    make its lines boilerplate.
    """
    found = site_boilerplate(docs, site_col, text_col, max_ratio, min_pages).checkpoint()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[site_col].alias("site"),
                       docs[text_col].alias("text"))
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("lines", _digest(x)) | (F.trim(x) == ""))
    joined = rows.join(sized(found, F.size("lines")), "site", "left").withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    return joined.select(
        "row",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines(F.col("text"))) - F.size("kept")).cast("long").alias("n_dropped"))
