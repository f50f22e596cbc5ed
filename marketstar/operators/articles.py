"""Articles behind the staged news hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def article_link(url: Column) -> Column:
    """A url without its scheme and without the parameters that only track where a reader came from.

    Parameters stand between the first ``?`` and the next ``#``. The ``?`` goes
    too if none is left.
    """
    link = F.regexp_replace(url, r"\Ahttps?://", "")
    part = lambda group: F.regexp_extract(link, r"(?s)\A([^?]*)\?([^#]*)(.*)\z", group)
    left = F.filter(F.split(part(2), "&"), lambda p: ~p.startswith("utm_"))
    query = F.when(F.size(left) > 0, F.concat(F.lit("?"), F.array_join(left, "&"))).otherwise("")
    return F.when(link.contains("?"), F.concat(part(1), query, part(3))).otherwise(link)


def news_feed(clean_news: DataFrame) -> DataFrame:
    """Each article once, with all symbols whose searches found it.

    The url is that of the first hit; title, description, source and date are
    those of the last one, so a story that was given a new title shows it. An
    article found thousands of times costs one row per task before the shuffle.
    """
    texts = ["title", "description", "source_name", "published_date"]
    articles = clean_news.groupBy(article_link(F.col("url")).alias("link")).agg(
        F.min(F.struct("created_at", "id", "url")).alias("first"), F.max(F.struct("created_at", "id", *texts)).alias("last"),
        F.sort_array(F.collect_set("symbol_searched")).alias("symbols"), F.count(F.lit(1)).alias("hits"))
    return articles.select("first.url", *[f"last.{c}" for c in texts], "symbols", F.col("first.created_at").alias("first_staged_at"), "hits")
