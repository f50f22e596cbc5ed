"""How the sources of a corpus differ in the words they use.

Identical texts are collapsed before anything is counted: each different text
of a language is read once, however many copies the corpus holds, and its term
counts are then weighted by how often each source has it. Counts are summed
within a task before they are shuffled.

Each source's use of the terms is a smoothed share in whole billionths, so sums
are exact. Two sources are compared on the terms that both have. What terms of
one source alone add depends only on how often they occur, so these are taken
together by count, and terms that neither has are a single product.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import shared_dir

#: Fewest documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10
#: Most terms reported for each source.
TOP_TERMS = 10
#: Terms a task holds before it passes their counts on.
FLUSH_TERMS = 200_000
SHARE_UNIT = 1_000_000_000
#: What is added to the count of every term.
SMOOTHING = 2

# Letters A-Z and a-z and everything beyond ASCII, as bytes of UTF-8.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")


def terms(text: str) -> Counter:
    """How often each term occurs in a text; only A-Z are put into lower case."""
    return Counter(_TERM.findall(text.encode("utf-8", "surrogatepass").lower()))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted counts and document frequencies of the terms of texts, summed over many texts at a time."""
    held: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    size = 0

    def flush() -> pd.DataFrame:
        rows = [(*group, term.decode("utf-8", "replace"), *sums) for group, found in held.items() for term, sums in found.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, text, copies in zip(batch["lang"], batch["text"], batch["copies"]):
            found = terms(text)
            for copy in copies:
                source, times = copy["source"], copy["times"]
                sums = held.setdefault((lang, source), {})
                before = len(sums)
                for term, n in found.items():
                    old = sums.get(term)
                    if old is None:
                        sums[term] = [n * times, times]
                    else:
                        old[0] += n * times
                        old[1] += times
                size += len(sums) - before
                if size > FLUSH_TERMS:
                    yield flush()
                    size = 0
    yield flush()


def _share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term that occurs ``count`` times among ``total`` occurrences of ``kept`` terms."""
    whole = lambda c: c.cast("decimal(19,0)")
    scaled = F.lit(SHARE_UNIT).cast("decimal(10,0)") * whole(count + SMOOTHING)
    return F.call_function("div", scaled, whole(total + SMOOTHING * kept)) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str, limit: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    if limit:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _pair_distances(groups: DataFrame, used: DataFrame) -> DataFrame:
    """The distance of every two sources of one language: ``lang, source, item, value``, in both directions."""
    side = lambda name: groups.select("lang", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "terms", "none")], *(["kept"] if name == "a" else []))
    pairs = side("a").join(side("b"), "lang").where("source_a < source_b")
    # Each source's own terms against a source that lacks them, by count.
    levels = used.groupBy("lang", "source", "share").agg(F.count("*").alias("times"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    alone = levels.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * _distance(F.col("share"), F.col("other"))).alias("alone"))
    alone = alone.groupBy("lang", F.least("source", "item").alias("source_a"), F.greatest("source", "item").alias("source_b")).agg(F.sum("alone").alias("alone"))
    # Shared terms were counted there as if the other source lacked them.
    one = lambda name: used.select("lang", "term", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "share", "none")])
    a, b, none_a, none_b = map(F.col, ("share_a", "share_b", "none_a", "none_b"))
    change = _distance(a, b) - _distance(a, none_b) - _distance(none_a, b) + _distance(none_a, none_b)
    shared = one("a").join(one("b"), ["lang", "term"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b").agg(F.sum(change).alias("shared"))
    key = ["lang", "source_a", "source_b"]
    absent = F.coalesce((F.col("kept") - F.col("terms_a") - F.col("terms_b")) * _distance(none_a, none_b), F.lit(0))
    valued = pairs.join(alone, key, "left").join(shared, key, "left").select(
        *key, (absent + F.coalesce("alone", F.lit(0)) + F.coalesce("shared", F.lit(0))).alias("value"))
    both = F.explode(F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                             F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("p")
    return valued.select("lang", both, "value").select("lang", "p.source", "p.item", "value")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other and with the language as a whole.

    A language keeps the terms that at least ``min_documents`` of its documents
    hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for part ``pair`` every other source of the language with the distance
    between both, for part ``term`` the ``top_terms`` terms that the source uses
    more than its language does. Ties are in binary order of the item.

    Null texts, languages and sources count as empty ones. Sources without any
    term are compared like others; with no kept term at all, distances are 0.
    Repeated rows count as documents of their own.
    """
    shared_dir(docs.sparkSession)
    filled = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    marked = filled.withColumn("mark", F.unhex(F.sha2("text", 256)))
    copies = marked.groupBy("lang", "mark", "source").agg(F.count("*").alias("times")).checkpoint()
    texts = marked.groupBy("lang", "mark").agg(F.first("text").alias("text"))
    once = texts.join(copies.groupBy("lang", "mark").agg(F.collect_list(F.struct("source", "times")).alias("copies")), ["lang", "mark"])
    # Dealt by term once, so that a term's sources meet without another shuffle.
    counts = once.select("lang", "text", "copies").mapInPandas(_count_terms, "lang string, source string, term string, n long, docs long").repartition(
        "lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    used = counts.select("lang", "term", "source", "n", F.sum("n").over(everywhere).alias("everywhere"), F.sum("docs").over(everywhere).alias("docs")).where(
        F.col("docs") >= min_documents).drop("docs").checkpoint()
    langs = used.select("lang", "term", "everywhere").distinct().groupBy("lang").agg(F.count("*").alias("kept"), F.sum("everywhere").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = copies.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *map(zero, ("terms", "total", "kept", "lang_total"))).withColumn(
        "none", F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept")))).checkpoint()
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("everywhere"), F.col("lang_total"), F.col("kept")).alias("usual")).checkpoint()

    typical = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), _distance(F.col("share"), F.col("usual")).alias("value"))
    return _ranked(_pair_distances(groups, shares), "pair").unionByName(_ranked(typical, "term", top_terms))
