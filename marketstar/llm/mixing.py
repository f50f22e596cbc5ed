"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate, so that its expected share of the mixture
is its target weight. Each document draws its number of copies from a Poisson
distribution with that rate: a hash of the document and a seed gives a uniform
number, and the inverse of the distribution function turns it into a count.
Documents are repeated by their counts and dealt out in a random order over the
whole result. The same rows, weights and seed always give the same mixture.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.set_join import sized
from marketstar.session import shared_dir


def uniform(*key: Column | str, seed: int) -> Column:
    """A number in (0, 1) from the hash of the key."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11)
    return (bits + 0.5) / F.lit(float(2**53))


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """The distribution function of a Poisson variable where it is neither 0 nor 1 in double precision.

    Returns the first such count k and P(X <= k), P(X <= k + 1), ...
    """
    if rate <= 0:
        return 0, np.ones(1)
    reach = 12 * math.sqrt(rate) + 20
    first = max(0, math.floor(rate - reach))
    steps = math.log(rate) - np.log(np.arange(first + 1, math.ceil(rate + reach) + 1))
    start = first * math.log(rate) - rate - math.lgamma(first + 1)
    return first, np.cumsum(np.exp(start + np.concatenate(([0.0], np.cumsum(steps)))))


def _poisson_tables():
    @F.pandas_udf("first long, upto array<double>")
    def tables(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_table(rate) for rate in rates], columns=["first", "upto"])

    return tables


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                 text_col: str = "text", epochs: float = 1.0) -> DataFrame:
    """``source``, its ``size`` in characters, and the ``rate`` that gives it its share of the mixture.

    The mixture is expected to hold ``epochs`` times the characters of all
    weighted sources. Without ``weights``, all sources weigh the same. A source
    that ``weights`` lacks gets rate 0.
    """
    sizes = docs.groupBy(docs[source_col].alias("source")).agg(
        F.sum(F.coalesce(F.length(docs[text_col]), F.lit(0))).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weighted = sizes.withColumn("weight", F.coalesce(F.try_element_at(table, F.col("source").cast("string")), F.lit(0.0)).cast("double"))
    total = weighted.where("weight > 0 and size > 0").agg(F.sum("weight").alias("all_weight"), F.sum("size").alias("all_size"))
    share = F.col("weight") / F.col("all_weight")
    # A source without any text has nothing to weigh; its rows are taken once an epoch.
    rate = F.when(F.col("weight") <= 0, 0.0).when(F.col("size") == 0, epochs).otherwise(
        epochs * share * F.col("all_size") / F.col("size"))
    return weighted.join(F.broadcast(total)).select("source", "size", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    Returns ``row``, a struct of the document's columns, and ``copy``, counted
    from 1. Rows without a source form a source of their own, which ``weights``
    cannot name. Rows that share an id draw the same count. Null and empty texts
    weigh nothing but are drawn like others of their source.
    """
    shared_dir(docs.sparkSession)
    rates = source_rates(docs, weights, source_col, text_col, epochs).select(
        F.col("source").alias("of"), _poisson_tables()("rate").alias("steps")).checkpoint()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source_col].alias("source"),
                       docs[id_col].alias("id"))
    drawn = rows.join(sized(rates, F.size("steps.upto")), F.col("source").eqNullSafe(F.col("of"))).withColumn("u", uniform("id", seed=seed))
    count = F.col("steps.first") + F.size(F.filter("steps.upto", lambda upto: upto < F.col("u")))
    copies = drawn.withColumn("count", count).where("count > 0").select(
        "row", "id", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "id", "copy", "row")
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row", "copy")
