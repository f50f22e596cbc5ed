"""The Poisson draw of the source mixture against the plain distribution."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from marketstar.llm import mixing


@pytest.mark.parametrize("rate", [0.003, 1.0, 7.5, 300.0])
def test_table_equals_the_distribution(rate):
    first, upto = mixing.poisson_table(rate)
    plain = np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(first + len(upto))])
    assert np.allclose(upto, plain[first:], atol=1e-12) and upto[-1] == pytest.approx(1, abs=1e-9)


def test_large_rates_are_cheap():
    start = time.process_time()
    first, upto = mixing.poisson_table(1e6)
    assert time.process_time() - start < 0.5 and len(upto) < 30_000
    assert abs(first + np.searchsorted(upto, 0.5) - 1e6) <= 1


def test_a_tiny_source_is_repeated(spark):
    docs = spark.createDataFrame([(1, "x" * 20, "tiny", 0)] + [(i, "y" * 1000, "big", 0) for i in range(2, 202)], "doc_id long, text string, source string, steps int")
    counts = {r[0]: r[1] for r in mixing.mix_sources(docs).groupBy("row.source").count().collect()}
    # Both sources get half of 200,020 characters: some 5,000 copies of 20 and 100 of 1,000.
    assert abs(counts["tiny"] - 5000) < 6 * 71 and abs(counts["big"] - 100) < 60
