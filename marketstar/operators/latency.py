"""Response-time statistics of the web page from its request log.

A request delivered twice (same ``request_id``) counts once. Only successful
requests (status 200) with a measured time are described.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Relative rank error of the approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
#: Times are counted in ranges that grow by 1 / RANGES_PER_E of their length.
RANGES_PER_E = 500
#: Milliseconds above which a request counts as slow.
SLOW_MS = 1000


def successful_requests(request_log: DataFrame) -> DataFrame:
    """Distinct successful requests. Copies are identical rows, so filtering first is safe
    and shrinks the de-duplication shuffle."""
    ok = request_log.filter((F.col("http_status") == 200) & F.col("elapsed_ms").isNotNull())
    return ok.select("request_id", "endpoint", "elapsed_ms").dropDuplicates(["request_id"])


def _running(order: str):
    return Window.partitionBy("endpoint").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def exact_medians(times: DataFrame) -> DataFrame:
    """``endpoint`` and ``median_ms`` of ``endpoint, elapsed_ms``, without sorting the times.

    Counts per range of time show in which range the middle lies. Only times in
    there are looked at again, and equal ones are counted together.
    """
    ranged = times.withColumn("span", F.floor(F.log1p(F.greatest("elapsed_ms", F.lit(0.0))) * RANGES_PER_E))
    counts = ranged.groupBy("endpoint", "span").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.withColumn("upto", F.sum("n").over(_running("span"))).withColumn(
        "samples", F.sum("n").over(Window.partitionBy("endpoint")))
    lower, upper = F.floor((F.col("samples") + 1) / 2), F.floor(F.col("samples") / 2) + 1
    middle = placed.where((F.col("upto") >= lower) & (F.col("upto") - F.col("n") < upper)).select(
        "endpoint", "span", "samples", (F.col("upto") - F.col("n")).alias("before"))
    values = ranged.join(middle, ["endpoint", "span"]).groupBy("endpoint", "elapsed_ms", "samples").agg(
        F.count(F.lit(1)).alias("n"), F.min("before").alias("before"))
    # Ranges between the two middle times are empty, so values follow the first range's count without a gap.
    ranks = values.withColumn("upto", F.sum("n").over(_running("elapsed_ms")) + F.min("before").over(Window.partitionBy("endpoint")))
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("elapsed_ms")))
    return ranks.groupBy("endpoint").agg(((at(lower) + at(upper)) / 2).alias("median_ms"))


def latency_stats(request_log: DataFrame) -> DataFrame:
    """Per endpoint: samples, min, max, mean, exact median, sample deviation and spread."""
    ok = successful_requests(request_log)
    stats = ok.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.coalesce(F.stddev_samp("elapsed_ms"), F.lit(0.0)).alias("stdev_ms"),
    )
    medians = exact_medians(ok.select("endpoint", "elapsed_ms"))
    out = stats.join(medians, "endpoint")
    return out.select(
        "endpoint",
        "samples",
        "min_ms",
        "max_ms",
        "mean_ms",
        "median_ms",
        "stdev_ms",
        F.when(F.col("max_ms") != 0, (F.col("max_ms") - F.col("min_ms")) / F.col("max_ms") * 100).alias(
            "spread_pct"
        ),
    )


def latency_stats_approx(request_log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per endpoint: exact sample count and approximate p50, p90 and p99 from a mergeable sketch."""
    ok = successful_requests(request_log)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    out = ok.groupBy("endpoint").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return out.select(
        "endpoint",
        "samples",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def endpoint_monitoring(request_log: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Requests, throughput, errors and slow requests of each endpoint and hour.

    Timeouts (no status) and statuses from 400 on are errors. A request without a
    measured time is not slow.
    """
    columns = ("endpoint", "http_status", "elapsed_ms", "requested_at")
    once = request_log.select("request_id", *columns).dropDuplicates(["request_id"])
    failed = F.col("http_status").isNull() | (F.col("http_status") >= 400)
    hours = once.groupBy("endpoint", F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors"), F.count_if(F.col("elapsed_ms") > slow_ms).alias("slow_requests"))
    return hours.select("endpoint", "hour_start", "requests", (F.col("requests") / 3600).alias("requests_per_second"), "errors",
                        (F.col("errors") / F.col("requests")).alias("error_rate"), "slow_requests")
