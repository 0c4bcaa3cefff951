"""Data profiling for the request table, including sketch-based estimates for tables too large to profile exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.dates import month_start
from citydesk.functions.numeric import nan_to_null
from citydesk.functions.outcome import days_to_close, is_closed, resolved
from citydesk.functions.text import fill_unknown
from citydesk.operators.reshape import append_null_row

PREVIEW_COLUMNS = (
    "request_id",
    "opened_at",
    "closed_at",
    "request_type",
    "subtype",
    "status",
    "district_id",
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def preview(requests: DataFrame, n: int = 5) -> DataFrame:
    """Return the preview columns for the ``n`` lowest request IDs, with duplicate rows removed."""
    lowest_ids = F.broadcast(
        requests.select("request_id").distinct().orderBy("request_id").limit(n)
    )
    return (
        requests.select(*PREVIEW_COLUMNS)
        .join(lowest_ids, "request_id", "left_semi")
        .distinct()
        .orderBy("request_id")
    )


def _hll_sketch(*cols: Column) -> Column:
    all_non_null = F.lit(True)
    for col in cols:
        all_non_null &= col.isNotNull()
    return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*cols)), SKETCH_BITS)


def monthly_cardinalities(requests: DataFrame) -> DataFrame:
    """Count rows and estimate distinct requests, types, subtypes and locations, per load month and overall (``all``).

    A single scan builds HyperLogLog sketches. Only the sketches are shuffled, and their union gives the overall total.
    """
    sketches = {
        "n_requests": _hll_sketch(F.col("request_id")),
        "n_types": _hll_sketch(F.col("request_type")),
        "n_subtypes": _hll_sketch(F.col("subtype")),
        "n_locations": _hll_sketch(nan_to_null("latitude"), nan_to_null("longitude")),
    }
    monthly_sketches = requests.groupBy(
        month_start(F.col("partition_date")).alias("_month")
    ).agg(
        F.count("*").alias("n_rows"),
        *[sketch.alias(name) for name, sketch in sketches.items()],
    )
    periods = F.array_compact(F.array(F.date_format("_month", "yyyy-MM"), F.lit("all")))
    return (
        append_null_row(monthly_sketches)
        .withColumn("load_month", F.explode(periods))
        .groupBy("load_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
        .fillna(0)
    )


def closing_time_quantiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 80, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute the closed request count, on-time resolution rate and days-to-close percentiles per agency.

    Percentiles use mergeable sketches (rank error ``1 / accuracy``) to avoid sorting an agency's rows in one task.
    """
    closed_requests = (
        requests.filter(is_closed())
        .select("request_id", fill_unknown("agency"), "opened_at", "closed_at")
        .distinct()
    )
    quantiles = F.percentile_approx(
        days_to_close(), [percentile / 100 for percentile in percentiles], accuracy
    )
    return closed_requests.groupBy("agency").agg(
        F.count("*").alias("n_closed"),
        F.avg(resolved()).alias("resolved_rate"),
        *[
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(percentiles)
        ],
    )
