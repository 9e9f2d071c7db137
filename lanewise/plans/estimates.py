"""Approximate aggregations using fixed-size sketches: a single scan, with shuffle size independent of cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from lanewise.functions import cells
from lanewise.functions.columns import alias_columns, explode_records, build_struct
from lanewise.functions.lifecycle import is_paid
from lanewise.functions.times import day_of
from lanewise.schema import ID_COLUMN
from lanewise.session import get_shuffle_partitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRAILING_DAYS = 30

# A distinct-count sketch keeps 2**14 hashes: exact up to that many values, then a standard error of 0.8 %.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_weekly_percentiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate weekly amount and completion time percentiles per payout method, with rank error <= 1 / accuracy."""
    hours = F.col("time_to_completion_hours")
    measures = (
        build_struct(measure="amount_usd", value=when(is_paid(), F.col("amount_usd"))),
        build_struct(measure="hours", value=when(hours >= 0, hours)),
    )
    percentiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        facts.select(
            trunc("initiated_date", "week").alias("week_start"),
            "payout_method",
            explode_records(measures),
        )
        .dropna()
        .groupBy("week_start", "payout_method", "measure")
        .agg(
            count("*").alias("value_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_activity(log: DataFrame) -> DataFrame:
    """Estimate distinct transfers and senders per received date and over its trailing 30-day window.

    Theta sketches keep the smallest hashes of a set, so duplicates and row order do not affect the estimate.
    Each daily sketch is built once and merged into the 30 windows that contain that day.
    """
    id_columns = {"transactions": cells.text(ID_COLUMN), "senders": F.col("sender_id")}
    daily_sketches = log.groupBy(day_of("received_at").alias("day")).agg(
        count("*").alias("rows_in"),
        *(
            theta_sketch_agg(col, _SKETCH_LG_NOM_ENTRIES).alias(name)
            for name, col in id_columns.items()
        ),
    )
    is_window_end = F.col("age") == 0
    metrics = {
        "rows_in": F.max(when(is_window_end, F.col("rows_in"))),
        **{
            name: F.max(when(is_window_end, theta_sketch_estimate(name)))
            for name in id_columns
        },
        **{
            f"{name}_30d": theta_sketch_estimate(
                theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)
            )
            for name in id_columns
        },
    }
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
        )
        .groupBy(date_add("day", "age").alias("received_date"))
        .agg(*alias_columns(metrics))
        .filter("rows_in IS NOT NULL")
    )


def find_heavy_hitters(log: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the most frequent transfers and senders in the log, such as retry loops and bulk accounts.

    Every value in at least ``share`` of the rows is returned, and none in fewer than half that. The
    frequent-items sketches are sized so that their worst-case error is below a quarter of ``share``. They
    are merged in two levels, so that no single task receives a sketch from every input split.
    """
    max_items_tracked = int(16 / share)
    id_columns = {
        "transaction": cells.text(ID_COLUMN),
        "sender": F.col("sender_id").cast("string"),
    }
    shard = spark_partition_id() % get_shuffle_partitions(log.sparkSession)
    sketches = (
        build_struct(
            kind=kind,
            sketch=expr(f"approx_top_k_accumulate(`{kind}`, {max_items_tracked})"),
        )
        for kind in id_columns
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / share) + 1})"
    return (
        log.select(shard.alias("shard"), *alias_columns(id_columns))
        .groupBy("shard")
        .agg(count("*").alias("total_rows"), explode_records(sketches))
        .groupBy("kind")
        .agg(F.sum("total_rows").alias("total_rows"), expr(top_k_expr).alias("found"))
        .select("kind", inline("found").alias("value", "estimated_rows"), "total_rows")
        .filter(
            F.col("value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
        )
    )
