"""Transfer failure analysis. Window functions run over per-lane or daily aggregates, never individual transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from lanewise.functions.columns import explode_records, build_struct
from lanewise.functions.lifecycle import has_valid_amount
from lanewise.functions.numbers import FLOAT_TOLERANCE
from lanewise.plans.tallies import (
    mean_amount,
    aggregate_outcome_measures,
    aggregate_period_measures,
)
from lanewise.schema import LANE_COLUMNS, UNKNOWN
from lanewise.sources.workspace import materialize

BANK_TRANSFER = "bank_transfer"
_ITERATIONS_PER_JOB = 5


def compute_failure_trend(facts: DataFrame) -> DataFrame:
    """Compute each lane's change in failure rate between the two 30-day periods, with a two-proportion z-score."""
    rate_change = expr("failed_last / total_last - failed_prior / total_prior")
    pooled_rate = expr("(failed_prior + failed_last) / (total_prior + total_last)")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / total_prior + 1 / total_last")
    )
    return (
        aggregate_period_measures(facts, LANE_COLUMNS)
        .dropna(subset=list(LANE_COLUMNS))
        .filter("total_prior > 0 AND total_last > 0")
        .select(
            *LANE_COLUMNS,
            "total_prior",
            "failed_prior",
            "total_last",
            "failed_last",
            (rate_change * 100).alias("change_points"),
            try_divide(rate_change, standard_error).alias("z_score"),
        )
    )


def compare_methods_to_bank(facts: DataFrame) -> DataFrame:
    """Compare each non-bank payout method's failure rate with that of bank transfer in the same corridor."""
    is_bank = col("payout_method") == BANK_TRANSFER
    corridor_window = Window.partitionBy("corridor")
    failure_rate = expr("failed / transactions")
    return (
        aggregate_outcome_measures(facts, LANE_COLUMNS)
        .select(
            *LANE_COLUMNS,
            col("transactions").alias("total"),
            failure_rate.alias("failure_rate"),
            F.sum(when(is_bank, col("transactions")).otherwise(0))
            .over(corridor_window)
            .alias("bank_total"),
            F.max(when(is_bank, failure_rate))
            .over(corridor_window)
            .alias("bank_failure_rate"),
        )
        .filter(~is_bank)
        .selectExpr(
            "*",
            "try_divide(failure_rate, bank_failure_rate) AS times_bank",
            "total * (failure_rate - bank_failure_rate) AS excess_failures",
        )
    )


def compute_speed_correlations(facts: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations between instant delivery, failure and amount per corridor."""
    has_known_speed = col("delivery_speed_label") != UNKNOWN
    variables = facts.filter(has_valid_amount() & has_known_speed).selectExpr(
        "corridor",
        "double(delivery_speed_label = 'instant') AS instant",
        "double(is_failed) AS failed",
        "amount_usd AS amount",
    )
    pairs = (("instant", "failed"), ("instant", "amount"), ("amount", "failed"))
    return variables.groupBy("corridor").agg(
        count("*").alias("transactions"),
        *(_safe_corr(x, y).alias(f"corr_{x}_{y}") for x, y in pairs),
    )


def detect_daily_anomalies(
    facts: DataFrame,
    baseline_days: int = 30,
    min_baseline_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag daily failure rate spikes and ATV drops per corridor, using z-scores against a trailing baseline."""
    metrics = (
        build_struct(metric="failure_rate", value=expr("failed / transactions")),
        build_struct(metric="atv", value=mean_amount()),
    )
    keys = ["corridor", "initiated_date"]
    daily_metrics = (
        aggregate_outcome_measures(facts, keys)
        .select(*keys, explode_records(metrics))
        .filter("value IS NOT NULL")
    )
    baseline_window = (
        Window.partitionBy("corridor", "metric")
        .orderBy(unix_date("initiated_date"))
        .rangeBetween(-baseline_days, -1)
    )
    mean = col("baseline_mean")
    stddev = col("spread")
    has_valid_baseline = (col("baseline_days") >= min_baseline_days) & (
        stddev > FLOAT_TOLERANCE * F.abs(mean)
    )
    anomaly_score = expr("if(metric = 'atv', -z_score, z_score)")
    return (
        daily_metrics.select(
            "*",
            count("*").over(baseline_window).cast("int").alias("baseline_days"),
            avg("value").over(baseline_window).alias("baseline_mean"),
            stddev_samp("value").over(baseline_window).alias("spread"),
        )
        .withColumn("z_score", when(has_valid_baseline, (col("value") - mean) / stddev))
        .withColumn("is_anomaly", (anomaly_score > threshold).eqNullSafe(True))
        .drop("spread")
    )


def fit_corridor_method_effects(facts: DataFrame, iterations: int = 25) -> DataFrame:
    """Fit each lane's failures as total x corridor factor x method factor, by iterative proportional fitting.

    Failures above the expected count indicate a lane-specific problem. The facts are aggregated by lane once.
    Each iteration then regroups those aggregates by corridor and by method in turn.
    """
    lanes = materialize(
        aggregate_outcome_measures(facts, LANE_COLUMNS).selectExpr(
            *LANE_COLUMNS, "transactions AS total", "failed"
        )
    )
    corridor_factor = _fitted_factor("corridor", other="method_factor")
    method_factor = _fitted_factor("payout_method", other="corridor_factor")
    lanes = lanes.withColumns({"corridor_factor": lit(1.0), "method_factor": lit(1.0)})
    for batch_start in range(0, iterations, _ITERATIONS_PER_JOB):
        lanes = materialize(lanes) if batch_start else lanes
        for _ in range(min(_ITERATIONS_PER_JOB, iterations - batch_start)):
            lanes = lanes.withColumn("corridor_factor", corridor_factor).withColumn(
                "method_factor", method_factor
            )
    return lanes.withColumn(
        "expected_failed", expr("total * corridor_factor * method_factor")
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but clamp to [-1, 1] and return null instead of raising if either variable is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(both_vary, greatest(least(coefficient, lit(1.0)), lit(-1.0)))


def _fitted_factor(dimension: str, other: str) -> Column:
    window = Window.partitionBy(dimension)
    exposure = F.sum(col("total") * col(other)).over(window)
    return coalesce(try_divide(F.sum("failed").over(window), exposure), lit(0.0))
