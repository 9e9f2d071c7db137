"""Data quality: load metrics, column profiles, invalid cells, out-of-order timestamps and stale derived columns."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from lanewise.functions import cells, lifecycle
from lanewise.functions.columns import alias_columns, explode_records, build_struct
from lanewise.functions.numbers import sum_where
from lanewise.functions.times import hours_between
from lanewise.operators.best_row import max_row_per_key
from lanewise.operators.totals import union_by_name
from lanewise.plans.cleaning import (
    RANKING_COLUMNS,
    finalize_facts,
    derived_columns,
    get_log_order_columns,
    deduplicate_by_progress,
    parse_columns,
    parse_reports,
)
from lanewise.schema import (
    ID_COLUMN,
    LABEL_COLUMNS,
    REQUIRED_COLUMNS,
    STAGE_TIME_COLUMNS,
    STAGES,
    STATUS_ORDER,
    UNKNOWN,
)

# Duration differences within this tolerance are treated as rounding error.
_HOURS_TOLERANCE = 1e-6


def build_quality_report(log: DataFrame) -> DataFrame:
    """Count the rows that loading ``log`` would read, drop, deduplicate, flag and write."""
    deduplicated = _deduplicate_with_counts(
        log.select(
            ID_COLUMN,
            "status",
            "amount_usd",
            *STAGE_TIME_COLUMNS,
            *get_log_order_columns(log),
        )
    )
    counts = parse_columns(deduplicated, STAGE_TIME_COLUMNS[1:]).agg(
        *_etl_count_metrics()
    )
    return counts.unpivot([], counts.columns, "metric", "value")


def build_observed_facts(
    log: DataFrame, observation: Observation, grouped_by: str | None = None
) -> DataFrame:
    """Build the fact table; writing it populates ``observation`` with the :func:`build_quality_report` metrics.

    Raw row counts are carried through the shuffles, including the optional rebalance by ``grouped_by``.
    They are observed in the write stage, so tasks that are retried after an executor loss
    are not double counted.
    """
    facts = finalize_facts(_deduplicate_with_counts(log), get_log_order_columns(log))
    facts = facts.hint("rebalance", grouped_by) if grouped_by else facts
    return (
        facts.observe(observation, *_etl_count_metrics())
        .filter(col(ID_COLUMN).isNotNull())
        .drop("_reports", "_bad_amounts")
    )


def find_out_of_order_timestamps(log: DataFrame) -> DataFrame:
    """Find stage timestamps in deduplicated events that are earlier than the previous non-null stage timestamp.

    ``timestamps_consistent`` compares adjacent stages only, so it misses the rows where ``neighbours``
    is false.
    """
    timeline = array(
        *(
            build_struct(position=position, stage=stage, at=col(time_column))
            for position, (stage, time_column) in enumerate(
                zip(STAGES, STAGE_TIME_COLUMNS, strict=True)
            )
        )
    )
    return (
        _get_deduplicated_stage_times(log)
        .select(
            ID_COLUMN,
            F.filter(timeline, lambda step: step["at"].isNotNull()).alias("present"),
        )
        .select(ID_COLUMN, "present", posexplode("present").alias("index", "this"))
        .withColumn("previous", expr("get(present, index - 1)"))
        .filter("this.at < previous.at")
        .select(
            ID_COLUMN,
            "this.stage",
            col("previous.stage").alias("previous_stage"),
            hours_between(col("this.at"), col("previous.at")).alias("hours_early"),
            expr("this.position = previous.position + 1 AS neighbours"),
        )
    )


def find_invalid_cells(log: DataFrame) -> DataFrame:
    """Return the raw value and defect type of each invalid cell in the required columns, for fixing upstream."""
    cell_checks = (
        build_struct(
            column_name=name,
            defect=_classify_defect(name),
            raw_value=col(f"raw_{name}"),
        )
        for name in REQUIRED_COLUMNS
    )
    return (
        _select_raw_and_typed(log)
        .select("event_seq", explode_records(cell_checks))
        .filter("defect IS NOT NULL")
        .distinct()
    )


def profile_columns(log: DataFrame) -> DataFrame:
    """Profile each required column with missing, malformed and exact distinct counts."""
    parsed = _select_raw_and_typed(log)
    dtypes = dict(parsed.dtypes)
    cell_profiles = parsed.select(
        explode_records(_cell_profile(name, dtypes[name]) for name in REQUIRED_COLUMNS)
    )
    value_counts = cell_profiles.groupBy(
        "column_name", "as_string", "as_double", "as_timestamp_ntz"
    ).agg(
        count("*").alias("cells"),
        count_if("is_missing").alias("missing"),
        F.max("length").alias("length"),
    )
    column_names_df = log.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(REQUIRED_COLUMNS))).alias("column_name")
    )
    parsed_is_null = (
        "as_string IS NULL AND as_double IS NULL AND as_timestamp_ntz IS NULL"
    )
    return (
        union_by_name(value_counts, column_names_df)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum("missing").alias("missing"),
            expr(f"sum(cells - missing) FILTER (WHERE {parsed_is_null}) AS malformed"),
            expr(f"count_if(NOT ({parsed_is_null})) AS distinct_values"),
            F.max("length").alias("max_length"),
        )
        .fillna(0)
    )


def audit_derived_columns(facts: DataFrame) -> DataFrame:
    """Count the rows whose stored value differs from the recomputed value, for each derived column.

    Downstream analyses rely on these columns, so rows edited after the load would silently distort the results.
    """
    expected = {
        "amount_is_valid": cells.is_valid_amount(col("amount_usd")),
        **derived_columns(),
    }

    def summarize_mismatches(name: str) -> Column:
        is_mismatch = ~col(name).eqNullSafe(expected[name])
        if name == "time_to_completion_hours":
            is_mismatch = coalesce(
                F.abs(col(name) - expected[name]) > _HOURS_TOLERANCE, is_mismatch
            )
        return build_struct(
            column_name=name,
            row_count=count("*"),
            disagreeing=count_if(is_mismatch),
            example_id=F.min(when(is_mismatch, col(ID_COLUMN))),
        )

    return facts.agg(explode_records(map(summarize_mismatches, expected)))


def _deduplicate_with_counts(log: DataFrame) -> DataFrame:
    """Deduplicate events by id, adding raw row and invalid amount counts. Rows without an id form one group."""
    sort_keys = [lifecycle.progress_sort_key(), *get_log_order_columns(log)]
    invalid_amount_count = count_if(~cells.is_valid_amount(cells.number("amount_usd")))
    events = parse_columns(log, [ID_COLUMN, *RANKING_COLUMNS])
    return max_row_per_key(
        events,
        [ID_COLUMN],
        sort_keys,
        _reports=count("*"),
        _bad_amounts=invalid_amount_count,
    )


def _etl_count_metrics() -> list[Column]:
    has_id = col(ID_COLUMN).isNotNull()
    event_count = col("_reports")
    derived = derived_columns()
    input_counts = {
        "rows_in": sum_where(lit(True), event_count),
        "bad_amounts": sum_where(lit(True), col("_bad_amounts")),
        "missing_ids": sum_where(~has_id, event_count),
        "duplicates_removed": sum_where(has_id, event_count - 1),
    }
    output_conditions = {
        "rows_out": lit(True),
        "out_of_order": ~derived["timestamps_consistent"],
        "missing_initiated_at": col("initiated_at").isNull(),
        "negative_durations": derived["time_to_completion_hours"] < 0,
        "completed": derived["is_completed"],
        "failed": derived["is_failed"],
        "other": ~derived["is_completed"] & ~derived["is_failed"],
    }
    return alias_columns(
        input_counts
        | {
            name: count_if(has_id & condition)
            for name, condition in output_conditions.items()
        }
    )


def _get_deduplicated_stage_times(log: DataFrame) -> DataFrame:
    """Return the status and stage timestamps for each id after deduplication."""
    order_columns = get_log_order_columns(log)
    later_time_columns = STAGE_TIME_COLUMNS[1:]
    events = parse_reports(
        log, RANKING_COLUMNS, keep=[*later_time_columns, *order_columns]
    )
    return parse_columns(
        deduplicate_by_progress(events, order_columns), later_time_columns
    )


def _select_raw_and_typed(log: DataFrame) -> DataFrame:
    return parse_columns(
        log.selectExpr(
            "*", *(f"string({name}) AS raw_{name}" for name in REQUIRED_COLUMNS)
        )
    )


def _classify_defect(name: str) -> Column:
    parsed_value = col(name)
    if name in LABEL_COLUMNS:
        defect = when(parsed_value == UNKNOWN, "missing")
        return (
            defect.when(~parsed_value.isin(*STATUS_ORDER), "unexpected")
            if name == "status"
            else defect
        )
    is_nullable = name in STAGE_TIME_COLUMNS[1:]
    defect = when(cells.is_missing(f"raw_{name}"), None if is_nullable else "missing")
    defect = defect.when(parsed_value.isNull(), "malformed")
    return (
        defect.when(~col("amount_is_valid"), "out_of_range")
        if name == "amount_usd"
        else defect
    )


def _cell_profile(name: str, dtype: str) -> Column:
    value_fields = {
        f"as_{field_type}": col(name) if field_type == dtype else None
        for field_type in ("string", "double", "timestamp_ntz")
    }
    metadata_fields = {
        "is_missing": cells.is_missing(f"raw_{name}"),
        "length": length(f"raw_{name}"),
    }
    return struct(
        *alias_columns({"column_name": name, **value_fields, **metadata_fields})
    )
