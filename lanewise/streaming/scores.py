"""Streaming inference: score new transfers with the saved failure risk model."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.lifecycle import corridor
from lanewise.jobs.modelling import KNOWN_AT_INITIATION, load_model
from lanewise.models import failure_risk
from lanewise.operators.best_row import min_row_per_key
from lanewise.operators.totals import union_by_name
from lanewise.plans.cleaning import drop_missing_ids, parse_columns
from lanewise.schema import ID_COLUMN
from lanewise.sources.inputs import read_facts
from lanewise.sources.outputs import require_no_path_overlap
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import upsert_batch


def score_new_transfers(
    spark: SparkSession,
    trained_path: str,
    facts_path: str,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert the failure probability of each transfer not in the fact table into ``scores`` and return that table.

    Each transfer is scored on its event with the lowest ``event_seq``, even if it arrives last. Existing IDs seed the
    state once, as events that sort before the log, which avoids a lookup in every batch.
    """
    require_no_path_overlap(spark, output, trained_path, facts_path)
    model = load_model(spark, trained_path)
    stream = LogStream(spark, log_path, output, pace)
    table = stream.table("scores", [ID_COLUMN])
    existing_ids = stream.starting_rows(
        lambda: read_facts(
            spark, facts_path, required=[ID_COLUMN], allow_empty=True
        ).select(ID_COLUMN)
    )
    events = parse_columns(drop_missing_ids(stream.rows)).withColumn(
        "corridor", corridor()
    )
    first_events = min_row_per_key(
        union_by_name(
            events.select(ID_COLUMN, "event_seq", *KNOWN_AT_INITIATION), existing_ids
        ),
        [ID_COLUMN],
        ["event_seq"],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        scored_df = failure_risk.score(model, batch_df.filter("event_seq IS NOT NULL"))
        upsert_batch(
            table,
            version,
            scored_df.select(ID_COLUMN, "event_seq", "failure_probability"),
        )

    stream.run(first_events, process_batch)
    return table.read()
