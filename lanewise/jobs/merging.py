"""Merge late-arriving status updates into a fact table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import InputError
from lanewise.functions import cells
from lanewise.plans.merging import merge_updates, compute_upserts, apply_upserts
from lanewise.schema import ID_COLUMN, REQUIRED_COLUMNS
from lanewise.sources.date_partitions import PARTITION_COLUMN
from lanewise.sources.inputs import read_event_log, read_facts
from lanewise.sources.outputs import require_no_path_overlap
from lanewise.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The merged fact table and the number of updates dropped for a missing transfer ID."""

    facts: DataFrame
    updates_without_id: int


def merge_into_facts(
    spark: SparkSession, facts_path: str, updates_path: str, output: str
) -> MergeResult:
    """Merge the updates into the fact table and write the result as a new version at ``output``.

    Readers see the previous version until the new one is committed, so an interrupted merge is safe. If the
    output of one merge is both the input and the output of the next, only the changed rows are written.
    """
    table = VersionedTable(spark, output, [ID_COLUMN])
    in_place = facts_path == output and table.is_started()
    require_no_path_overlap(
        spark, output, *([updates_path] if in_place else [facts_path, updates_path])
    )
    if in_place:
        table.compact()
    existing_df = read_facts(
        spark,
        facts_path,
        required=(*REQUIRED_COLUMNS, PARTITION_COLUMN),
        allow_empty=True,
    )
    updates_df = read_event_log(spark, updates_path)

    version = (table.version() or 0) + 1
    if in_place:
        merged_df = apply_upserts(
            existing_df, table.upsert(version, compute_upserts(existing_df, updates_df))
        )
    else:
        merged_df = table.replace(version, merge_updates(existing_df, updates_df))
    missing_id_count = updates_df.filter(cells.is_missing(ID_COLUMN)).count()
    logger.info(
        "Wrote version %d of %s; dropped %d updates without an id",
        version,
        output,
        missing_id_count,
    )
    return MergeResult(merged_df, missing_id_count)


def superseded_folders(
    spark: SparkSession, table_path: str, kept_versions: int = 2
) -> str:
    """List the folders that the latest versions of a versioned table no longer need, one per line.

    Jobs never delete the output of earlier runs; a retention policy can use this list for cleanup.
    """
    table = VersionedTable(spark, table_path)
    if not table.is_started():
        raise InputError(f"'{table_path}' is not a versioned table")
    return "\n".join(table.superseded(kept_versions))
