"""Compute multiple KPI views together as a single long-format table."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from lanewise.functions.columns import all_of, explode_records, build_struct
from lanewise.operators.totals import sum_by_key
from lanewise.plans import kpis
from lanewise.plans.kpis import KpiView
from lanewise.plans.tallies import ALL_MEASURES

REPORT_DIMENSIONS = ("corridor", "payout_method", "delivery_speed_label")
REPORT_VIEWS = (
    kpis.DROPOFF,
    kpis.TRANSFER_SIZE,
    replace(kpis.FAILURES, top=10),
    kpis.SPEED,
    kpis.TREND,
    kpis.TOP_RISK,
)


def build_kpi_report(
    facts: DataFrame, views: Sequence[KpiView] = REPORT_VIEWS
) -> DataFrame:
    """Compute ``views`` (default: the six standard views) over all facts; see :func:`build_long_report` for the schema."""
    return build_long_report(kpis.add_measures(facts), views)


def aggregate_by_dimensions(
    measures: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures at the finest grain that any view needs."""
    return sum_by_key(measures, [*scope, *REPORT_DIMENSIONS], ALL_MEASURES)


def build_long_report(
    measures: DataFrame, views: Sequence[KpiView], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scope, view (``section``), row number within the view (``position``) and ``metric``.

    The input is aggregated once for all views. All later steps, including ranking, operate on
    one row per combination of dimension values.
    """
    metrics_by_view = {view.name: view.figures() for view in views}

    def by_section(build_expr: Callable[[KpiView], Column]) -> Column:
        return coalesce(
            *(when(col("section") == view.name, build_expr(view)) for view in views)
        )

    def matches_view_filter(view: KpiView) -> Column:
        return all_of(col(label).isNotNull() for label in view.labels) & expr(
            view.condition
        )

    def sort_key(view: KpiView) -> Column:
        return metrics_by_view[view.name][view.sort_by] * (
            -1.0 if view.descending else 1.0
        )

    def is_in_top_n(view: KpiView) -> Column:
        return lit(True) if view.top is None else col("position") <= view.top

    def build_metric_array(view: KpiView) -> Column:
        metrics = metrics_by_view[view.name].items()
        return array(
            *(
                build_struct(metric=name, value=value.cast("double"))
                for name, value in metrics
            )
        )

    exploded = aggregate_by_dimensions(measures, scope).select(
        *scope, *ALL_MEASURES, explode_records(map(_view_grouping_key, views))
    )
    rank_window = Window.partitionBy(*scope, "section").orderBy(
        by_section(sort_key), *REPORT_DIMENSIONS
    )
    return (
        sum_by_key(exploded, [*scope, "section", *REPORT_DIMENSIONS], ALL_MEASURES)
        .filter(by_section(matches_view_filter))
        .withColumn("position", row_number().over(rank_window))
        .filter(by_section(is_in_top_n))
        .select(
            *scope,
            "section",
            "position",
            *REPORT_DIMENSIONS,
            inline(by_section(build_metric_array))
        )
    )


def _view_grouping_key(view: KpiView) -> Column:
    return build_struct(
        section=view.name,
        **{
            name: col(name) if name in view.labels else None
            for name in REPORT_DIMENSIONS
        }
    )
