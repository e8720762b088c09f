"""Schema and formatting of the 31-column report that dashboards read."""

from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import ALL_CHANNELS
from footfall.functions.columns import coalesce_zero
from footfall.functions.divisions import ALL_DIVISIONS
from footfall.operators.grouping import full_outer_join
from footfall.operators.lookup import lookup
from footfall.plans.mart.rows import COUNTRY
from footfall.plans.report import measures
from footfall.plans.report.actives import (
    PERIOD_KEY,
    PERIOD_MEASURES,
    period_keys,
    count_actives_from_summary,
)
from footfall.plans.report.cells import CELL_KEY
from footfall.plans.report.summary import Summary

REPORT_DAY = "event_date_local"
REPORT_KEY = (REPORT_DAY, "biz_type", "platform", "product_division", "channel_group3")


class _MeasureScope(Enum):
    EVERY_ROW = auto()
    CHANNEL_TOTALS = auto()
    GRAND_TOTALS = auto()


_DIMENSIONS = (
    REPORT_DAY,
    "country_cd",
    "biz_type",
    "platform",
    "product_division",
    "channel_group1",
    "channel_group2",
    "channel_group3",
)

# Measures in column order, mapped to the rows they are populated on. All other rows get 0.
_MEASURES = {
    "app_install": _MeasureScope.GRAND_TOTALS,
    "shopper_visit": _MeasureScope.EVERY_ROW,
    "dot_com_visit": _MeasureScope.EVERY_ROW,
    "entry": _MeasureScope.EVERY_ROW,
    "bounce": _MeasureScope.EVERY_ROW,
    "pdp_visit": _MeasureScope.EVERY_ROW,
    "add_to_cart_visit": _MeasureScope.EVERY_ROW,
    "cart_page_visit": _MeasureScope.EVERY_ROW,
    "checkout_page_visit": _MeasureScope.EVERY_ROW,
    "order_visit": _MeasureScope.EVERY_ROW,
    "orders": _MeasureScope.EVERY_ROW,
    "revenue": _MeasureScope.EVERY_ROW,
    "adobe_app_total_unique_visitor": _MeasureScope.CHANNEL_TOTALS,
    "adobe_app_active_user": _MeasureScope.GRAND_TOTALS,
    "adobe_app_monthly_active_user": _MeasureScope.GRAND_TOTALS,
    "adobe_app_weekly_active_user": _MeasureScope.GRAND_TOTALS,
    "adobe_app_new_active_user": _MeasureScope.GRAND_TOTALS,
    "adobe_app_login_unique_visitor": _MeasureScope.CHANNEL_TOTALS,
    "adobe_app_ordered_unique_visitor": _MeasureScope.CHANNEL_TOTALS,
    "adobe_app_login_ordered_visitor": _MeasureScope.CHANNEL_TOTALS,
    "adobe_app_new_ordered_visitor": _MeasureScope.GRAND_TOTALS,
    "adobe_app_exist_ordered_visitor": _MeasureScope.GRAND_TOTALS,
    "time_spent": _MeasureScope.CHANNEL_TOTALS,
}

# Web dashboard columns that map to the same measure in the app.
_MEASURE_ALIASES = {"dot_com_visit": "shopper_visit", "entry": "shopper_visit"}

REPORT_COLUMNS = dict.fromkeys(_DIMENSIONS, "string") | dict.fromkeys(
    _MEASURES, "bigint"
)


def build_full_report(summary: Summary) -> DataFrame:
    """Build one row per channel plus a Total row for each day, segment and division (or ALL)."""
    channel_total = {"channel_group3": F.lit(ALL_CHANNELS)}
    grand_total = channel_total | {"product_division": F.lit(ALL_DIVISIONS)}
    cells = full_outer_join(
        CELL_KEY,
        measures.compute_session_measures(summary),
        measures.compute_order_measures(summary),
        measures.compute_device_measures(summary).withColumns(channel_total),
        count_actives_from_summary(summary).withColumns(grand_total),
    )
    return _format_report(cells.fillna(0, ["orders", "revenue"]))


def total_rows(summary: Summary) -> DataFrame:
    """Return the all-channel total rows, which include the device measures."""
    return build_full_report(summary).where(_is_channel_total())


def build_channel_rows(summary: Summary) -> DataFrame:
    """Build the report rows for each marketing channel, which need only the funnel measures."""
    return _format_report(measures.funnel_counts(summary).where(~_is_channel_total()))


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(*map(F.asc_nulls_last, REPORT_KEY))


def with_period_counts(report: DataFrame, period_counts: DataFrame) -> DataFrame:
    """Update weekly and monthly active users from the `devices` count per `PERIOD_KEY`."""
    in_scope = is_grand_total() & F.isnotnull("platform")
    for key, period in period_keys(REPORT_DAY).items():
        measure = PERIOD_MEASURES[key]
        joined = lookup(report.withColumn("period", period), period_counts, PERIOD_KEY)
        value = F.when(in_scope, coalesce_zero("devices")).otherwise(F.col(measure))
        report = joined.withColumn(measure, value).select(*REPORT_COLUMNS)
    return report


def is_grand_total() -> Column:
    return _is_channel_total() & (F.col("product_division") == ALL_DIVISIONS)


def _is_channel_total() -> Column:
    return F.col("channel_group3") == ALL_CHANNELS


def _format_report(cells: DataFrame) -> DataFrame:
    scope_conditions = {
        _MeasureScope.EVERY_ROW: F.lit(True),
        _MeasureScope.CHANNEL_TOTALS: _is_channel_total(),
        _MeasureScope.GRAND_TOTALS: is_grand_total(),
    }
    columns = {
        REPORT_DAY: F.col("event_date"),
        "country_cd": F.lit(COUNTRY),
        "channel_group1": F.lit(""),
        "channel_group2": F.lit(""),
    }
    zero = F.lit(0).cast("bigint")
    available_cols = set(cells.columns)
    for name, scope in _MEASURES.items():
        source_col = _MEASURE_ALIASES.get(name, name)
        value = F.col(source_col) if source_col in available_cols else zero
        columns[name] = F.when(scope_conditions[scope], value).otherwise(zero)
    return cells.withColumns(columns).select(*REPORT_COLUMNS)
