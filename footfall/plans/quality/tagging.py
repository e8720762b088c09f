"""Measure event tagging coverage and find tag values that match no classification rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import OTHER_CAMPAIGN, channel_of
from footfall.functions.columns import any_of
from footfall.functions.divisions import OTHERS, division_of
from footfall.functions.events import DEVICE_COL, ITEM_LIST_COLS, SESSION_COL
from footfall.functions.periods import month_key
from footfall.functions.text import is_filled, list_elements
from footfall.operators.grouping import top_n_per_group

# Source columns for each coverage metric. A row is covered if any of them is populated.
_COVERAGE_COLUMNS = {
    "device_share": (DEVICE_COL,),
    "session_share": (SESSION_COL,),
    "user_share": ("user_id",),
    "campaign_share": ("cid",),
    "mode_share": ("currentmode",),
    "item_share": ITEM_LIST_COLS,
}

# Matches one entry of the flattened parameters: {key, {integer, float, text}}.
_PARAMETER_PATTERN = r"\{([A-Za-z0-9_]++), \{([^,{}]*+), ([^,{}]*+), ([^{}]*+)\}\}"


def tagging_coverage(events: DataFrame) -> DataFrame:
    """Compute row count, case variant count and tag coverage per month, platform and event name."""
    row_count = F.sum("event_rows")
    return (
        events.groupBy(
            month_key("event_date").alias("month_key"), "platform", "event_name"
        )
        .agg(
            F.count("*").alias("event_rows"),
            *(
                F.count_if(any_of(map(is_filled, columns))).alias(name)
                for name, columns in _COVERAGE_COLUMNS.items()
            ),
        )
        .groupBy("month_key", "platform", F.lower("event_name").alias("event_name"))
        .agg(
            row_count.alias("event_rows"),
            F.count("event_name").alias("spellings"),
            *((F.sum(name) / row_count).alias(name) for name in _COVERAGE_COLUMNS),
        )
    )


def unclassified_values(events: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` campaign IDs and item codes that match no rule, by session count."""
    events = events.where(F.isnotnull(SESSION_COL))
    campaigns = events.where(F.isnotnull("cid") & (channel_of("cid") == OTHER_CAMPAIGN))
    campaigns = campaigns.withColumns(
        {"kind": F.lit("campaign"), "raw_value": F.col("cid")}
    )
    items = (
        events.withColumn(
            "raw_value", F.explode(F.concat(*map(list_elements, ITEM_LIST_COLS)))
        )
        .where(division_of("raw_value") == OTHERS)
        .withColumn("kind", F.lit("item"))
    )
    value_counts = (
        campaigns.unionByName(items)
        .groupBy("kind", "raw_value")
        .agg(
            F.count_distinct(SESSION_COL).alias("sessions"),
            F.min(F.to_date("event_date")).cast("string").alias("first_date"),
        )
    )
    ranked = top_n_per_group(
        value_counts, ["kind"], [F.desc("sessions"), F.asc("raw_value")], top_n
    )
    return ranked.select("kind", "place", "raw_value", "sessions", "first_date")


def profile_parameters(events: DataFrame) -> DataFrame:
    """Return the entry count, cardinality and most frequent value per event and parameter.

    Identical entries are aggregated before parsing, so each is parsed only once.
    """
    entry = F.explode(
        F.regexp_extract_all("max_event_params", F.lit(_PARAMETER_PATTERN), 0)
    )
    entry_counts = (
        events.select(F.lower("event_name").alias("event_name"), entry.alias("entry"))
        .groupBy("event_name", "entry")
        .agg(F.count("*").alias("entries"))
    )
    key, integer, decimal, text = (
        F.regexp_extract("entry", _PARAMETER_PATTERN, n) for n in range(1, 5)
    )
    value = F.coalesce(
        *(F.nullif(field, F.lit("null")) for field in (text, integer, decimal))
    )
    sort_key = F.when(F.isnotnull("value"), F.struct(-F.col("entries"), "value"))
    return (
        entry_counts.groupBy("event_name", key.alias("param_key"), value.alias("value"))
        .agg(F.sum("entries").alias("entries"))
        .groupBy("event_name", "param_key")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("value").alias("distinct_values"),
            F.min(sort_key)["value"].alias("top_value"),
        )
    )
