"""Evaluate draft channel rules before they replace the current rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import first_match
from footfall.functions.text import is_filled
from footfall.operators.lookup import lookup

UNMATCHED = "Unmatched"

_MATCH_KINDS = {"prefix": F.startswith, "contains": F.contains, "suffix": F.endswith}


def with_draft_channel(campaigns: DataFrame, draft_rules: DataFrame) -> DataFrame:
    """Add `draft_channel` to distinct campaigns from the matching rule with the lowest `priority` value.

    Rules without a token or a channel are ignored. A rule is only evaluated against ids containing
    its token's first character, which makes this an equi-join for a rule table of any size.
    """
    rules = draft_rules.where(is_filled("token") & F.isnotnull("channel"))
    rules = rules.withColumn("initial", F.substring("token", 1, 1))
    characters = F.explode_outer(F.array_distinct(F.split("cid", "")))
    candidates = lookup(campaigns.withColumn("initial", characters), rules, ["initial"])

    match_kind = F.col("match_kind")
    is_match = first_match(
        (match_kind == name, matcher("cid", "token"))
        for name, matcher in _MATCH_KINDS.items()
    )
    is_excluded = is_filled("unless_token") & F.contains("cid", "unless_token")
    precedence = F.struct(F.isnull("priority"), "priority", "rule_id", "channel")
    matched_channel = F.min(F.when(is_match & ~is_excluded, precedence))["channel"]
    return candidates.groupBy(*campaigns.columns).agg(
        F.coalesce(matched_channel, F.lit(UNMATCHED)).alias("draft_channel")
    )


def compute_draft_impact(
    session_channels: DataFrame, draft_rules: DataFrame
) -> DataFrame:
    """Count sessions and campaigns for each pair of current channel and draft channel."""
    campaigns = session_channels.groupBy("cid", "channel_group3").count()
    return (
        with_draft_channel(campaigns, draft_rules)
        .groupBy(F.col("channel_group3").alias("current_channel"), "draft_channel")
        .agg(F.sum("count").alias("sessions"), F.count("*").alias("campaigns"))
    )
