"""Session-level and device-level attributes that are propagated to events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.channels import DIRECT
from footfall.functions.columns import alias_columns, reused
from footfall.functions.divisions import DIVISIONS, OTHERS
from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.functions.shoppers import B2C, BIZ_TYPES, EPP, SMB, leading_biz_type
from footfall.operators.lookup import lookup

SESSION_DAY_KEY = (SESSION_COL, "event_date")


def with_device_login(
    df: DataFrame, logins: DataFrame, join_fn: Callable = lookup
) -> DataFrame:
    """Add `device_logged_in`: true if any of the device's rows in `logins` is `logged_in`."""
    logged_in_devices = logins.where("logged_in").select(DEVICE_COL).distinct()
    return join_fn(
        df, logged_in_devices.withColumn("device_logged_in", F.lit(True)), [DEVICE_COL]
    )


def get_biz_type_overrides(df: DataFrame) -> DataFrame:
    """Return `session_biz_type` for the few sessions with an SMB or EPP `biz_type` on any row."""
    session_biz_type = leading_biz_type(F.bit_or(BIZ_TYPES.only("biz_type")))
    override_rows = df.where(F.col("biz_type").isin(SMB, EPP))
    return override_rows.groupBy(SESSION_COL).agg(
        session_biz_type.alias("session_biz_type")
    )


def session_days(
    visits: DataFrame, channels: DataFrame, logins: DataFrame | None = None
) -> DataFrame:
    """Aggregate visits to one row per session and day; null sessions share one row per day.

    Session-level columns are `channel_group3`, `session_biz_type`, `session_logged_in` (any of its
    devices ever logged in) and `session_started` (its start event was logged). Day-level columns
    are `day_first_opened` and `cart_<division>` (the first add-to-cart time).
    If `visits` covers only part of its devices' activity, pass their `logged_in` rows as `logins`.
    """
    is_b2c = BIZ_TYPES.has("biz_types", B2C)
    aggs = {
        name: F.bool_or(name)
        for name in ("device_logged_in", "started", "first_opened")
    }
    aggs["biz_types"] = F.bit_or("biz_types")
    for col_name in (f"added_{division}" for division in DIVISIONS):
        aggs |= {
            col_name: F.min(col_name),
            f"b2c_{col_name}": F.min(F.when(is_b2c, F.col(col_name))),
        }
    visits = with_device_login(visits, visits if logins is None else logins)
    per_day = visits.groupBy(*SESSION_DAY_KEY).agg(*alias_columns(aggs))

    # Sessions now have one row per day, so even a bot session fits in one window partition.
    def over_session(agg_expr: Column) -> Column:
        return F.when(
            F.isnotnull(SESSION_COL), agg_expr.over(Window.partitionBy(SESSION_COL))
        )

    enriched = per_day.withColumns(
        {
            "session_biz_type": leading_biz_type(over_session(F.bit_or("biz_types"))),
            "session_logged_in": over_session(F.bool_or("device_logged_in")),
            "session_started": over_session(F.bool_or("started")),
        }
    )
    return enriched.join(channels, SESSION_COL, "left").select(
        *SESSION_DAY_KEY,
        F.coalesce("channel_group3", F.lit(DIRECT)).alias("channel_group3"),
        "session_biz_type",
        "session_logged_in",
        "session_started",
        F.col("first_opened").alias("day_first_opened"),
        *(_cart_time(division).alias(f"cart_{division}") for division in DIVISIONS),
    )


@reused
def consolidated_biz_types() -> Column:
    """Return an event's business types; an SMB or EPP session overrides them with its own."""
    has_override = F.col("session_biz_type") != B2C
    return F.when(has_override, F.array("session_biz_type")).otherwise(
        BIZ_TYPES.members("biz_types")
    )


@reused
def cart_divisions() -> Column:
    """Return the bitmask of divisions in the day's cart, defaulting to Others if it is empty."""
    division_mask = DIVISIONS.where(lambda division: F.isnotnull(f"cart_{division}"))
    return F.when(division_mask == 0, DIVISIONS.bits(OTHERS)).otherwise(division_mask)


@reused
def _cart_time(division: str) -> Column:
    """Return the first add-to-cart time for `division`, or null if there is no session.

    A cart must match its session's business type, so B2C ignores additions of unknown type.
    """
    return (
        F.when(F.isnull(SESSION_COL), None)
        .when(F.col("session_biz_type") == B2C, F.col(f"b2c_added_{division}"))
        .otherwise(F.col(f"added_{division}"))
    )
