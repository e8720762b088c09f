"""Fill in session ids that the app's tracking did not record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL, is_traffic
from footfall.functions.periods import MICROS_PER_MINUTE
from footfall.functions.text import is_filled
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.operators.timeline import as_of_join
from footfall.sources.scratch import Scratch

MAX_INFERENCE_GAP = 30 * MICROS_PER_MINUTE


def repair_sessions(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all events, imputing missing session ids from the device's nearest event (the donor).

    `basis` is logged, inferred or none, and `gap_micros` is the event time minus the donor time.
    Ties go to the earlier donor, then the lowest session id. Notifications occur outside sessions,
    so they are not imputed. Only events that need a session id are shuffled with all their columns.
    """
    has_session = is_filled(SESSION_COL)
    has_device = is_filled(DEVICE_COL)
    needs_repair = ~has_session & has_device & F.coalesce(is_traffic(), F.lit(True))
    repair_keys = scratch.keep(
        events.where(needs_repair).select(DEVICE_COL, TIME_COL).distinct(), "moments"
    )
    donors = lookup(
        events.where(has_session),
        repair_keys.select(DEVICE_COL).distinct(),
        [DEVICE_COL],
        "left_semi",
    )
    donors = scratch.keep(
        donors.groupBy(DEVICE_COL, TIME_COL).agg(F.min(SESSION_COL).alias("donor")),
        "donors",
    )
    donors = donors.withColumnRenamed(TIME_COL, "donor_time")

    join_options = {
        "probe_time": TIME_COL,
        "mark_time": "donor_time",
        "within": MAX_INFERENCE_GAP,
    }
    candidates = (
        as_of_join(repair_keys, donors, [DEVICE_COL], direction=d, **join_options)
        for d in ("backward", "forward")
    )
    gap = F.col(TIME_COL) - F.col("donor_time")
    nearest = F.min(F.struct(F.abs(gap), "donor_time", "donor")).alias("nearest")
    matches = (
        union_by_name(*candidates).dropna().groupBy(DEVICE_COL, TIME_COL).agg(nearest)
    )
    matches = matches.select(
        DEVICE_COL, TIME_COL, "nearest.donor_time", "nearest.donor"
    )

    joined = union_by_name(
        lookup(events.where(needs_repair), matches, [DEVICE_COL, TIME_COL]),
        events.where(~needs_repair),
    )
    basis = (
        F.when(has_session, "logged")
        .when(F.isnotnull("donor"), "inferred")
        .otherwise("none")
    )
    session_id = F.when(has_session, F.col(SESSION_COL)).otherwise(F.col("donor"))
    repaired = joined.withColumns(
        {SESSION_COL: session_id, "basis": basis, "gap_micros": gap}
    )
    return repaired.drop("donor_time", "donor")
