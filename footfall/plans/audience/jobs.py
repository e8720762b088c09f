"""Audience jobs that run on the full event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.audience import accounts, actives, buyers, identity, installs, value
from footfall.sources.inputs import read_events, read_input
from footfall.sources.scratch import Scratch, new_scratch_path


def calendar_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active devices and stickiness per calendar day, ISO week and month."""
    return actives.count_active_devices_by_period(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 30-day active devices for each calendar day."""
    return actives.count_rolling_active_devices(read_events(spark, data_dir))


def installs_and_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily installs, uninstalls and the installed base."""
    return installs.installs_and_removals(read_events(spark, data_dir))


def install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by install week."""
    return installs.install_retention(read_events(spark, data_dir))


def repeat_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyers and time to repurchase for each monthly cohort of first-time buyers."""
    return buyers.build_repeat_buyer_cohorts(read_events(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a household of devices transitively linked by shared accounts."""
    return identity.resolve_identity_groups(
        read_events(spark, data_dir), Scratch(spark)
    )


def install_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per device in its first 7, 30, 90 and 365 days by install month and channel."""
    return value.install_cohort_value(read_events(spark, data_dir))


def device_account_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each device's account history, then update it with late-arriving events."""
    history = accounts.AccountHistory(
        spark, output or new_scratch_path(spark, "account-history")
    )
    history.add(read_events(spark, data_dir))
    history.add(read_input(spark, data_dir, "late_app_events"))
    return history.versions.read()
