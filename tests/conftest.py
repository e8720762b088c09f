import json
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from footfall import build_session
from footfall.session import configured
from footfall.sources.scratch import Scratch
from tests.messy_log import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with build_session(4, settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a context manager that collects task metrics from the Spark event log.

    It takes a function that extracts values from a task's metrics and yields a dict of those
    values by stage ID. The dict is populated when the block exits.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()

    @contextmanager
    def record_metrics(extract):
        log_dir = tmp_path_factory.mktemp("events")
        stage_metrics = defaultdict(list)
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield stage_metrics
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        for entry in map(json.loads, Path(log_dir, "log").read_text().splitlines()):
            if metrics := entry.get("Task Metrics"):
                stage_metrics[entry["Stage ID"]].append(extract(metrics))

    return record_metrics


@pytest.fixture
def rows_read(task_metrics):
    """Wrap `task_metrics` to collect each task's input and shuffle read record counts."""

    def get_record_counts(metrics):
        shuffled = metrics["Shuffle Read Metrics"]["Total Records Read"]
        return metrics["Input Metrics"]["Records Read"], shuffled

    return lambda: task_metrics(get_record_counts)


@pytest.fixture
def rows_shuffled(spark, rows_read):
    """Run an action with auto-broadcast disabled and return the shuffle rows read per stage."""

    def run(action):
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with configured(spark, settings), rows_read() as stage_metrics:
            action()
        return [
            sum(shuffled for _, shuffled in tasks) for tasks in stage_metrics.values()
        ]

    return run


@pytest.fixture(scope="module")
def started_cases():
    with ThreadPoolExecutor(5) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run `check(name)` concurrently for all of a test's cases and wait for the current one.

    Inputs this small leave the cores idle, so the cases share the Spark session.
    """
    pool, futures = started_cases

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def sample_data():
    """A data directory with about 16,000 events."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data():
    """A data directory with enough events to evaluate models and estimates."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    """A small data directory with many ties, duplicates, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def data_of(tmp_path_factory):
    """Return a factory that writes events, plus tables passed by keyword, to a data directory."""

    def write(*events, **tables):
        return write_tables(
            tmp_path_factory.mktemp("data"), app_events=events, **tables
        )

    return write
