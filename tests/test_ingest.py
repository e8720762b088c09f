"""Loading, validating and merging. The broken lines are made up for the tests."""

import json
import re
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.plans.audience.jobs import device_account_history
from footfall.plans.estimates.jobs import approx_active_users
from footfall.plans.ingest import jobs, late, validation
from footfall.plans.ingest.landing import LandingZone, parse_lines
from footfall.plans.ingest.log import get_or_create_log_table
from footfall.sources.inputs import read_events, read_input
from footfall.sources.schemas import EVENT_COLUMNS, INPUT_TABLES, SchemaMismatch, to_ddl
from footfall.sources.table import Table
from tests.support import (
    assert_same_rows,
    query_reference,
    make_delivery,
    make_event,
    make_dataframe,
    purchase,
    records,
    unreadable,
    values,
)

VALID_LINE = '{"event_date": "2024-11-04", "max_event_timestamp_micros": 17}'


def make_landed_lines(*texts):
    return [
        {"line_id": n, "file_name": "a.jsonl", "line_text": t}
        for n, t in enumerate(texts)
    ]


def line(**fields):
    return json.dumps(json.loads(VALID_LINE) | fields)


def test_each_line_gets_the_first_status_that_applies(spark, data_of):
    examples = {
        "malformed": [
            *(
                None,
                "",
                "  ",
                "null",
                "42",
                '"text"',
                "retrying",
                VALID_LINE[:-1],
                f"[{VALID_LINE}]",
                "[]",
            ),
            *(
                f"{VALID_LINE} x",
                VALID_LINE * 2,
                f"{VALID_LINE},{VALID_LINE}",
                f"{VALID_LINE}]",
                f"{VALID_LINE},",
                f"{VALID_LINE}}}",
            ),
            *(
                VALID_LINE.replace('"', "'"),
                VALID_LINE.replace("17", "NaN"),
                VALID_LINE.replace("17", "017"),
            ),
        ],
        "bad_date": [
            "{}",
            *(
                line(event_date=day)
                for day in ("2023-02-29", "2024-1-04", "0000-01-01", 20241104)
            ),
            *(
                line(event_date=day)
                for day in (" 2024-11-04", "2024-11-04\n", ["2024-11-04"])
            ),
            VALID_LINE.replace("event_date", "Event_Date"),
        ],
        "bad_time": [
            line(max_event_timestamp_micros=time)
            for time in (
                None,
                -17,
                17.0,
                1e17,
                "",
                " 17",
                "+17",
                "١٧",
                10**18,
                True,
                [17],
                {},
            )
        ],
        "loaded": [
            *(
                VALID_LINE,
                VALID_LINE,
                f" {VALID_LINE}\r\n",
                line(extra={"a": [1, {"b": "]"}]}, checksum=1),
            ),
            *(line(max_event_timestamp_micros="0" * 18), line(event_date="2024-02-29")),
        ],
    }
    expected = [status for status, texts in examples.items() for _ in texts]
    data = data_of(
        landed_lines=make_landed_lines(
            *(text for texts in examples.values() for text in texts)
        )
    )
    assert values(jobs.raw_log_load(spark, data), "line_id", "status") == list(
        enumerate(expected)
    )


def reference_status(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(text, parse_int=str, parse_constant=refuse)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    try:
        if str(date.fromisoformat(fields.get("event_date"))) != fields["event_date"]:
            return "bad_date"
    except (TypeError, ValueError):
        return "bad_date"
    time = fields.get("max_event_timestamp_micros")
    return (
        "loaded"
        if isinstance(time, str) and re.fullmatch("[0-9]{1,18}", time)
        else "bad_time"
    )


def test_randomly_damaged_lines_are_judged_like_pythons_parser_does(spark):
    random = Random(3)
    whole = line(max_event_timestamp_micros=0, cid="a", sku=None, x=[{"y": 1}])
    texts = []
    for _ in range(20_000):
        text = whole
        for _ in range(random.randint(1, 3)):
            at = random.randrange(len(text) + 1)
            noise = random.choice(["", *'{}[]",:\\ \t-.e01'])
            text = text[:at] + noise + text[at + random.randrange(3) :]
        texts.append(text)
    rows = [tuple(row.values()) for row in make_landed_lines(*texts)]
    parsed = parse_lines(
        make_dataframe(spark, to_ddl(INPUT_TABLES["landed_lines"]), rows)
    )
    found = [
        (texts[number], status)
        for number, status in values(parsed, "line_id", "status")
    ]
    assert [pair for pair in found if pair[1] != reference_status(pair[0])] == []


def test_loaded_lines_fill_typed_columns_and_others_none(spark, data_of):
    text = line(
        event_name='a "b"\né',
        cid="",
        min_event_timestamp_micros="-1",
        max_event_time_est="2024-11-04 07:00:59",
        max_event_time_pst="2024-11-04T04:00:00",
        max_session_start_time="2024-11-04 24:00:00",
        max_session_end_time="2024-11-04 23:59:60",
    )
    rejected = line(event_name="x", max_event_timestamp_micros="soon")
    outcomes = jobs.raw_log_load(
        spark, data_of(landed_lines=make_landed_lines(text, rejected))
    )
    filled = [
        {name: value for name, value in row.items() if value is not None}
        for row in records(outcomes.orderBy("line_id"))
    ]
    assert filled == [
        {
            "line_id": 0,
            "status": "loaded",
            "event_date": "2024-11-04",
            "event_name": 'a "b"\né',
            "max_event_timestamp_micros": 17,
            "max_event_time_est": datetime(2024, 11, 4, 7, 0, 59),
            "cid": "",
        },
        {"line_id": 1, "status": "bad_time"},
    ]


def test_exported_events_load_back_unchanged(spark, messy_data, data_of, tmp_path):
    events = records(read_events(spark, messy_data))
    lines = make_landed_lines(*(json.dumps(row, default=str) for row in events))
    jobs.raw_log_load(spark, data_of(landed_lines=lines), str(tmp_path))
    assert_same_rows(read_events(spark, str(tmp_path)), events)


def test_stopped_load_resumes_without_repeats(spark, messy_data, tmp_path, monkeypatch):
    lines = read_input(spark, messy_data, "landed_lines")
    landing = LandingZone(spark, str(tmp_path))
    landing.load(lines.where("line_id < 60"))
    monkeypatch.setattr(landing.quarantine, "insert_missing", lambda *_: None)
    landing.load(lines.where("line_id < 120"))

    for _ in range(2):
        resumed = jobs.raw_log_load(spark, messy_data, str(tmp_path))
    assert_same_rows(resumed, jobs.raw_log_load(spark, messy_data))
    rejected = lines.join(resumed.where("status != 'loaded'"), "line_id")
    assert_same_rows(
        landing.quarantine.read(),
        rejected.select("file_name", "line_id", "line_text", "status"),
    )


def test_validation_names_missing_and_mistyped_columns(spark, messy_data, tmp_path):
    events = read_events(spark, messy_data)
    broken = events.drop("sku").withColumn("value", events["value"].try_cast("double"))
    broken.write.parquet(f"{tmp_path}/app_events.parquet")
    with pytest.raises(
        SchemaMismatch, match="value is double, expected string; sku is missing"
    ):
        jobs.raw_log_validation(spark, str(tmp_path))


def test_validation_accepts_a_log_in_day_folders(spark, messy_data, tmp_path):
    events = read_events(spark, messy_data)
    events.write.partitionBy("event_date").parquet(f"{tmp_path}/app_events.parquet")
    found = jobs.raw_log_validation(spark, str(tmp_path))
    assert_same_rows(found, query_reference(messy_data, "raw_log_validation"))


def test_rows_that_only_differ_in_where_a_value_stands_are_no_repeats(spark, data_of):
    placements = [
        {"sku": "a"},
        {"url": "a"},
        {"sku": "", "url": "a"},
        {"sku": "a", "url": ""},
    ]
    data = data_of(
        *(make_event("search", **columns) for columns in [*placements, placements[0]])
    )
    assert values(
        jobs.raw_log_validation(spark, data), "total_rows", "repeated_rows"
    ) == [(5, 1)]


def test_deliveries_merge_in_any_batches_and_more_than_once(
    spark, messy_data, tmp_path
):
    deliveries = read_input(spark, messy_data, "late_app_events")
    table = get_or_create_log_table(
        spark, str(tmp_path / "log"), read_events(spark, messy_data)
    )
    for batch in ("delivery_id >= 150", "delivery_id < 120", "delivery_id >= 100"):
        late.merge_deliveries(table, deliveries.where(batch))
    merged = table.read().select(*EVENT_COLUMNS, "delivery_id")
    assert_same_rows(merged, query_reference(messy_data, "late_rows_merge"))


def test_correction_replaces_all_copies_even_under_another_day(spark, data_of):
    original = make_event("search", device=None)
    moved = original | {"event_date": "2024-10-05"}
    deliveries = [make_delivery(2, original, hour=0), make_delivery(1, moved, hour=1)]
    merged = jobs.late_rows_merge(
        spark, data_of(original, original, late_app_events=deliveries)
    )
    assert values(merged, "event_date", "delivery_id") == [("2024-10-05", 1)]


def test_purchase_delivered_again_adds_no_history(spark, data_of, tmp_path):
    first = purchase("t1", "1", 10)
    second = purchase("t2", "1", 20)
    data = data_of(
        first, late_app_events=[make_delivery(1, first), make_delivery(2, second)]
    )
    for _ in range(2):
        history = jobs.purchase_history_upsert(spark, data, str(tmp_path))
        assert values(history, "event_count") == [2]


def test_rows_with_one_hash_are_still_told_apart(spark, data_of, monkeypatch):
    monkeypatch.setattr(validation, "_row_hash", lambda: F.length("event_date"))
    data = data_of(
        make_event("search"), make_event("search"), make_event("search", url="other")
    )
    assert values(
        jobs.raw_log_validation(spark, data), "total_rows", "repeated_rows"
    ) == [(3, 1)]


@pytest.mark.parametrize("job", [jobs.purchase_history_upsert, approx_active_users])
def test_first_run_may_not_skip_earlier_days(spark, messy_data, job):
    with pytest.raises(ValueError, match="before 2024-10-20"):
        job(spark, messy_data, since="2024-10-20")


def test_an_old_and_a_new_delivery_touch_only_their_own_partitions(
    spark, data_of, tmp_path
):
    events = [
        make_event("search", at, day=f"2024-10-0{day}")
        for day in (1, 3, 5)
        for at in (-9999, 0)
    ]
    table = get_or_create_log_table(
        spark, str(tmp_path / "log"), read_events(spark, data_of(*events))
    )
    corrections = [
        make_delivery(number, events[number] | {"cid": "new"}) for number in (0, 5)
    ]
    deliveries = read_input(
        spark, data_of(late_app_events=corrections), "late_app_events"
    )
    with unreadable(sorted(tmp_path.rglob("part-*.parquet"))[1:5]):
        late.merge_deliveries(table, deliveries)
    assert values(table.read(), "cid") == [None] * 4 + ["new"] * 2


@pytest.mark.parametrize(
    "job, method, table",
    [
        (jobs.log_archival, "rewrite", "app_events.parquet"),
        (device_account_history, "append", "sightings"),
    ],
)
def test_stop_between_two_tables_loses_and_repeats_nothing(
    spark, messy_data, tmp_path, monkeypatch, job, method, table
):
    write = getattr(Table, method)

    def write_unless_second(self, *arguments):
        if self.path.endswith(table):
            raise RuntimeError("stopped")
        write(self, *arguments)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, method, write_unless_second)
        job(spark, messy_data, output=str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, messy_data, output=str(tmp_path)),
            query_reference(messy_data, job.__name__),
        )


def test_archival_keeps_two_years_of_purchases_and_moves_on_with_the_oldest_day(
    spark, data_of, tmp_path
):
    old = [
        purchase("t", "1", day="2022-09-30"),
        purchase("t", "1", day="2022-10-01", line_items=""),
        purchase("t", "1", day="2022-10-01", line_items=None),
        *[make_event(None, day="2024-09-30")] * 2,
    ]
    data = data_of(*old, make_event(None))
    columns = ("event_date", "tier", "event_rows")
    ends = [
        ("2022-09-30", "archive", 1),
        ("2024-09-30", "archive", 2),
        ("2024-10-02", "live", 1),
    ]
    first = values(
        jobs.log_archival(spark, data, "2024-10-01", str(tmp_path)), *columns
    )
    assert first == sorted(
        [*ends, ("2022-10-01", "archive", 1), ("2022-10-01", "live", 1)]
    )
    second = values(
        jobs.log_archival(spark, data, "2024-10-02", str(tmp_path)), *columns
    )
    assert second == sorted([*ends, ("2022-10-01", "archive", 2)])


@pytest.mark.parametrize("oldest", ["2024-09-01", "2024-10-01", "2024-10-03"])
def test_stopped_archival_resumes_with_any_oldest_day(
    spark, data_of, tmp_path, monkeypatch, oldest
):
    data = data_of(*[make_event(None, day="2024-09-30")] * 2, make_event(None))
    rewrite = Table.rewrite

    def stop_after_the_archive(table, *arguments):
        rewrite(table, *arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", stop_after_the_archive)
        jobs.log_archival(spark, data, "2024-10-01", str(tmp_path))
    resumed = jobs.log_archival(spark, data, oldest, str(tmp_path))
    assert values(resumed, "event_date", "tier", "event_rows") == [
        (day, "live" if day >= oldest else "archive", rows)
        for day, rows in (("2024-09-30", 2), ("2024-10-02", 1))
    ]


def test_validation_shuffles_only_the_hashes_of_unique_rows(
    spark, data_of, rows_shuffled
):
    events = [make_event("search", at % 5000) for at in range(5010)]
    found = []
    days = jobs.raw_log_validation(spark, data_of(*events)).select(
        "total_rows", "repeated_rows"
    )
    assert sum(rows_shuffled(lambda: found.extend(days.collect()))) < 1.1 * len(events)
    assert found == [(5010, 10)]
