"""Test partitioned tables and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.session import configured
from footfall.sources.scratch import Scratch, get_checkpoint_dir
from footfall.sources.table import Bucket, Table
from tests.support import make_dataframe, values

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"
SCHEMA = "day string, key string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, tmp_path / "table", "day")
    seeded_table.append(rows((MONDAY, "a", 1), (TUESDAY, None, 2)))
    return seeded_table


def test_unwritten_table_is_empty_if_its_schema_is_known(spark, tmp_path):
    assert Table(spark, tmp_path, "day", SCHEMA).read().columns == [
        "day",
        "key",
        "amount",
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_replace_clears_target_partitions_with_no_new_rows(spark, table, rows):
    table.replace(rows(), [TUESDAY])
    assert values(table.read(), "day", "amount") == [(MONDAY, 1)]
    assert values(spark.read.parquet(table.path), "amount") == [1]
    assert table.read([TUESDAY]).isEmpty()


def test_repeated_writes_leave_no_stale_files(spark, table, rows, tmp_path):
    for amount in range(5):
        table.replace(rows((MONDAY, "a", amount)), [MONDAY])
        table.upsert(rows((TUESDAY, None, -amount)), ["key"])
    assert values(spark.read.parquet(table.path), "amount") == [-4, 4]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_upsert_matches_null_keys_without_rewriting_other_partitions(table, rows):
    files_before = table.read([MONDAY]).inputFiles()
    table.upsert(rows((TUESDAY, None, 3), (TUESDAY, "b", 4)), ["key"])
    assert values(table.read(), "amount") == [1, 3, 4]
    assert table.read([MONDAY]).inputFiles() == files_before


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, rows):
    bucketed_table = Table(spark, tmp_path / "table", bucket=Bucket.by_hash("key", 4))
    bucketed_table.upsert(rows(*((MONDAY, str(n), n) for n in range(40))), ["key"])
    files_before = set(bucketed_table.read().inputFiles())
    bucketed_table.upsert(rows((TUESDAY, "0", 40)), ["key"])
    assert values(bucketed_table.read(), "amount") == list(range(1, 41))
    assert len(files_before & set(bucketed_table.read().inputFiles())) == 3


def test_insert_missing_preserves_existing_rows(table, rows):
    table.insert_missing(rows((TUESDAY, None, 3), (TUESDAY, "b", 4)), ["key"])
    assert values(table.read(), "amount") == [1, 2, 4]


def test_write_is_skipped_at_or_below_committed_progress(table, rows):
    for progress, amount in ((0, 10), (0, 11), (2, 12), (1, 13), (None, 14), (2, 15)):
        table.append(rows((MONDAY, "a", amount)), progress)
    assert values(table.read(), "amount") == [1, 2, 10, 12, 14]


def test_failed_write_leaves_table_unchanged(table, rows):
    updates_df = rows((MONDAY, "a", 5), (TUESDAY, "a", 6))
    failing_expr = F.when(updates_df.amount == 6, F.raise_error("lost")).otherwise(
        updates_df.key
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            updates_df.withColumn("key", failing_expr), [MONDAY], balanced=True
        )
    assert values(table.read(), "amount") == [1, 2]


def test_next_writer_recovers_interrupted_commit_exactly_once(
    spark, table, rows, monkeypatch
):
    def truncate_partition_and_fail(*_):
        rows().drop("day").write.parquet(f"{table.path}/day={MONDAY}", mode="overwrite")
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_write", truncate_partition_and_fail)
    with pytest.raises(RuntimeError, match="stopped"):
        table.upsert(rows((MONDAY, "b", 3)), ["key"], progress=7)
    recovered_table = Table(spark, table.path, "day")
    assert values(recovered_table.read(), "amount") == [
        1,
        2,
        3,
    ] and recovered_table.has_reached(7)
    recovered_table.upsert(rows((MONDAY, "b", 4)), ["key"])
    assert values(Table(spark, table.path, "day").read(), "amount") == [1, 2, 4]


def test_replace_preserves_unrelated_files_in_table_directory(table, rows):
    Path(table.path, "_notes.txt").touch()
    table.replace(rows((MONDAY, "a", 5)))
    assert (
        values(table.read(), "amount") == [5]
        and Path(table.path, "_notes.txt").exists()
    )


def test_reader_sees_commits_from_another_writer(spark, table, rows):
    reader = Table(spark, table.path, "day")
    assert values(reader.read(), "amount") == [1, 2]
    for amount in (3, 4):
        table.append(rows((MONDAY, "a", amount)))
    assert values(reader.read(), "amount") == [1, 2, 3, 4]


def test_append_preserves_existing_files_for_streaming_readers(table, rows):
    files_before = set(table.read().inputFiles())
    for amount in range(10, 15):
        table.append(rows((MONDAY, "a", amount)))
    assert values(table.read([MONDAY]), "amount") == [1, 10, 11, 12, 13, 14]
    assert files_before < set(table.read().inputFiles())


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_checkpoint_dir(spark) == str(checkpoint_dir)
    entries_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3), "numbers").count() == 3
        assert len(set(checkpoint_dir.iterdir()) - entries_before) == 1
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_user_config_takes_precedence_over_temporary_settings(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_value = spark.conf.get(user_set_key)
    with configured(spark, {user_set_key: "99", unset_key: "7"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            user_value,
            "7",
        )
    assert spark.conf.get(unset_key) == "0"
