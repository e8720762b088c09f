"""Load raw JSON lines from the landing zone into the event table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import TIME_COL
from footfall.operators.grouping import union_by_name
from footfall.plans.ingest.log import LINE_COLUMNS, align_to_log_schema, log_table
from footfall.sources.inputs import input_path
from footfall.sources.schemas import EVENT_COLUMNS, to_ddl
from footfall.sources.scratch import Scratch
from footfall.sources.table import Table

logger = logging.getLogger(__name__)

STATUS_LOADED = "loaded"
LINE_KEY_COLS = tuple(LINE_COLUMNS)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "bigint": r"[0-9]{1,18}",
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and assign a `status`: loaded, malformed, bad_date or bad_time.

    Valid lines populate the event columns; rejected lines keep their `line_text` instead.
    """
    fields = F.col("fields")
    status = (
        F.when(fields.isNull(), "malformed")
        .when(_strict_cast(fields["event_date"], "date").isNull(), "bad_date")
        .when(_strict_cast(fields[TIME_COL], "bigint").isNull(), "bad_time")
        .otherwise(STATUS_LOADED)
    )
    is_valid = F.col("status") == STATUS_LOADED
    return (
        _parse_json_fields(lines)
        .withColumn("status", status)
        .select(
            *LINE_KEY_COLS,
            "status",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            *(
                F.when(is_valid, _strict_cast(fields[name], data_type)).alias(name)
                for name, data_type in EVENT_COLUMNS.items()
            ),
        )
    )


class LandingZone:
    """A data directory that exports are loaded into and that other jobs can use as input.

    `events` holds valid lines by day, and `quarantine` holds rejected lines with the reason. Both
    record each row's source line, so a repeated or resumed load only inserts missing rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._folder = spark, data_dir
        self.quarantine = Table(spark, input_path(data_dir, "quarantine"))

    @property
    def events(self) -> Table:
        """The event table, opened on access because its time buckets are only fixed on first write."""
        return log_table(self._spark, input_path(self._folder, "app_events"))

    def load(self, lines: DataFrame) -> None:
        is_valid = F.col("status") == STATUS_LOADED
        with Scratch(lines.sparkSession) as scratch:
            parsed = scratch.keep(parse_lines(lines), "parsed")
            logger.info(
                "lines by status: %s", dict(parsed.groupBy("status").count().collect())
            )
            valid_rows = parsed.where(is_valid).select(*LINE_KEY_COLS, *EVENT_COLUMNS)
            self.events.insert_missing(align_to_log_schema(valid_rows), LINE_KEY_COLS)
            rejected_rows = parsed.where(~is_valid).select(
                *LINE_KEY_COLS, "line_text", "status"
            )
            self.quarantine.insert_missing(rejected_rows, LINE_KEY_COLS)

    def outcomes(self) -> DataFrame:
        """Return every line processed so far with its status and, if valid, its event columns."""
        loaded_rows = self.events.read().where(F.isnotnull("line_id"))
        all_rows = union_by_name(
            loaded_rows.withColumn("status", F.lit(STATUS_LOADED)),
            self.quarantine.read(),
        )
        return all_rows.select("line_id", "status", *EVENT_COLUMNS)


def _parse_json_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`: the event columns as strings, or null unless the line is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    line is wrapped in an array where the next element must be the line's own checksum.
    """
    checksum = F.hash("line_text").cast("string")
    # The parser drops the sign of a timestamp written as -0, but preserves it for -0.0.
    line = F.regexp_replace("line_text", r'micros"\s*:\s*-0(?=[\s,}])', "$0.0")
    wrapped_json = F.concat(
        F.lit('{"sealed":['), line, F.lit(',{"checksum":'), checksum, F.lit("}]}")
    )
    fields_ddl = to_ddl(dict.fromkeys([*EVENT_COLUMNS, "checksum"], "string"))
    parsed = F.from_json(
        wrapped_json,
        f"sealed array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    elements = F.col("parsed.sealed")
    is_well_formed = (
        F.isnull("parsed.corrupt")
        & (F.array_size(elements) == 2)
        & (F.get(elements, 1)["checksum"] == checksum)
    )
    return lines.withColumn("parsed", parsed).withColumn(
        "fields", F.when(is_well_formed, F.get(elements, 0))
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it exactly matches that type's format."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
