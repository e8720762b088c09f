"""Event ingestion: loading exports, validating daily data and merging late-arriving events."""
