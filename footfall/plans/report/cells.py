"""Grouping keys for the report, from the coarsest grain to a single cell."""

SEGMENT_KEY = ("event_date", "biz_type", "platform")
DIVISION_CELL_KEY = (*SEGMENT_KEY, "product_division")
CELL_KEY = (*DIVISION_CELL_KEY, "channel_group3")
