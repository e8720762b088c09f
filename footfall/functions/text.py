"""String predicates and helpers for parsing the app's comma-separated item lists."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column, coalesce_zero


def build_token_pattern(tokens: Iterable[str]) -> str:
    """Build a regex that matches any one of the tokens literally."""
    return "(?:" + "|".join(map(re.escape, tokens)) + ")"


def contains_in_order(text: Column, *patterns: str) -> Column:
    """Check whether the patterns occur in order, with any text between them.

    Atomic groups commit each pattern to its first match. The equivalent LIKE would backtrack
    through every combination of matches, so a few long strings could stall a whole stage.
    """
    return text.rlike("(?s)^" + "".join(f"(?>.*?{pattern})" for pattern in patterns))


def is_filled(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty."""
    return coalesce_zero(F.octet_length(text)) > 0


def list_elements(items: ColumnOrName) -> Column:
    """Split a comma-separated list, keeping empty elements. Null yields an empty array."""
    return F.coalesce(F.split(items, ","), F.array())


def split_list_items(items: ColumnOrName) -> Column:
    """Split a comma-separated list, dropping empty elements. Whitespace is not trimmed."""
    return F.array_remove(F.split(items, ","), "")


def list_length(items: ColumnOrName) -> Column:
    """Count the elements that `list_elements` would return, without splitting the string."""
    text = as_column(items)
    return coalesce_zero(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    )
