"""Parsing of order amounts, which the app logs as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, reused

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


@reused
def amount_of(value: ColumnOrName) -> Column:
    """Parse a string such as `1,234.5` or `15e2` as a bigint, rounding half away from zero.

    Returns null if the string is not numeric or the result exceeds 15 digits. The value is cast to
    decimal to avoid floating-point error; the double only screens out extreme exponents first.
    """
    text = F.trim(F.replace(value, F.lit(",")))
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 0.1, 0)
        .when(magnitude < 1e16, text.try_cast("decimal(15, 0)").cast("bigint"))
    )
