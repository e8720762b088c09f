from pyspark.sql import functions as F

from footfall.functions.columns import as_column, reused


@reused
def among(column, values):
    return as_column(column).isin(*values)


def test_expression_is_cached_for_identical_arguments(spark):
    assert among("id", (1, 2)) is among("id", (1, 2))
    assert among("id", (1, 2)) is not among("id", (1, 3))
    for session in (spark, spark.newSession()):
        assert session.range(5).where(among("id", (1, 2))).count() == 2


def test_column_and_list_arguments_bypass_cache(spark):
    values = [1]
    before_append = among("id", values=values)
    values.append(2)
    predicates = (
        before_append,
        among("id", values=values),
        among(F.col("id") % 2, (0,)),
    )
    assert spark.range(5).agg(*map(F.count_if, predicates)).first() == (1, 2, 3)
