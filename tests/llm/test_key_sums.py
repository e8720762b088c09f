from random import Random

import pytest

from footfall.llm.key_sums import sum_key_weights
from footfall.session import configured


@pytest.mark.parametrize("known, per_shard", [(0, 10), (5, 1), (150, 10), (150, 1000)])
def test_sums_do_not_depend_on_shards_or_batches(spark, known, per_shard):
    rng = Random(1)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    weights = {key: rng.uniform(-3, 3) for key in keys[:known]}
    rows = [(n << 33, rng.choices(keys, k=n % 7 * 20)) for n in range(60)] + [
        (-1, None)
    ]
    keys_df = spark.createDataFrame(rows, "row bigint, keys array<bigint>")
    weights_df = spark.createDataFrame(
        list(weights.items()), "key bigint, weight double"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = sum_key_weights(keys_df, weights_df, per_shard).collect()
    expected = {
        row_id: sum(weights.get(key, 0) for key in row_keys)
        for row_id, row_keys in rows
        if row_keys
    }
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, rel=1e-9
    )
