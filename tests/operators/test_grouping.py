import pyarrow as pa

from offspan.operators.grouping import apply_per_key
from tests.support.compare import assert_rows_equal, collect_rows


def test_each_key_is_processed_once_even_if_null_or_split_across_batches(
    spark, settings
):
    def count_rows(key, batches):
        yield pa.record_batch(
            {"key": pa.repeat(key, 1), "count": [sum(map(len, batches))]}
        )

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 10 END AS key"
    )
    expected = df.groupBy("key").count()
    assert_rows_equal(
        collect_rows(apply_per_key(df, "key", count_rows, expected.schema)),
        collect_rows(expected),
    )
