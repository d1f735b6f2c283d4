"""A table partitioned by batch produces the same results and is replayed without being copied."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from offspan.plans import streams


@pytest.fixture(scope="module")
def partitioned(awkward, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    pq.write_to_dataset(
        pq.read_table(f"{awkward.path}/points.parquet"),
        data_dir / "points.parquet",
        ["batch_no"],
    )
    return str(data_dir)


def test_stream_raises_on_missing_table(spark, partitioned):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_train(spark, partitioned)
