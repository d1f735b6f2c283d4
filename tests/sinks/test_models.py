import pytest

from offspan import (
    Dense,
    Deterministic,
    MissingModelError,
    Model,
    Shape,
    fit,
    load_model,
    save_model,
    storage,
)
from offspan.sources.sketches import load_sketch
from tests.support.worked_example import MONITORED_VECTORS, create_features_df


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        create_features_df(spark, MONITORED_VECTORS), Dense(5), rule=Deterministic()
    )


def test_model_round_trips_exactly(spark, model, out):
    save_model(spark, Model.untrained(model.shape), out)
    assert not load_model(spark, out).model.is_trained

    save_model(spark, model, out, threshold=0.25)
    loaded, metadata = load_model(spark, out)
    assert (loaded.basis == model.basis).all() and (loaded.sketch == model.sketch).all()
    assert (loaded.shape, loaded.n_rows, loaded.n_updates, metadata) == (
        model.shape,
        6,
        1,
        {"threshold": 0.25},
    )


def test_saved_model_is_readable_as_sketch_table(spark, model, out):
    save_model(spark, model, out)
    loaded = load_sketch(spark.read.parquet(out), model.shape)
    assert (loaded.basis == model.basis).all() and (loaded.sketch == model.sketch).all()
    with pytest.raises(ValueError, match="no direction of width 6"):
        load_sketch(spark.read.parquet(out), Shape.for_width(6))


@pytest.mark.parametrize("name", ["sketch.parquet", "_model.json"])
def test_load_model_rejects_truncated_file(spark, model, out, name):
    save_model(spark, model, out)
    storage.write_bytes(
        spark, f"{out}/{name}", storage.read_bytes(spark, f"{out}/{name}")[:40]
    )
    with pytest.raises(MissingModelError):
        load_model(spark, out)
