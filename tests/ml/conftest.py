import numpy as np
import pyarrow as pa
import pytest

from tractwise.ml.slots import assemble_slots


@pytest.fixture(scope="session")
def labelled(spark):
    """Return a factory for DataFrames of ``id``, ``fold``, ``label`` and ``slots`` from arrays."""

    def build_labelled_df(
        x: np.ndarray, y: np.ndarray, folds: np.ndarray | None = None
    ):
        columns = {f"x{i}": x[:, i] for i in range(x.shape[1])}
        fold_ids = np.zeros(len(y)) if folds is None else folds
        table = pa.table(
            {
                "id": range(len(y)),
                "fold": fold_ids.astype("int32"),
                "label": y,
                **columns,
            }
        )
        return assemble_slots(spark.createDataFrame(table), list(columns))

    return build_labelled_df


@pytest.fixture(scope="session")
def predict():
    """Return a function that collects a model's predictions ordered by ``id``."""

    def collect_predictions(model, df) -> np.ndarray:
        predictions = model.transform(df).select("id", "prediction").toArrow()
        return predictions.sort_by("id")["prediction"].to_numpy()

    return collect_predictions
