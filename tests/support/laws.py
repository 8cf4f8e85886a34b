"""Property checks for results that are specified by invariants rather than exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from marquee.plans.signals.sql import LISTED_REVIEW_MEANS_SQL
from tests.support.compare import index_by_key, run_sql


def assert_principal_components(df: DataFrame, data_dir: str) -> None:
    """Assert that `review_pca` has the properties of a PCA projection.

    Components must be centred and uncorrelated, with variances equal to the leading eigenvalues.
    Identical input vectors must have identical projections.
    """
    means = index_by_key(
        run_sql(LISTED_REVIEW_MEANS_SQL, data_dir), "row_id", "review_mean"
    )
    projections = index_by_key(df, "row_id", "review_pca")
    assert projections.keys() == means.keys()
    components = np.array([projections[row_id] for row_id in means])
    eigenvalues = np.linalg.eigvalsh(np.cov(np.array(list(means.values())).T))[::-1]
    assert components.mean(axis=0) == pytest.approx(np.zeros(32), abs=1e-10)
    assert np.cov(components.T) == pytest.approx(np.diag(eigenvalues[:32]), abs=1e-10)
    assert len({(tuple(means[key]), tuple(projections[key])) for key in means}) == len(
        set(map(tuple, means.values()))
    )


def area_under_roc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC as the probability that a random hit scores higher than a random flop, counting ties as 0.5."""
    hits, flops = (
        predictions.hit_probability[predictions.success_class == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(hits[:, None] - flops).mean() + 1) / 2
