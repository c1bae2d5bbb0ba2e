import numpy as np
import pytest
from pyspark.sql.functions import col

from airskill.llm.trees import (
    collect_sample,
    fit_gradient_boosting,
    fit_calibration,
    fit_forest,
    sigmoid,
)
from tests.building import table
from tests.llm.corpora import values_by_doc_id


@pytest.mark.parametrize(
    ("fit", "boundary"), [(fit_forest, 0.5), (fit_gradient_boosting, 0.0)]
)
def test_ensemble_learns_feature_interaction_and_spark_scores_match_numpy(
    spark, fit, boundary
):
    features = np.random.default_rng(0).random((2300, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.7)
    ensemble = fit(features[300:], labels[300:].astype(float), n_trees=20, depth=5)
    scores = ensemble.score_sample(features[:300])
    assert ((scores > boundary) == labels[:300]).mean() > 0.93
    holdout_df = table(
        spark, "doc_id int, features array<double>", enumerate(features[:300].tolist())
    )
    assert values_by_doc_id(
        holdout_df.withColumn("score", ensemble.score(col("features"))), "score"
    ) == pytest.approx(scores)


def test_calibration_recovers_true_slope_and_intercept():
    random = np.random.default_rng(1)
    margins = random.normal(0, 4, 20_000)
    labels = random.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_collect_sample_limits_rows_and_requires_both_classes(spark):
    df = table(
        spark,
        "features array<double>, label boolean, draw int",
        [([1.0], n > 2, n) for n in range(9)],
    )
    assert collect_sample(df, 4)[1].tolist() == [0, 0, 0, 1]
    with pytest.raises(ValueError, match="both"):
        collect_sample(df, 3)
