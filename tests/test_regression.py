"""Logistic regression converges to Spark ML's optimum in few iterations, even with nearly collinear features."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr

from funnelmill.learning import classifiers, regression
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("classes", [2, 4])
def test_converges_to_spark_ml_optimum_in_few_iterations(spark, classes):
    rng, rows = Random(5), []
    for row_id in range(2000):
        feature = rng.randrange(4)
        correlated_feature = feature if rng.random() < 0.98 else rng.randrange(4)
        label = (feature if rng.random() < 0.5 else rng.randrange(4)) % classes
        rows.append(
            (
                row_id,
                (
                    [feature, 4 + correlated_feature, 8 + rng.randrange(12)]
                    if row_id
                    else []
                ),
                label,
            )
        )
    train_df = make_df(spark, "id int, slots array<int>, label int", rows).coalesce(1)
    model = regression.fit(
        train_df,
        20,
        classifiers.REGULARIZATION_STRENGTH,
        classifiers.TOLERANCE,
        max_iterations=20,
    )

    dense_features = expr(
        "transform(sequence(0, 19), slot -> double(array_contains(slots, slot)))"
    )
    features_df = train_df.withColumn("features", array_to_vector(dense_features))
    spark_lr = LogisticRegression(
        regParam=classifiers.REGULARIZATION_STRENGTH / len(rows),
        standardization=False,
        tol=1e-9,
        maxIter=500,
    )
    expected_df = (
        spark_lr.fit(features_df)
        .transform(features_df)
        .select("id", vector_to_array(col("probability")))
    )
    actual_df = model.predict(train_df).select("id", "chances")
    assert np.allclose(
        [row[1] for row in collect_sorted_rows(actual_df)],
        [row[1] for row in collect_sorted_rows(expected_df)],
        atol=1e-5,
    )


def test_repeated_long_documents_do_not_slow_convergence_of_shared_tokens(
    spark, monkeypatch
):
    rng = Random(7)
    positive_rates = [rng.random() for _ in range(1500)]
    documents = [rng.sample(range(1500), length) for length in (80, 150, 300, 600)]
    rows = [
        ([token], int(rng.random() < positive_rates[token]))
        for token in rng.choices(range(1500), k=6000)
    ]
    rows += [(document, rng.randrange(2)) for document in documents for _ in range(50)]
    train_df = make_df(spark, "slots array<int>, label int", rows).coalesce(1)
    model = regression.fit(
        train_df,
        1500,
        classifiers.REGULARIZATION_STRENGTH,
        classifiers.TOLERANCE,
        max_iterations=20,
    )

    monkeypatch.setattr(regression, "COMMON_SLOTS", 1501)
    monkeypatch.setattr(regression, "LONG_EXAMPLE_SLOTS", 1501)
    all_pairs_model = regression.fit(
        train_df,
        1500,
        classifiers.REGULARIZATION_STRENGTH,
        classifiers.TOLERANCE,
        max_iterations=20,
    )
    assert np.allclose(model.weights, all_pairs_model.weights, atol=1e-5)
