"""Reproducible model training with Spark MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.scratch import checkpoint

_CELLS_PER_PARTITION = 250_000
_MAX_PARTITIONS = 20_000
_NUM_HASHED_FEATURES = 1 << 12

# L2 regularisation strength. It does not scale with the training set, so it only matters for rare
# feature values.
_RIDGE_PENALTY = 2.0


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort by key so training does not depend on input partitioning or order."""
    return df.repartition(
        min(num_partitions, _MAX_PARTITIONS), *key_cols
    ).sortWithinPartitions(*key_cols)


def fit_and_score(
    scoring_df: DataFrame,
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a scorecard on `training_df` and add its predicted probability to `scoring_df` as `score`.

    The scorecard is a logistic regression of a boolean label on binned or categorical features.
    Rows with the same features and label are aggregated into one weighted row, so iteration cost
    does not grow with the loan book. Null is treated as its own category, and values unseen in
    training contribute nothing. Unless the training data contains both classes, every row gets the
    smoothed base rate.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = checkpoint(training_df.groupBy(*feature_cols, label).count())
    group_count, training_count, positive_count = weighted_df.selectExpr(
        "count(*)",
        "coalesce(sum(count), 0)",
        "coalesce(sum(if(label = 1, count, 0)), 0)",
    ).first()
    if positive_count in (0, training_count):
        return scoring_df.withColumn(
            "score", F.lit((positive_count + 1) / (training_count + 2))
        )

    regression = LogisticRegression(
        weightCol="count",
        regParam=_RIDGE_PENALTY / training_count,
        standardization=False,
        tol=1e-4,
    )
    repartitioned_df = repartition_deterministically(
        weighted_df, [*feature_cols, "label"], group_count // _CELLS_PER_PARTITION + 1
    )
    model = regression.fit(_hash_features(repartitioned_df, feature_cols))
    # Round off floating-point noise, which depends on task completion order.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(_hash_features(scoring_df, feature_cols)).select(
        *scoring_df.columns, probability.alias("score")
    )


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    categorical_cols = {
        f"_{feature}": F.expr(f"coalesce(string({feature}), 'unknown')")
        for feature in feature_cols
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(categorical_cols),
        outputCol="features",
    )
    return hasher.transform(df.withColumns(categorical_cols))
