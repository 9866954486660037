"""Fit a linear MLlib model on the full training set, with identical feature values for training and scoring."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRIOR_WEIGHT = 0.5
_MIN_PROBABILITY = 1e-6


def fit_linear(
    estimator: Estimator,
    train_df: DataFrame,
    numbers: Sequence[str],
    prior_labels: Sequence[int],
    categories: Sequence[str] = (),
) -> PipelineModel:
    """Fit a pipeline that predicts `label` from numeric (`numbers`) and categorical (`categories`) columns.

    Categories are one-hot encoded; unseen and null values contribute nothing. A pseudo-observation of weight 0.5
    is added for each prior label, so that fitting succeeds even if some or all labels are absent from the data.
    The optimizer makes several passes, so `train_df` should be cheap to scan.
    """
    observed_df = train_df.select(
        *numbers, *categories, F.col("label").cast("double"), F.lit(1.0).alias("weight")
    )
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in numbers],
        *[F.lit("").alias(name) for name in categories],
        F.explode(F.lit([float(label) for label in prior_labels])).alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    stages = []
    for name in categories:
        # Add a prefix because MLlib names one-hot features after their values and rejects empty names.
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, '=' || {name} AS {name}_named FROM __THIS__"
            )
        )
        stages.append(
            StringIndexer(
                inputCol=f"{name}_named", outputCol=f"{name}_no", handleInvalid="keep"
            )
        )
        stages.append(OneHotEncoder(inputCol=f"{name}_no", outputCol=f"{name}_flags"))
    input_cols = [*numbers, *(f"{name}_flags" for name in categories)]
    stages += [
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        estimator.copy({estimator.weightCol: "weight"}),
    ]
    return Pipeline(stages=stages).fit(observed_df.unionByName(prior_df))


def probability_of(label: int, labels: int) -> Column:
    """Return the probability of `label`, smoothed away from 0 and 1 while the `labels` classes still sum to 1."""
    return (
        _MIN_PROBABILITY
        + (1 - labels * _MIN_PROBABILITY) * vector_to_array("probability")[label]
    )
