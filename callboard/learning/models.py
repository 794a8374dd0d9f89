"""Train and apply binary classifiers. Persist a model with ``save`` and reload it with ``PipelineModel.load``."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 20


def fit_scorer(
    train_df: DataFrame,
    featurizer: Transformer,
    label_col: str,
    penalty: float,
    fallback: str = "0.5",
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from the output of ``featurizer``.

    If the training data has fewer than two classes, skip fitting and return a model that uses
    the SQL expression ``fallback`` as its score.
    """
    if not train_df.agg(F.min(label_col) != F.max(label_col)).first()[0]:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double({fallback}) AS score FROM __THIS__"
                )
            ]
        )
    # The features are binary indicators, so standardisation would under-regularise the rare ones.
    classifier = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=_MAX_ITERATIONS
    )
    return Pipeline(stages=[featurizer, classifier]).fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``score`` column between 0 and 1, using a model returned by :func:`fit_scorer`."""
    predictions_df = model.transform(df)
    score = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in predictions_df.columns
        else F.col("score")
    )
    return predictions_df.select(*df.columns, score.alias("score"))
