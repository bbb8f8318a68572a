"""Logistic regression with a holdout split by individual, shared by the three classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double
from trackframe.sources.scratch import materialize

# Hold out a quarter of the individuals using an easily reproduced checksum of the id. Rows from the same bird are
# correlated, so a row-level split would leak information and overestimate performance.
HELD_OUT = (
    "aggregate(split(ind, ''), 0, (total, letter) -> total + ascii(letter)) % 4 = 0"
)

# A small ridge penalty keeps the fit unique and finite when the classes are separable.
RIDGE = 1e-3

# Round for reproducibility: less significant digits depend on task completion order.
DECIMALS = 7


@dataclass(frozen=True)
class Classification:
    """Rows with ``held_out`` and ``score``. The model and ROC AUC are each None unless their split has both classes."""

    scores: DataFrame
    model: PipelineModel | None
    report: dict


def classify(
    features_df: DataFrame, label_col: str, predictors: Sequence[str]
) -> Classification:
    """Train on the labelled rows of individuals that are not held out, and score every row."""
    df = materialize(
        derive(features_df, held_out=HELD_OUT, _label=f"double({label_col})")
    )
    counts = {
        (held_out, label): n
        for held_out, label, n in df.groupBy("held_out", label_col).count().collect()
    }
    n_training, n_held_out = (
        [counts.get((held_out, label), 0) for label in (False, True)]
        for held_out in (False, True)
    )
    report = {
        "training_rows": sum(n_training),
        "held_out_rows": sum(n_held_out),
        "held_out_auc": None,
    }

    model, scored_df = None, derive(df, score="0.5D")
    if all(n_training):
        stages = [
            VectorAssembler(inputCols=list(predictors), outputCol="features"),
            LogisticRegression(labelCol="_label", regParam=RIDGE),
        ]
        model = Pipeline(stages=stages).fit(
            df.filter("NOT held_out AND _label IS NOT NULL")
        )
        lr_model = model.stages[-1]
        intercept, *weights = (
            round(float(value), DECIMALS)
            for value in (lr_model.intercept, *lr_model.coefficients)
        )
        report["weights"] = dict(zip(predictors, weights, strict=True))
        # Equivalent to model.transform, but uses codegen and avoids sending the model to the executors.
        logit = " + ".join(
            [
                double(intercept),
                *(f"{double(w)} * {name}" for name, w in report["weights"].items()),
            ]
        )
        scored_df = derive(df, score=f"round(1 / (1 + exp(-({logit}))), {DECIMALS})")
    if all(n_held_out):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="_label"
        )
        report["held_out_auc"] = evaluator.evaluate(
            scored_df.filter("held_out AND _label IS NOT NULL")
        )
    passthrough_cols = [name for name in features_df.columns if name not in predictors]
    return Classification(
        scored_df.select(*passthrough_cols, "held_out", "score"), model, report
    )
