"""Train a risk classifier on earlier weeks and evaluate it on a holdout of the latest weeks.

Each example has `conversation_id`, `week_start`, a boolean `label` (null if unknown), and `traits`: feature tokens
such as `agent=7` or `tag=Billing`. The model is a logistic regression. Feature hashing covers every token without
a vocabulary, and L2 regularization limits the influence of rare ones.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    transform,
    try_divide,
)

from deskpulse.functions.columns import ColumnLike, as_column, coalesce_zero
from deskpulse.shared_folder import materialize
from deskpulse.sources.warehouse import Warehouse

HELD_OUT_WEEKS = 4
DEFAULT_RISK = 0.5

HASH_BUCKETS = 1 << 18

# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 5

# Floating-point sums vary slightly with task completion order. Rounding keeps scores reproducible.
RISK_DIGITS = 5


def traits(**features: ColumnLike) -> Column:
    """Build the feature token array: one token per feature, including nulls, and one per tag in `tag_names`."""
    feature_tokens = [
        concat_ws("=", lit(name), as_column(value).cast("string"))
        for name, value in features.items()
    ]
    tag_tokens = transform("tag_names", lambda name: concat(lit("tag="), name))
    return concat(array(*feature_tokens), tag_tokens).alias("traits")


def fit(train_df: DataFrame, num_examples: int) -> PipelineModel:
    """Fit the feature hashing and logistic regression pipeline. `num_examples` is the row count of `train_df`."""
    vectorizer = HashingTF(
        inputCol="traits", outputCol="features", binary=True, numFeatures=HASH_BUCKETS
    )
    regression = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / num_examples,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(
        train_df.withColumn("label", col("label").cast("double"))
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of the positive class."""
    risk = F.round(vector_to_array(col("probability"))[1], RISK_DIGITS)
    return model.transform(examples).select(*examples.columns, risk.alias("risk"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the labelled examples.

    The unpartitioned window runs over distinct risk scores, whose cardinality is bounded by rounding.
    """
    positives = col("yes")
    negatives = col("no")
    risk = col("risk")
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        predictions.filter(col("label").isNotNull())
        .groupBy("risk")
        .agg(count_if("label").alias("yes"), count_if(~col("label")).alias("no"))
        .withColumn(
            "no_below", F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
        )
        .agg(
            coalesce_zero(F.sum(positives + negatives)).alias("examples"),
            coalesce_zero(F.sum(positives)).alias("true_labels"),
            try_divide(F.sum(positives * col("no_below")), num_pairs).alias("roc_auc"),
            try_divide(
                F.sum(positives * (1 - risk) ** 2 + negatives * risk**2),
                F.sum(positives + negatives),
            ).alias("brier_score"),
        )
    )


def train_and_test(
    examples: DataFrame,
    warehouse: Warehouse,
    name: str,
    held_out_weeks: int = HELD_OUT_WEEKS,
) -> DataFrame:
    """Train on all but the latest `held_out_weeks` calendar weeks, and return the held-out examples with their `risk`.

    Writes `<name>_model`, `<name>_scores` and `<name>_quality`. Scoring uses the saved model. Unless the training
    set contains both classes, no new model is trained and every risk is `DEFAULT_RISK`.
    """
    examples = materialize(examples)
    latest_week = examples.agg(F.max("week_start")).first()[0]
    is_held_out = datediff(lit(latest_week), "week_start") < 7 * held_out_weeks
    train_df = examples.filter(~is_held_out & col("label").isNotNull())
    test_df = examples.filter(is_held_out)

    num_examples, num_positives = train_df.agg(count("*"), count_if("label")).first()
    if 0 < num_positives < num_examples:
        model_path = warehouse.path(f"{name}_model")
        fit(train_df, num_examples).write().overwrite().save(model_path)
        predictions = score(PipelineModel.load(model_path), test_df)
    else:
        predictions = test_df.withColumn("risk", lit(DEFAULT_RISK))

    scores = warehouse.replace(
        f"{name}_scores",
        predictions.select("conversation_id", "week_start", "label", "risk"),
    )
    warehouse.replace(f"{name}_quality", evaluate_predictions(scores))
    return scores
