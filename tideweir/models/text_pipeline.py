"""A ``pyspark.ml`` pipeline for binary text classification: logistic regression over hashed words.

Training is distributed, with one pass over the data per iteration, and scoring runs entirely in the JVM. Words are
hashed into `NUM_FEATURES` buckets, so the model size is independent of the number of examples.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, log2, when

from tideweir.session import cached

NUM_FEATURES = 1 << 17

_TEXT = "_text"
_SCORE = "_score"
_CHANCES = "_chances"


def fit_text_pipeline(
    examples: DataFrame,
    text_col: str,
    is_positive: Column,
    *,
    l2_penalty: float = 0.1,
    max_iter: int = 40,
) -> PipelineModel:
    """Fit the pipeline on all ``examples``. If either class is missing, the model predicts 0.5 for every text.

    Class weights are balanced, and duplicate counts are log-scaled so that one mass mailing cannot dominate
    the model. ``l2_penalty`` does not grow with the number of examples, so regularisation weakens on larger
    training sets. Null text is treated as empty.
    """
    grouped = examples.groupBy(
        coalesce(text_col, lit("")).alias(_TEXT), is_positive.cast("int").alias("label")
    )
    with cached(grouped.agg((1 + log2(count("*"))).alias("copies"))) as deduplicated:
        class_sizes = dict(deduplicated.groupBy("label").sum("copies").collect())
        if set(class_sizes) != {0, 1}:
            return PipelineModel(
                [SQLTransformer(statement=f"SELECT *, 0.5D AS {_SCORE} FROM __THIS__")]
            )
        stages = [
            RegexTokenizer(
                inputCol=_TEXT, outputCol="_words", pattern=r"[\p{L}\p{N}]+", gaps=False
            ),
            HashingTF(
                inputCol="_words",
                outputCol="_present",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="_present", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features",
                weightCol="weight",
                probabilityCol=_CHANCES,
                rawPredictionCol="_log_odds",
                predictionCol="_class",
                regParam=l2_penalty / sum(class_sizes.values()),
                standardization=False,
                maxIter=max_iter,
                tol=1e-4,
            ),
        ]
        class_size = when(col("label") == 1, class_sizes[1]).otherwise(class_sizes[0])
        return Pipeline(stages=stages).fit(
            deduplicated.withColumn("weight", col("copies") / class_size)
        )


def with_probability(
    df: DataFrame, text_col: str, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the probability of class 1 to a batch or streaming DataFrame. Null text is treated as empty."""
    scored = model.transform(df.withColumn(_TEXT, coalesce(text_col, lit(""))))
    score = (
        col(_SCORE) if _SCORE in scored.columns else vector_to_array(col(_CHANCES))[1]
    )
    return scored.select(*df.drop(output_col).columns, score.alias(output_col))
