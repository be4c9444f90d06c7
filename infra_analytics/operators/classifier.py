"""Learn which variable keys and descriptions mark secrets, and score unflagged variables.

Variables flagged sensitive are the positive examples and those explicitly not
flagged the negative ones. Words of the key (split at underscores, dashes and
other separators) and of the description are hashed into a sparse vector and a
multinomial Naive Bayes model is fitted with Spark MLlib, in one distributed
aggregation pass. Unflagged variables (sensitive false or null) are scored with
the probability that they hold a secret.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infra_analytics.operators.snapshots import distinct_variables

NUM_FEATURES = 1 << 18


def _features_text(df: DataFrame) -> DataFrame:
    key_words = F.regexp_replace(F.lower(F.col("key")), r"[^\p{L}\p{N}]+", " ")
    desc_words = F.concat_ws(" ", F.transform(
        F.split(F.lower(F.coalesce(F.col("description"), F.lit(""))), r"\s+"),
        lambda w: F.concat(F.lit("d_"), w)))
    return df.withColumn("_text", F.concat_ws(" ", key_words, desc_words))


def fit_secret_classifier(variables: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the tokenizer, hashing and Naive Bayes stages on labelled variables."""
    labelled = _features_text(distinct_variables(variables).filter(F.col("sensitive").isNotNull()))
    labelled = labelled.withColumn("label", F.col("sensitive").cast("double"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\s+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial", probabilityCol="_prob", rawPredictionCol="_raw",
                   predictionCol="_pred"),
    ])
    return pipeline.fit(labelled)


def score_variables(model: PipelineModel, variables: DataFrame) -> DataFrame:
    """Probability that each variable holds a secret, from a fitted model."""
    scored = model.transform(_features_text(variables))
    return scored.withColumn("score", vector_to_array("_prob")[1])


def sensitive_key_classifier(variables: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every unflagged variable: (var_id, org, workspace_id, key, score, likely_secret).

    Each half of the variables is scored by a model fitted on the other half, so no variable's own
    flag speaks for it.
    """
    # Only the columns the model and the output use; wide values are never read.
    v = distinct_variables(variables, ["org", "workspace_id", "key", "description", "sensitive"])
    half = F.pmod(F.xxhash64("var_id"), F.lit(2))
    unflagged = v.filter(~F.coalesce(F.col("sensitive"), F.lit(False)))
    first, second = (score_variables(fit_secret_classifier(v.filter(half != part)), unflagged.filter(half == part)) for part in (0, 1))
    scored = first.unionByName(second)
    return scored.select("var_id", "org", "workspace_id", "key", "score",
                         (F.col("score") >= threshold).alias("likely_secret"))
