"""The popularity model: repeatable splits, logistic regression and its evaluation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_side(key: str | Column = "appid", train: float = 0.8, seed: int = 42):
    """'train' or 'test' from a seeded hash of ``key`` alone.

    The side depends only on the key and the seed, so reruns and other partitionings
    agree, every row of a key is on one side, and null keys share one side.  The hash
    is the first 32 bits of ``md5('<seed>:<key>')``, which any SQL engine can repeat.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), (F.col(key) if isinstance(key, str) else key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 10000
    return F.when(bucket < int(round(train * 10000)), F.lit("train")).otherwise(F.lit("test"))


def split(df: DataFrame, key: str = "appid", train: float = 0.8, seed: int = 42, out: str = "side"):
    """(train, test) DataFrames split by ``split_side``."""
    sided = df.withColumn(out, split_side(key, train, seed))
    return sided.where(F.col(out) == "train").drop(out), sided.where(F.col(out) == "test").drop(out)


def classifier(max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.8, features: str = "features", label: str = "label") -> LogisticRegression:
    """Binary elastic-net logistic regression with intercept.

    The penalty is ``reg * (l1_ratio * |w| + (1 - l1_ratio) / 2 * w^2)``.
    """
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
        elasticNetParam=l1_ratio, fitIntercept=True, threshold=0.5,
    )


def fit_classifier(train: DataFrame, max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.8, features: str = "features", label: str = "label") -> LogisticRegressionModel:
    return classifier(max_iter, reg, l1_ratio, features, label).fit(train)


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (of label 1, a double) and ``prediction`` (1.0 above 0.5)."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("rawPrediction")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: examples, correct, accuracy (null without examples)."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("int")
    return df.agg(F.count(F.lit(1)).alias("examples"), F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("examples").cast("double"))
    )


def majority_rate(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: examples, positives, majority_rate = share of the commoner label."""
    return df.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).withColumn(
        "majority_rate",
        F.try_divide(F.greatest("positives", F.col("examples") - F.col("positives")).cast("double"), F.col("examples").cast("double")),
    )
