"""The popularity model: examples, features, training, scoring and evaluation.

An example is a complete listing (no null or NaN anywhere) paired with one of its
lower-case genre tokens, labelled popular when it has over ten positive ratings per
negative one.  Features are the genre one-hot (k-1 slots), price and achievements,
each divided by its sample deviation.  Examples are split by a seeded hash of the
appid, so every example of a game lands on the same side.

Jobs that fit and then evaluate cache the examples once: the feature statistics
(one aggregation), the classifier fit and the scoring all reread them.
"""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, SQLTransformer, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import cleaning as C
from gamelens.operators import features as FE
from gamelens.operators import measures as M
from gamelens.operators import model as MO
from gamelens.plans.features import genre_rows
from gamelens.schema import LISTING_COLUMNS
from gamelens.sources.tables import read_listings
from gamelens.workspace import job_folder

FEATURES = "features"
REG = 0.3
#: At the strength above nearly all games score alike.
SCORING_REG = 0.01
L1_RATIO = 0.8
MAX_ITER = 10


def examples_from(listings: DataFrame) -> DataFrame:
    """appid, name, genre, price, achievements (doubles), label, side."""
    complete = C.drop_missing(listings.select(*LISTING_COLUMNS))
    labelled = M.with_popularity_label(complete).withColumn("side", MO.split_side("appid"))
    rows = FE.explode_tags(FE.tokenize(labelled, "genres", "genre_tokens"), "genre_tokens", "genre")
    rows = M.to_double(rows, ["price", "achievements"])
    return rows.select("appid", "name", "genre", "price", "achievements", "label", "side")


def split_by_row(ex: DataFrame) -> DataFrame:
    """Examples with a side drawn for every distinct one, whatever game it belongs to."""
    return ex.withColumn("side", MO.split_side(F.to_json(F.struct(*[c for c in ex.columns if c != "side"]))))


class FittedFeatures:
    """Fitted genre encoder, assembler and scaler; ``transform`` adds ``features``."""

    def __init__(self, one_hot: FE.FittedOneHot, assembler, scaler_model: ElementwiseProduct, keep_unseen: bool):
        self.one_hot = one_hot
        self.assembler = assembler
        self.scaler_model = scaler_model
        self.keep_unseen = keep_unseen

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scaler_model.transform(self.assembler.transform(self.one_hot.transform(df)))

    def slot_names(self) -> list[str]:
        """The encoded genres (k-1, or k when unseen genres are kept), then price, achievements."""
        labels = self.one_hot.labels
        genres = labels if self.keep_unseen else labels[: len(labels) - 1]
        return genres + ["price", "achievements"]


def _deviation(value) -> float:
    return float(value) if value is not None and value == value else 0.0


def fit_features(examples: DataFrame, handle_invalid: str = "error") -> FittedFeatures:
    """Fit the genre one-hot and the per-slot scaling on ``examples`` in one pass.

    A ``rollup`` over genre gives each genre's count and, in its total row, the sample
    deviations of price and achievements.  A one-hot slot's deviation follows from
    counts alone: sqrt(c (n - c) / (n (n - 1))).  Each slot is then multiplied by one
    over its deviation (0 when the deviation is 0), which is what a scaler without
    centring computes, without a second pass over the examples.  Only one row per
    genre reaches the driver.
    """
    stats = examples.rollup("genre").agg(
        F.grouping_id().alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("price").alias("sd_price"),
        F.stddev_samp("achievements").alias("sd_achievements"),
    ).collect()
    whole = next(r for r in stats if r["total"] == 1)
    counts = {r["genre"]: r["n"] for r in stats if r["total"] == 0}
    labels = sorted(counts, key=lambda g: (-counts[g], g))
    keep_unseen = handle_invalid == "keep"
    one_hot = FE.one_hot_from_labels(examples, "genre", "genre_index", "genre_vec", labels, handle_invalid)
    n = whole["n"]
    slots = labels if keep_unseen else labels[: len(labels) - 1]
    deviations = [math.sqrt(counts[g] * (n - counts[g]) / (n * (n - 1))) if n > 1 else 0.0 for g in slots]
    deviations += [_deviation(whole["sd_price"]), _deviation(whole["sd_achievements"])]
    scale = Vectors.dense([1.0 / d if d > 0 else 0.0 for d in deviations])
    asm = FE.assembler(["genre_vec", "price", "achievements"], "raw_features", "skip")
    scaler = ElementwiseProduct(scalingVec=scale, inputCol="raw_features", outputCol=FEATURES)
    return FittedFeatures(one_hot, asm, scaler, keep_unseen)


def _cached_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples_from(read_listings(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's scaled feature vector as an array of k+1 doubles."""
    ex = examples_from(read_listings(spark, data_dir))
    model = fit_features(ex)
    return model.transform(ex).select("appid", "name", "genre", FE.as_array(FEATURES).alias("features"))


_EXAMPLES_SQL = """
SELECT l.appid, l.name, t.genre, CAST(l.price AS DOUBLE) AS price, CAST(l.achievements AS DOUBLE) AS achievements,
       CAST(coalesce(CAST(l.positive_ratings AS DOUBLE) / NULLIF(l.negative_ratings, 0) > 10, false) AS INTEGER) AS label,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '42', CAST(l.appid AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS side
FROM (SELECT * FROM listings WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)) l,
     unnest(list_filter(string_split(lower(l.genres), ';'), lambda x: x <> '')) AS t(genre)
"""

SCALE_FEATURES_SQL = f"""
WITH ex AS ({_EXAMPLES_SQL}),
idx AS (SELECT genre, count(*) AS c, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS i FROM ex GROUP BY genre),
n AS (SELECT count(*) AS n, stddev_samp(price) AS sp, stddev_samp(achievements) AS sa FROM ex),
k AS (SELECT count(*) AS k FROM idx),
sd AS (SELECT genre, i, sqrt(c * (n.n - c) / (n.n * (n.n - 1.0))) AS s FROM idx CROSS JOIN n)
SELECT ex.appid, ex.name, ex.genre,
       list_concat(
         list_transform(range(k.k - 1), lambda j: CAST(CASE WHEN j = sd.i AND sd.s > 0 THEN 1.0 / sd.s ELSE 0 END AS DOUBLE)),
         [CASE WHEN n.sp > 0 THEN ex.price / n.sp ELSE CAST(0 AS DOUBLE) END,
          CASE WHEN n.sa > 0 THEN ex.achievements / n.sa ELSE CAST(0 AS DOUBLE) END]) AS features
FROM ex JOIN sd ON ex.genre = sd.genre CROSS JOIN k CROSS JOIN n
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's side, 'train' (about 80%) or 'test', from a seeded appid hash."""
    return read_listings(spark, data_dir).select("appid", "name", MO.split_side("appid").alias("side"))


TRAIN_TEST_SPLIT_SQL = """
SELECT appid, name,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '42', CAST(appid AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS side
FROM listings
"""


def _fit(ex: DataFrame, reg: float = REG, features_on: str = "all"):
    """Fit features (on all examples or on training ones) and the classifier on train."""
    fit_on = ex if features_on == "all" else ex.where(F.col("side") == "train")
    handle = "error" if features_on == "all" else "keep"
    features = fit_features(fit_on, handle)
    data = features.transform(ex)
    train = data.where(F.col("side") == "train")
    model = MO.fit_classifier(train, MAX_ITER, reg, L1_RATIO, FEATURES)
    return features, model, data


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the popularity model, one row per term."""
    ex = _cached_examples(spark, data_dir)
    try:
        features, model, _ = _fit(ex)
        names = features.slot_names()
        coefs = [float(x) for x in model.coefficients.toArray()]
        rows = [("intercept", float(model.intercept))] + list(zip(names, coefs))
    finally:
        ex.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test examples scored by the fitted model: probability of label 1 and prediction."""
    ex = examples_from(read_listings(spark, data_dir))
    _, model, data = _fit(ex)
    test = data.where(F.col("side") == "test")
    return MO.predict(model, test).select("appid", "genre", "label", "probability", "prediction")


def example_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's side when examples, not games, are split: the games of the test share are then partly known."""
    return split_by_row(examples_from(read_listings(spark, data_dir))).select("appid", "genre", "label", "side")


def scoring_pipeline(features: FittedFeatures, model) -> PipelineModel:
    """The whole model, genre coding and scaling included, as one that can be saved.

    A genre that the fit did not know is coded like the last known one, with all slots 0.
    """
    one_hot = features.one_hot
    last = one_hot.num_values - 1
    index = StringIndexerModel.from_labels(one_hot.labels, inputCol="genre", outputCol="genre_number", handleInvalid="keep")
    known = SQLTransformer(statement=f"SELECT *, least(genre_number, {last}D) AS {one_hot.index_col} FROM __THIS__")
    return PipelineModel([index, known, one_hot.encoder_model, features.assembler, features.scaler_model, model])


def catalog_popularity_scores(spark: SparkSession, data_dir: str, reg: float = SCORING_REG) -> DataFrame:
    """Every listing with a price and achievements, scored for each of its genres by a saved model."""
    listings = read_listings(spark, data_dir)
    ex = examples_from(listings).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{job_folder(spark, 'catalog_popularity_scores', data_dir)}/{uuid.uuid4().hex}"
    try:
        features, model, _ = _fit(ex, reg)
        scoring_pipeline(features, model).save(path)
    finally:
        ex.unpersist()
    rows = genre_rows(listings.where("achievements is not null and price is not null and not isnan(price)"), keep=("appid", "price", "achievements"))
    scored = MO.predict(PipelineModel.load(path), rows)
    return scored.select("appid", "genre", "price", "achievements", "probability", "prediction")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the commoner label among all examples."""
    return MO.majority_rate(examples_from(read_listings(spark, data_dir)))


MAJORITY_BASELINE_SQL = f"""
WITH ex AS ({_EXAMPLES_SQL})
SELECT count(*) AS examples, count(*) FILTER (WHERE label = 1) AS positives,
       CAST(greatest(count(*) FILTER (WHERE label = 1), count(*) - count(*) FILTER (WHERE label = 1)) AS DOUBLE)
         / NULLIF(count(*), 0) AS majority_rate
FROM ex
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a stand-in rule (popular when it has 1000+ positive ratings)."""
    rated = read_listings(spark, data_dir).where(
        F.col("positive_ratings").isNotNull() & F.col("negative_ratings").isNotNull()
    )
    scored = M.with_popularity_label(rated).withColumn(
        "prediction", F.when(F.col("positive_ratings") >= 1000, 1).otherwise(0)
    )
    return MO.accuracy(scored)


ACCURACY_SQL = """
WITH s AS (
  SELECT CAST(coalesce(CAST(positive_ratings AS DOUBLE) / NULLIF(negative_ratings, 0) > 10, false) AS INTEGER) AS label,
         CASE WHEN positive_ratings >= 1000 THEN 1 ELSE 0 END AS prediction
  FROM listings WHERE positive_ratings IS NOT NULL AND negative_ratings IS NOT NULL)
SELECT count(*) AS examples, count(*) FILTER (WHERE label = prediction) AS correct,
       CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / NULLIF(count(*), 0) AS accuracy
FROM s
"""


def _test_scores(model, data: DataFrame) -> tuple[int, float | None, float | None]:
    """(test rows, accuracy, majority rate among test rows) in one aggregation."""
    scored = MO.predict(model, data.where(F.col("side") == "test"))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("hit"),
        F.count_if(F.col("label") == 1).alias("pos"),
    ).first()
    n, hit, pos = row["n"], row["hit"], row["pos"]
    if not n:
        return 0, None, None
    return n, hit / n, max(pos, n - pos) / n


def popularity_model(spark: SparkSession, data_dir: str, split_by: str = "game") -> DataFrame:
    """Train on the training share, score the test share, report accuracy and majority rate.

    ``split_by`` is "game", which keeps all examples of a game on one side, or "row", which
    draws every distinct example for itself.
    """
    if split_by not in ("game", "row"):
        raise ValueError(f"split_by must be 'game' or 'row', not {split_by!r}")
    ex = examples_from(read_listings(spark, data_dir))
    if split_by == "row":
        ex = split_by_row(ex)
    ex = ex.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = ex.count()
        _, model, data = _fit(ex)
        n, acc, maj = _test_scores(model, data)
    finally:
        ex.unpersist()
    return spark.createDataFrame(
        [(total, n, acc, maj)], "examples bigint, test_rows bigint, accuracy double, majority_rate double"
    )


def popularity_reg_sweep(spark: SparkSession, data_dir: str, regs=(0.3, 0.01)) -> DataFrame:
    """Test accuracy at each regularisation strength beside the test majority rate."""
    ex = _cached_examples(spark, data_dir)
    rows = []
    try:
        features = fit_features(ex)
        data = features.transform(ex).persist(StorageLevel.MEMORY_AND_DISK)
        train = data.where(F.col("side") == "train")
        for reg in regs:
            model = MO.fit_classifier(train, MAX_ITER, reg, L1_RATIO, FEATURES)
            _, acc, maj = _test_scores(model, data)
            rows.append((float(reg), acc, maj))
        data.unpersist()
    finally:
        ex.unpersist()
    return spark.createDataFrame(rows, "reg double, accuracy double, majority_rate double")


def popularity_model_game_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split games first, fit encoders, scaler and classifier on training games only."""
    ex = _cached_examples(spark, data_dir)
    try:
        _, model, data = _fit(ex, features_on="train")
        train_rows = ex.where(F.col("side") == "train").count()
        n, acc, maj = _test_scores(model, data)
    finally:
        ex.unpersist()
    return spark.createDataFrame(
        [(train_rows, n, acc, maj)], "train_rows bigint, test_rows bigint, accuracy double, majority_rate double"
    )


def genre_popularity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of popular listings within each lower-case genre."""
    listings = read_listings(spark, data_dir).select("genres", "positive_ratings", "negative_ratings")
    rows = FE.explode_tags(FE.tokenize(M.with_popularity_label(listings), "genres", "genre_tokens"), "genre_tokens", "genre")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("examples"), F.count_if(F.col("label") == 1).alias("popular")
    ).withColumn("popular_share", F.col("popular") / F.col("examples"))


GENRE_POPULARITY_RATES_SQL = """
WITH g AS (
  SELECT t.genre,
         CAST(coalesce(CAST(positive_ratings AS DOUBLE) / NULLIF(negative_ratings, 0) > 10, false) AS INTEGER) AS label
  FROM listings, unnest(list_filter(string_split(lower(genres), ';'), lambda x: x <> '')) AS t(genre))
SELECT genre, count(*) AS examples, count(*) FILTER (WHERE label = 1) AS popular,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS popular_share
FROM g GROUP BY genre
"""
