"""Popularity model: SQL where it can state the result, laws and a brute-force check."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelens.operators import model as MO
from gamelens.plans import model as P
from gamelens.sources.tables import read_listings
from tests.conftest import assert_same_rows

CASES = [
    (P.scale_features, P.SCALE_FEATURES_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.majority_baseline, P.MAJORITY_BASELINE_SQL),
    (P.accuracy, P.ACCURACY_SQL),
    (P.genre_popularity_rates, P.GENRE_POPULARITY_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_inputs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


def test_split_is_by_appid_and_near_80_percent(spark, mid_dir):
    sides = P.train_test_split(spark, mid_dir)
    per_app = sides.groupBy("appid").agg(F.countDistinct("side").alias("n"), F.first("side").alias("side"))
    assert per_app.where("n > 1").count() == 0
    share = per_app.where(F.col("appid").isNotNull()).agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) <= 0.01
    again = P.train_test_split(spark, mid_dir).repartition(5)
    assert sorted(again.collect(), key=repr) == sorted(sides.collect(), key=repr)


def test_predictions_follow_coefficients(spark, small_dir):
    coefs = {r.term: r.coefficient for r in P.logistic_fit(spark, small_dir).collect()}
    assert all(math.isfinite(v) for v in coefs.values())
    preds = P.logistic_predict(spark, small_dir).collect()
    assert preds
    for r in preds:
        assert 0 < r.probability < 1
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_probability_is_logistic_of_features(spark, small_dir):
    ex = P.examples_from(read_listings(spark, small_dir))
    features, model, data = P._fit(ex)
    scored = MO.predict(model, data.where("side = 'test'")).select(P.FE.as_array("features").alias("x"), "probability").collect()
    w = list(model.coefficients.toArray())
    for r in scored[:50]:
        z = model.intercept + sum(a * b for a, b in zip(w, r.x))
        assert abs(1 / (1 + math.exp(-z)) - r.probability) < 1e-9


def test_model_reports(spark, small_dir):
    m = P.popularity_model(spark, small_dir).first()
    assert 0 <= m.accuracy <= 1 and m.test_rows <= m.examples
    g = P.popularity_model_game_split(spark, small_dir).first()
    assert g.train_rows + g.test_rows == m.examples
    sweep = {r.reg: r for r in P.popularity_reg_sweep(spark, small_dir).collect()}
    assert set(sweep) == {0.3, 0.01}
    assert sweep[0.3].majority_rate == sweep[0.01].majority_rate
    assert sweep[0.01].accuracy >= sweep[0.01].majority_rate - 1e-9


def test_row_split_draws_examples_instead_of_games(spark, small_dir):
    by_game, by_row = (P.popularity_model(spark, small_dir, split_by=x).first() for x in ("game", "row"))
    assert by_row.examples == by_game.examples and by_row.test_rows != by_game.test_rows
    assert 0.15 < by_row.test_rows / by_row.examples < 0.25
    assert P.popularity_model(spark, small_dir, split_by="row").first() == by_row


def test_learning_beats_majority_on_a_separable_signal(spark):
    # Made-up examples where the genre alone decides the label.
    rows = [(i, "rpg" if i % 2 else "casual", 1.0 + i % 7, float(i % 5), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "appid long, genre string, price double, achievements double, label int")
    df = df.withColumn("side", MO.split_side("appid"))
    features = P.fit_features(df)
    data = features.transform(df)
    model = MO.fit_classifier(data.where("side = 'train'"), 10, 0.01, 0.8)
    n, acc, maj = P._test_scores(model, data)
    assert acc > maj


def test_unseen_genre_gets_an_all_zero_encoding(spark):
    train = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 1.0), ("b", 3.0, 2.0)], "genre string, price double, achievements double")
    test = spark.createDataFrame([("c", 1.0, 1.0), ("b", 1.0, 1.0), ("a", 1.0, 1.0)], "genre string, price double, achievements double")
    features = P.fit_features(train, "keep")
    got = {r.genre: list(r.v) for r in features.transform(test).select("genre", P.FE.as_array("genre_vec").alias("v")).collect()}
    assert got == {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 0.0]}
    assert features.slot_names() == ["a", "b", "price", "achievements"]


def test_saved_model_scores_every_priced_listing(spark, mid_dir):
    listings = read_listings(spark, mid_dir).where("achievements is not null and price is not null and not isnan(price)")
    scores = P.catalog_popularity_scores(spark, mid_dir, reg=0.0001).persist()
    assert scores.count() == P.genre_rows(listings).count()
    assert scores.where("probability < 0 or probability > 1 or prediction != if(probability > 0.5, 1, 0)").count() == 0
    assert scores.exceptAll(P.catalog_popularity_scores(spark, mid_dir, reg=0.0001)).count() == 0
    # Log-odds are linear in price and achievements, with the same slopes in every genre.
    rows = scores.select("genre", "price", "achievements", "probability").distinct().toPandas()
    genre = np.eye(rows.genre.nunique())[rows.genre.astype("category").cat.codes]
    terms = np.column_stack([genre, rows.price, rows.achievements])
    odds = np.log(rows.probability / (1 - rows.probability)).to_numpy()
    assert np.ptp(odds) > 0.01
    assert np.allclose(terms @ np.linalg.lstsq(terms, odds, rcond=None)[0], odds, atol=1e-6)


def test_a_genre_unknown_to_the_saved_model_has_no_slot(spark, tmp_path):
    # Made-up examples: games of genre a are popular, those of b and c are not.
    rows = [(g, float(i % 7), float(i % 5), int(g == "a"), "train") for i in range(60) for g in "aabbbc"]
    examples = spark.createDataFrame(rows, "genre string, price double, achievements double, label int, side string")
    features, model, _ = P._fit(examples, 0.01)
    P.scoring_pipeline(features, model).save(f"{tmp_path}/model")
    scored = P.PipelineModel.load(f"{tmp_path}/model").transform(examples.limit(1).select(F.explode(F.array(*map(F.lit, "abcx"))).alias("genre"), F.lit(1.0).alias("price"), F.lit(1.0).alias("achievements")))
    slots = {r.genre: r.v for r in scored.select("genre", P.FE.as_array("genre_vec").alias("v")).collect()}
    assert slots == {"b": [1.0, 0.0], "a": [0.0, 1.0], "c": [0.0, 0.0], "x": [0.0, 0.0]}


def test_row_split_draws_examples_and_not_games(spark, mid_dir):
    sides = P.example_row_split(spark, mid_dir)
    assert sides.exceptAll(P.example_row_split(spark, mid_dir).repartition(3)).count() == 0
    share = sides.agg(F.avg((F.col("side") == "train").cast("int"))).first()[0]
    assert abs(share - 0.8) < 0.02
    games = sides.groupBy("appid").agg(F.count_distinct("genre").alias("genres"), F.count("*").alias("n"), F.count_distinct("side").alias("sides"))
    assert abs(games.where("genres = 2 and n = 2").agg(F.avg(F.col("sides") - 1)).first()[0] - 0.32) < 0.05
