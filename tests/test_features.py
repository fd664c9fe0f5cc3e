"""Feature encodings against SQL, plus hand-made boundary rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamelens.operators import features as FE
from gamelens.plans import features as P
from tests.conftest import assert_same_rows

CASES = [
    (P.tokenize_genres, P.TOKENIZE_GENRES_SQL),
    (P.explode_genres, P.EXPLODE_GENRES_SQL),
    (P.index_platforms, P.INDEX_PLATFORMS_SQL),
    (P.index_genres, P.INDEX_GENRES_SQL),
    (P.onehot_platforms, P.ONEHOT_PLATFORMS_SQL),
    (P.onehot_genres, P.ONEHOT_GENRES_SQL),
    (P.assemble_skip, P.ASSEMBLE_SKIP_SQL),
    (P.scale_playtime, P.SCALE_PLAYTIME_SQL),
    (P.assemble_keep, P.ASSEMBLE_KEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoding_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoding_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_tokenize_lowercases_and_drops_empty_tokens(spark):
    df = spark.createDataFrame([("A;;b C; d;",), ("",), (None,)], "genres string")
    got = [r.genre_tokens for r in FE.tokenize(df).collect()]
    assert got == [["a", "b c", " d"], [], None]


def test_index_and_one_hot_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    enc = FE.fit_one_hot(df, "v", "v_idx", "v_vec")
    got = {r.v: (r.v_idx, list(r.vec)) for r in enc.transform(df).select("v", "v_idx", FE.as_array("v_vec").alias("vec")).collect()}
    assert got == {"c": (0.0, [1.0, 0.0]), "a": (1.0, [0.0, 1.0]), "b": (2.0, [0.0, 0.0])}


def test_one_hot_with_empty_string_category(spark):
    df = spark.createDataFrame([("",), ("windows",), ("windows",)], "platforms string")
    enc = FE.fit_one_hot(df, "platforms", "i", "vec")
    got = sorted((r.platforms, list(r.v)) for r in enc.transform(df).select("platforms", FE.as_array("vec").alias("v")).collect())
    assert got == [("", [0.0]), ("windows", [1.0]), ("windows", [1.0])]


def test_one_hot_single_category_fails_clearly(spark):
    df = spark.createDataFrame([("windows",), ("windows",)], "platforms string")
    with pytest.raises(ValueError, match="at least 2 categories"):
        FE.fit_one_hot(df, "platforms", "i", "vec")


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (6,)], "x long")
    got = [round(r.s, 6) for r in FE.scaled_scalar(df, "x", "s").collect()]
    assert got == [0.46291, 0.92582, 1.38873, 2.77746]
    const = spark.createDataFrame([(5,), (5,)], "x long")
    assert [r.s for r in FE.scaled_scalar(const, "x", "s").collect()] == [0.0, 0.0]


def test_assemble_skip_and_keep(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    skip = FE.assembler(["a", "b"], "v", "skip").transform(df)
    assert skip.count() == 1
    keep = FE.assembler(["a", "b"], "v", "keep").transform(df).select(FE.as_array("v").alias("v")).collect()
    assert keep[0].v[0] == 1.0 and keep[0].v[1] != keep[0].v[1]


def test_feature_table_exports_28_text_columns(spark, small_dir):
    out = P.feature_table(spark, small_dir)
    assert len(out.columns) == 28
    assert out.columns[-5:] == ["platformsIndex", "platformsVec", "average_playtime_vec", "scaled_playtime", "rawFeatures"]
    assert out.where(F.col("average_playtime").isNull()).count() == 0
    assert out.count() > 0


def _vector(text):
    """Parse a dense '[1.0,2.0]' or sparse '(3,[1],[1.0])' vector string."""
    if text.startswith("["):
        return [float(x) for x in text.strip("[]").split(",") if x]
    size, rest = text[1:-1].split(",", 1)
    idx_part, val_part = rest.split("],[")
    out = [0.0] * int(size)
    idx = [int(x) for x in idx_part.strip("[").split(",") if x]
    vals = [float(x) for x in val_part.strip("]").split(",") if x]
    for i, v in zip(idx, vals):
        out[i] = v
    return out


def test_feature_table_slots_match_a_recomputation(spark, small_dir):
    import math

    from gamelens.operators import cleaning as C
    from gamelens.sources.tables import read_listings

    cleaned = C.clean_catalog(read_listings(spark, small_dir)).collect()
    freq = {}
    for r in cleaned:
        freq[r.platforms] = freq.get(r.platforms, 0) + 1
    order = sorted(freq, key=lambda p: (-freq[p], p))
    index = {p: i for i, p in enumerate(order)}
    plays = [r.average_playtime for r in cleaned if r.average_playtime is not None]
    mean = sum(plays) / len(plays)
    std = math.sqrt(sum((x - mean) ** 2 for x in plays) / (len(plays) - 1))
    by_key = {(r.appid, r.name): r for r in cleaned}

    out = P.feature_table(spark, small_dir).collect()
    assert len(out) == len(plays)
    for row in out:
        src = by_key[(int(row.appid), row.name)]
        i = index[src.platforms]
        assert float(row.platformsIndex) == float(i)
        onehot = [1.0 if j == i else 0.0 for j in range(len(order) - 1)]
        assert _vector(row.platformsVec) == onehot
        scaled = src.average_playtime / std if std else 0.0
        assert abs(_vector(row.scaled_playtime)[0] - scaled) < 1e-9
        raw = _vector(row.rawFeatures)
        total = src.positive_ratings + src.negative_ratings
        assert abs(raw[0] - scaled) < 1e-9 and raw[1] == src.price and raw[2] == total and raw[3:] == onehot


def test_scaling_without_playtimes(spark):
    from gamelens.operators.features import scaled_scalar
    from gamelens.plans.features import playtime_scale

    rows = lambda *x: spark.createDataFrame([(v,) for v in x], "average_playtime long")
    scale = lambda df: [r["s"] for r in scaled_scalar(df, "average_playtime", "s").collect()]
    assert scale(rows()) == scale(rows(None, None)) == []
    assert scale(rows(5)) == [0.0]
    assert playtime_scale(rows(None)) == playtime_scale(rows(4)) == 0.0
