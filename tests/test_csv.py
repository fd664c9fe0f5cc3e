"""CSV ingestion, quarantine, export round trips and text conversion."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.plans import csv as P
from gamelens.sources import csv_lines as L
from gamelens.sources.csv import read_catalog_csv, write_csv
from gamelens.sources.tables import read_csv_lines, read_listings
from gamelens.sources.versions import VersionedTable
from tests.conftest import assert_same_rows

CASES = [
    (P.csv_reject_counts, P.CSV_REJECT_COUNTS_SQL),
    (P.catalog_csv_ingest, P.CATALOG_CSV_INGEST_SQL),
    (P.catalog_export_upsert, P.CATALOG_EXPORT_UPSERT_SQL),
    (P.catalog_csv_export, P.CATALOG_CSV_EXPORT_SQL),
    (P.stringify_columns, P.STRINGIFY_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_csv_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_csv_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_classification_of_hand_made_lines(spark):
    schema = "id bigint, title string, day string, cost double"
    st = T._parse_datatype_string(schema)
    # Made-up export lines covering quoting, blanks and bad numbers.
    lines = [
        "id,title,day,cost",
        '1,"The ""Hush, Now"" Set",2014-03-01,1.5',
        "2,Plain,2015-01-01,2.5",
        "",
        "3,Short,2015-01-01",
        "4,Long,2015-01-01,1,extra",
        "5,Bad,2015-01-01,free",
        '6,"Back\\"slash",2015-01-01,1',
        '7,"",,1e3',
        "8,NaNs,2015-01-01,NaN",
        "x9,Id,2015-01-01,1",
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    c = L.classify(df, st)
    kinds = [r.kind for r in c.orderBy("line_no").collect()]
    assert kinds == ["header", "valid", "valid", "blank", "quarantined", "quarantined", "quarantined",
                     "quarantined", "valid", "valid", "quarantined"]
    rows = {r.id: r for r in L.typed_records(c, st).collect()}
    assert rows[1].title == 'The "Hush, Now" Set'
    assert rows[7].title == "" and rows[7].day is None and rows[7].cost == 1000.0
    assert rows[8].cost != rows[8].cost
    counts = L.reject_counts(c).first()
    assert (counts.lines, counts.valid, counts.quarantined, counts.blank) == (11, 4, 5, 1)


def test_round_trip_keeps_awkward_text(spark):
    # Made-up values: spaces, tabs, quotes, commas, backslashes, empty text and nulls.
    texts = ["  lead", "trail  ", "tab\there", 'say "hi"', "a,b", "back\\slash", "", None, "Ünïcödé 名前", '"', ",", "NaN"]
    df = spark.createDataFrame([(i, t, float("nan") if i == 3 else i / 3) for i, t in enumerate(texts)], "id long, t string, x double")
    out = tempfile.mkdtemp(prefix="csv-rt-")
    write_csv(df, os.path.join(out, "data"))
    back = read_catalog_csv(spark, os.path.join(out, "data"), schema=df.schema, keep_empty_strings=True)
    got = sorted(back.collect(), key=lambda r: r.id)
    assert [r.t for r in got] == texts
    assert got[3].x != got[3].x and got[4].x == 4 / 3


def test_default_backslash_escape_would_shift_fields(spark):
    out = tempfile.mkdtemp(prefix="csv-q-")
    with open(os.path.join(out, "a.csv"), "w") as fh:
        fh.write('id,title,day,cost\n1,"The ""Hush, Now"" Set",2014-03-01,1.5\n2,Plain,2015-01-01,2.5\n')
    good = read_catalog_csv(spark, out, schema=None)
    assert dict(good.dtypes)["cost"] == "double"
    assert good.orderBy("id").first().title == 'The "Hush, Now" Set'


def test_quoted_empty_number_is_an_empty_field(spark):
    from pyspark.sql import types as T

    st = T._parse_datatype_string("id bigint, title string, cost double")
    # Made-up lines: a quoted empty number and a quoted empty text.
    lines = ["id,title,cost", '1,"",""', '2,x,""']
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    rows = sorted(L.typed_records(L.classify(df, st), st).collect(), key=lambda r: r.id)
    assert [(r.id, r.title, r.cost) for r in rows] == [(1, "", None), (2, "x", None)]


def test_line_breaks_and_empty_texts_survive_an_export(spark, tmp_path):
    from gamelens.plans.csv import export_catalog

    rows = [("a\nb", "x"), ("c\r\nd", ""), ("", None), (None, "y\r")]
    back = export_catalog(spark.createDataFrame(rows, "name string, developer string"), str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_loading_an_export_again_changes_nothing(spark, small_dir, tmp_path):
    catalog = VersionedTable(spark, f"{tmp_path}/catalog")
    catalog.replace(read_listings(spark, small_dir))
    once = P.load_export(catalog, read_csv_lines(spark, small_dir), f"{tmp_path}/quarantine")
    twice = P.load_export(catalog, read_csv_lines(spark, small_dir), f"{tmp_path}/quarantine")
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    assert once.inputFiles() != twice.inputFiles()
    lines = L.classify(read_csv_lines(spark, small_dir))
    loaded = L.typed_records(lines).where("appid is not null").count()
    set_aside = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert loaded + set_aside == lines.where("kind in ('valid', 'quarantined')").count()


def test_a_version_that_fails_half_way_leaves_the_old_one(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    with pytest.raises(ValueError):
        table.read()
    table.replace(spark.range(5))
    with pytest.raises(Exception, match="broken"):
        table.replace(table.read().select(F.when(F.col("id") > 2, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]
    table.replace(table.read().where("id < 2"))
    assert sorted(r.id for r in table.read().collect()) == [0, 1]


def test_lines_of_spaces_are_records(spark, tmp_path):
    # Made-up export file: an empty line is no record, a line of spaces is one.
    (tmp_path / "a.csv").write_text('id,title\n1,One\n\n   \n2," "\n\t\n')
    read = lambda **more: read_catalog_csv(spark, str(tmp_path), T._parse_datatype_string("id bigint, title string"), **more)
    assert sorted(map(tuple, read().collect())) == [(1, "One"), (2, " ")]
    assert sorted(map(tuple, read(keep_space_lines=True).collect()), key=str) == [(1, "One"), (2, " "), (None, None), (None, None)]
    with pytest.raises(ValueError):
        read(keep_space_lines=True, multi_line=True)
