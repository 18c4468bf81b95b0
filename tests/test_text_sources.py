"""Raw text sources, cleaning steps and the text-file build on a tiny catalogue.

The records and ratings below are made up for the test.
"""

import os
import tempfile
from datetime import datetime

import pytest

from reviewlake.plans import build
from reviewlake.sources import catalogue, ratings

CATALOGUE = [
    "{'asin': 'A', 'title': u'Caf\\xe9 12\\/24', 'price': 3, 'imUrl': 'a.png', 'related': {'also_bought': ['B', 'B', 'X']}, "
    "'salesRank': {'Toys': 50, 'Toys': 7}, 'brand': ' Acme ', 'categories': [['Toys', '007'], ['A/B & c']]}",
    "{'asin': 'B', 'title': 'Bolt', 'price': null, 'related': None, 'salesRank': {}, 'brand': 'Zed', 'categories': []}",
    "{'asin': 'C', 'title': 'Cog', 'price': 1.0, 'related': {}, 'salesRank': {}, 'brand': 12, 'categories': []}",
    "{'asin': 'D', 'title': 'Dial', 'related': {}, 'salesRank': {}, 'brand': 'Zed', 'categories': []}",
    "{'asin': 'E', 'title': 'Easel', 'price': 2.0, 'related': {",
    "",
]
RATINGS = ["u1,A,4.7,1367402400", "u2,A,5.0,1367402400.5,extra", ",B,9.0,1396310400", "u3,X,1.0,1396310400"]
BAD_RATINGS = ["user,item,rating,timestamp", "u4,A", "u5,A,nan,1"]


@pytest.fixture()
def text_inputs():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "meta.txt"), "w") as f:
        f.write("\n".join(CATALOGUE) + "\n")
    with open(os.path.join(folder, "ratings_good.csv"), "w") as f:
        f.write("\n".join(RATINGS) + "\n")
    with open(os.path.join(folder, "ratings_bad.csv"), "w") as f:
        f.write("\n".join(RATINGS + BAD_RATINGS) + "\n")
    return folder


def test_catalogue_text_source(spark, text_inputs):
    path = os.path.join(text_inputs, "meta.txt")
    with pytest.raises(ValueError):
        catalogue.read_product_metadata(spark, path)
    rows = {r["asin"]: r for r in catalogue.read_product_metadata(spark, path, on_error="drop").collect()}
    assert set(rows) == {"A", "B"}
    a = rows["A"]
    assert a["title"] == "Caf\xe9 12\\/24" and a["price"] == 3.0 and a["brand"] == " Acme "
    assert a["salesRank"] == {"Toys": 7} and a["related"] == {"also_bought": ["B", "B", "X"]}
    assert a["categories"] == [["Toys", "007"], ["A/B & c"]]
    assert rows["B"]["price"] is None and rows["B"]["related"] is None


def test_ratings_text_source(spark, text_inputs):
    with pytest.raises(ValueError):
        ratings.read_ratings(spark, os.path.join(text_inputs, "ratings_bad.csv"))
    rows = ratings.read_ratings(spark, os.path.join(text_inputs, "ratings_bad.csv"), on_error="drop").collect()
    assert sorted(map(tuple, rows)) == sorted([
        ("u1", "A", 4, datetime(2013, 5, 1)), ("u2", "A", 5, datetime(2013, 5, 1)),
        ("", "B", 9, datetime(2014, 4, 1)), ("u3", "X", 1, datetime(2014, 4, 1)),
    ])
    shifted = ratings.read_ratings(spark, os.path.join(text_inputs, "ratings_good.csv"), tz="America/Sao_Paulo")
    assert {r["review_date"] for r in shifted.collect()} == {datetime(2013, 5, 1), datetime(2014, 3, 31)}


def test_build_from_text_files(spark, text_inputs):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = dict(build.build_warehouse(spark, os.path.join(text_inputs, "ratings_good.csv"),
                                         os.path.join(text_inputs, "meta.txt"), root).collect())
    assert summary["product_review_record_fact"] == 3
    assert summary["product_dimension"] == 2
    assert summary["product_sales_rank_by_category_dimension"] == 1


def test_sql_over_warehouse_views_with_parameters(spark, odd_dir):
    from reviewlake import jobs
    from reviewlake.sources import storage

    wh = jobs.warehouse(spark, odd_dir)
    anchor = wh.products.select("asin").first()["asin"]
    text = (
        "SELECT p.asin, s.review_count FROM product_dimension p "
        "JOIN product_review_dimension s ON p.asin = s.asin WHERE p.asin = :anchor"
    )
    rows = storage.run_sql(spark, wh.tables(), text, {"anchor": anchor}).collect()
    assert rows and all(r["asin"] == anchor for r in rows)
    # A quote in the value is data, not SQL.
    assert storage.run_sql(spark, wh.tables(), text, {"anchor": "x' OR '1'='1"}).count() == 0
