"""Values at the edges: blanks, nulls, time zones and replaced input files."""

import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.functions import literals
from reviewlake.operators import  sketches
from reviewlake.sources import ratings


class Tables:
    """A warehouse with only the tables that a test sets."""

    def __init__(self, **tables):
        self.__dict__.update(tables)


def test_the_empty_user_is_a_reviewer(spark):
    wh = Tables(fact=spark.createDataFrame([("", "p"), ("u", "p")], "user string, asin string"),
                cats=spark.createDataFrame([("p", "c")], "asin string, product_category string"))
    assert round(sketches.approx_distinct_reviewers_per_category(wh).first().approx_reviewers) == 2


@pytest.mark.parametrize("text", [" {'a': null}", "\t{'a': None}", "{'a': null}"])
def test_leading_blanks_do_not_matter(text):
    assert literals.literal_value(text) == {"a": None}


@pytest.mark.parametrize("text", ["{'a': NaN}", "\n {'a': 1}", "{'a': " + "[" * 250 + "]" * 250 + "}"])
def test_json_that_is_no_python_literal_is_not_read(text):
    with pytest.raises((ValueError, SyntaxError)):
        literals.literal_value(text)


def test_few_decoded_records_are_held_at_once():
    line = "{'asin': 'p', 'title': 't', 'price': 1, 'related': {'also_bought': ['q']}, 'salesRank': {'c': 2}, 'brand': 'b', 'categories': [['c']]}"
    lines = pa.RecordBatch.from_pydict({"line_id": range(2500), "value": [line, None] * 1250})
    parts = list(literals.parse_batches([lines]))
    assert max(part.num_rows for part in parts) <= 1000
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [row["line_id"] for row in rows] == list(range(2500))
    assert rows[0]["related"] == [("also_bought", ["q"])] and rows[0]["categories"] == [["c"]]
    assert rows[1]["status"] == literals.UNPARSABLE


def test_review_day_in_a_zone_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        frame = spark.createDataFrame([("1388538000",)], "timestamp string")  # 2014-01-01 01:00 UTC
        day = ratings.derive_review_date(frame, tz="America/Sao_Paulo").select(F.col("review_date").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == str(datetime.datetime(2014, 1, 1) - datetime.timedelta(days=1))


def test_a_replaced_file_changes_the_key(spark, tmp_path):
    path = tmp_path / "table"
    path.mkdir()
    (path / "part-0.parquet").write_bytes(b"one")
    first = workspace.input_key(spark, str(path))
    assert workspace.input_key(spark, str(path)) == first
    (path / "part-0.parquet").write_bytes(b"other")
    assert workspace.input_key(spark, str(path)) != first
