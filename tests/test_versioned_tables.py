"""A job that is stopped while it replaces a table leaves the old one."""

import datetime

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas, workspace
from reviewlake.plans import catalogue_changes
from reviewlake.sources import storage


def test_stopped_replacement_changes_nothing(spark, monkeypatch):
    path = workspace.fresh_folder(spark, "versions-test")
    assert storage.current_table(spark, path) is None
    old = storage.replace_table(spark.range(5), path)
    # Some tasks have written their files when another fails.
    torn = spark.range(0, 100, 1, 20).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        storage.replace_table(torn, path)
    assert storage.current_table(spark, path).count() == 5
    # All rows are written, but the log isn't.
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            storage.replace_table(spark.range(7), path)
    assert storage.current_table(spark, path).count() == 5
    new = storage.replace_table(storage.current_table(spark, path).where("id > 0"), path)
    assert new.count() == 4 and old.count() == 5


def test_stopped_merge_keeps_earlier_changes(spark, monkeypatch):
    """A made-up product is retitled; a later merge is stopped before it ends."""
    record = lambda title: f"{{'asin': 'A', 'title': '{title}', 'price': 1.0, 'brand': 'b', 'related': {{}}, 'salesRank': {{'x': 1}}, 'categories': [['c']], 'imUrl': 'u'}}"
    lines = spark.createDataFrame([(1, record("old"))], "line_id long, value string")
    change = lambda n, title: spark.createDataFrame(
        [(n, "A", datetime.datetime(2014, 8, n), "upsert", record(title))], "change_id long, asin string, changed_at timestamp, op string, value string")
    root = workspace.fresh_folder(spark, "merge-test")
    titles = lambda rows: [r.title for r in rows.collect()]
    assert titles(catalogue_changes.upsert_catalogue_changes(lines, change(1, "new"), root)) == ["new"]
    with monkeypatch.context() as m:
        real = storage.replace_table
        m.setattr(storage, "replace_table", lambda df, path: real(df.select(F.raise_error(F.lit("stopped")).alias("x")), path))
        with pytest.raises(Exception):
            catalogue_changes.upsert_catalogue_changes(lines, change(2, "newer"), root)
    nothing = change(3, "x").where("false")
    assert titles(catalogue_changes.upsert_catalogue_changes(lines, nothing, root)) == ["new"]
