"""Latent-factor rating model, evaluated on each reviewer's latest review.

Split: for every reviewer with at least two fact rows, the row with the
latest review day (then the greatest asin and rating, then any one copy) is held
out.  The model predicts ``mean + weight * (product bias + reviewer bias + ALS
factor term)``: regularized biases are plain aggregates and Spark ML's ALS fits
the residuals, so every step is distributed.  The weight, from 0 to 1, is the one
that fits best on a fifth of the training rows, for a model of the other four;
without any signal it falls to 0 and the mean remains.  Ids get dense integer codes from
a distributed numbering, not a driver-side dictionary.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.operators.ordering import asc, with_positions


def _dense_ids(values: DataFrame, column: str, code: str) -> DataFrame:
    numbered = with_positions(values.select(column).distinct(), [asc(column)], name=code)
    return numbered.select(column, (F.col(code) - 1).cast("int").alias(code))


def split_latest(fact: DataFrame) -> tuple:
    """(training, test) frames; test has one row per reviewer with >= 2 rows."""
    rows = workspace.materialize(
        fact.select("user", "asin", "rating", "review_date").withColumn("_row", F.monotonically_increasing_id())
    )
    latest = rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("review_date", "asin", "rating", "_row")).alias("_last"),
    ).where(F.col("_n") >= 2).select(F.col("_last._row").alias("_row"))
    test = rows.join(latest, "_row", "left_semi")
    train = rows.join(latest, "_row", "left_anti")
    return train, test


def predict(train: DataFrame, rows: DataFrame, rank: int, reg: float, bias_reg: float, iterations: int, seed: int) -> DataFrame:
    """(off, learned) of the ``rows`` whose user and product are in ``train``: the
    rating's and the model's distance from the mean training rating."""
    mean = train.agg(F.avg("rating")).first()[0]
    off = F.col("rating") - F.lit(mean)
    shrunk = lambda value: F.sum(value) / (F.count("*") + F.lit(bias_reg))
    items = train.groupBy("asin").agg(shrunk(off).alias("_bi")).join(_dense_ids(train, "asin", "_iid"), "asin")
    items = workspace.materialize(items)
    users = train.join(items, "asin").groupBy("user").agg(shrunk(off - F.col("_bi")).alias("_bu"))
    users = workspace.materialize(users.join(_dense_ids(train, "user", "_uid"), "user"))
    known = lambda frame: frame.join(items, "asin").join(users, "user").withColumn("_bias", F.col("_bi") + F.col("_bu"))
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="_uid", itemCol="_iid", ratingCol="_res", seed=seed)
    model = als.fit(workspace.materialize(known(train).select("_uid", "_iid", (off - F.col("_bias")).alias("_res"))))
    return model.transform(known(rows)).select(off.alias("off"), (F.col("_bias") + F.col("prediction")).alias("learned"))


def evaluate(fact: DataFrame, rank: int = 8, reg: float = 1.0, bias_reg: float = 25.0, iterations: int = 10,
             seed: int = 11) -> DataFrame:
    """Rows ``metric, value``: rmse_baseline (the mean alone), rmse_model, test_rows.

    All three are over the held-out rows whose user and product also occur in
    training; without such rows both errors are null.
    """
    settings = rank, reg, bias_reg, iterations, seed
    train, test = (workspace.materialize(part) for part in split_latest(fact))
    scored, weight = None, 0.0
    if not train.isEmpty():
        tuning = F.pmod(F.xxhash64("user", "asin", "review_date"), F.lit(5)) == 0
        rest = train.where(~tuning)
        if not rest.isEmpty():
            fit = predict(rest, train.where(tuning), *settings).agg(F.sum(F.col("off") * F.col("learned")), F.sum(F.col("learned") ** 2)).first()
            weight = min(max(fit[0] / fit[1], 0.0), 1.0) if fit[1] else 0.0
        scored = predict(train, test, *settings).agg(
            F.sqrt(F.avg(F.col("off") ** 2)), F.sqrt(F.avg((F.col("off") - F.lit(weight) * F.col("learned")) ** 2)), F.count("*")).first()
    baseline, model, n = scored or (None, None, 0)
    return fact.sparkSession.createDataFrame(
        [("rmse_baseline", baseline), ("rmse_model", model), ("test_rows", float(n))], "metric string, value double")
