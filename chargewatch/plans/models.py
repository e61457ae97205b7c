"""Outage models learned from the connector status history.

``risk_weight_calibration`` fits the risk-score components to observed
outages by maximum likelihood. ``outage_prediction_model`` learns which
connectors will be down at the next scoring run from each connector's own
earlier runs plus the run's weather and power scores, trained on every run
before the latest and applied to the latest run.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.functions import columns as C
from chargewatch.plans.gold import history_rows
from chargewatch.plans.history import distinct_history
from chargewatch.session import stored
from chargewatch.sources.tables import read_table

SCORE_TERMS = ["weather_score", "temp_score", "wind_score", "power_score"]


def labelled_history(history: DataFrame) -> DataFrame:
    """Distinct history rows of real connectors with the outage label ``y``."""
    rows = distinct_history(history).where(F.col("connection_id").isNotNull())
    return rows.withColumn("y", C.offline().cast("int"))


class NoMaximum(RuntimeError):
    """The likelihood has no single maximum: separated classes or collinear components."""


#: Beyond this a coefficient (per standard deviation) only grows because the classes are separated.
LARGEST_EFFECT = 30.0


def calibrate(history: DataFrame) -> DataFrame:
    """Maximum-likelihood weights of the score components; fails where there are none.

    A component that never varies can't be weighed: it is left out of the fit and its
    coefficient is null. Rows with equal components are fitted as one weighted row.
    """
    cells = labelled_history(history).groupBy(*SCORE_TERMS).agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("y").alias("share"))
    cells = stored(cells.select(*(F.col(t).cast("double") for t in SCORE_TERMS), "n", "share"), "calibration_cells")
    facts = cells.agg(F.sum("n").alias("rows"), *(F.stddev_pop(t).alias(t) for t in SCORE_TERMS)).first()
    varying = [t for t in SCORE_TERMS if facts[t]]
    shares = cells.agg(F.min("share"), F.max("share")).first()
    if not facts.rows or shares[1] == 0 or shares[0] == 1:
        raise NoMaximum("all connectors have the same state, or there are none")
    rows = VectorAssembler(inputCols=varying, outputCol="features").transform(cells)
    if varying:
        together = Correlation.corr(rows, "features").first()[0].toArray()
        if np.linalg.cond(together) > 1e10:
            raise NoMaximum("components are collinear")
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="share", weightCol="n", maxIter=100, tol=1e-10).fit(rows)
    fitted, intercept = dict(zip(varying, model.coefficients.toArray().tolist(), strict=True)), float(model.intercept)
    if any(abs(fitted[t]) * facts[t] > LARGEST_EFFECT for t in varying) or model.summary.numIterations >= 100:
        raise NoMaximum("the components separate the classes")
    terms = [("intercept", intercept), *((t, fitted.get(t)) for t in SCORE_TERMS), ("rows", float(facts.rows))]
    return history.sparkSession.createDataFrame(terms, "term string, coefficient double")


def risk_weight_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression weights of the score components against outages."""
    return calibrate(history_rows(read_table(spark, tables_dir, "fact_station_status")))


FEATURES = ["prior_runs", "prior_offline_rate", "last_offline", "last_known", "runs_since_change",
            "weather_score", "temp_score", "wind_score", "power_score", "wind_speed_f", "temp_f"]


def connector_runs(history: DataFrame) -> DataFrame:
    """One row per connector and run with features from the connector's earlier runs.

    Several rows of one run (a doubly joined run) collapse to one: down if
    any row is down, with the run's mean weather values.
    """
    rows = labelled_history(history)
    keys = ["station_id", "connection_id", "scored_at"]
    runs = rows.groupBy(*keys).agg(
        F.max("y").alias("y"),
        *[F.max(c).alias(c) for c in SCORE_TERMS],
        F.avg("wind_speed").alias("wind_speed"), F.avg("temperature_f").alias("temperature_f"))
    w = Window.partitionBy("station_id", "connection_id").orderBy("scored_at")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("y").over(w)
    out = runs.select(
        *keys, "y", *SCORE_TERMS,
        F.count("y").over(before).cast("double").alias("prior_runs"),
        F.coalesce(F.avg("y").over(before), F.lit(-1.0)).alias("prior_offline_rate"),
        F.coalesce(prev, F.lit(0)).cast("double").alias("last_offline"),
        prev.isNotNull().cast("double").alias("last_known"),
        F.coalesce(F.col("wind_speed"), F.lit(-1.0)).alias("wind_speed_f"),
        F.coalesce(F.col("temperature_f"), F.lit(-999.0)).alias("temp_f"),
        (F.col("y") != prev).cast("int").alias("_changed"),
    )
    change_run = F.sum(F.coalesce(F.col("_changed"), F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = out.withColumn("_seg", F.coalesce(change_run, F.lit(0)))
    seg_w = Window.partitionBy("station_id", "connection_id", "_seg").orderBy("scored_at")
    out = out.withColumn("runs_since_change", (F.row_number().over(seg_w) - 1).cast("double"))
    return out.drop("_changed", "_seg")


def predict_outages(history: DataFrame) -> DataFrame:
    """Train on all runs before the latest, and score that; features are computed once."""
    runs = stored(connector_runs(history), "connector_runs")
    latest = runs.agg(F.unix_micros(F.max("scored_at"))).first()[0]
    train = runs.where(F.unix_micros("scored_at") < F.lit(latest))
    score = runs.where(F.unix_micros("scored_at") == F.lit(latest))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.001, maxIter=50, tol=1e-6).fit(
        assembler.transform(train))
    eta = F.lit(float(model.intercept))
    for name, coef in zip(FEATURES, model.coefficients.toArray()):
        eta = eta + F.col(name).cast("double") * F.lit(float(coef))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return score.select("station_id", "connection_id", p.alias("p_offline"))


def outage_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each connector of the latest run is offline."""
    return predict_outages(history_rows(read_table(spark, tables_dir, "fact_station_status")))
