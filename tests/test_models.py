"""Quality of the forecast, the long-stay classifier and the port clusters."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from landfall.plans import models
from landfall.plans.fact import arrivals_fact


def test_forecast_beats_the_mean_of_nine_months(spark, sf001):
    fact = arrivals_fact(spark, sf001).where((F.col("Year") == 2016) & F.col("port_code").isNotNull())
    pred = models.forecast_port_months(arrivals_fact(spark, sf001))
    actual = fact.where(F.col("Month") >= 10).groupBy("port_code", "Month").agg(F.count("*").alias("a"))
    mean = (fact.where(F.col("Month") <= 9).groupBy("port_code")
            .agg((F.count("*") / 9).alias("m")))
    j = pred.join(actual, ["port_code", "Month"], "left").join(mean, "port_code").fillna(0, ["a"])
    r = j.agg(F.sum(F.abs(F.col("predicted_arrivals") - F.col("a"))).alias("model"),
              F.sum(F.abs(F.col("m") - F.col("a"))).alias("baseline"),
              F.min("predicted_arrivals").alias("low")).first()
    assert r.model < r.baseline
    assert r.low >= 0
    months = pred.groupBy("port_code").agg(F.sort_array(F.collect_set("Month")).alias("m"))
    assert months.where(F.col("m") != F.array(F.lit(10), F.lit(11), F.lit(12))).count() == 0


def test_long_stay_classifier_auc(spark, sf001):
    out = models.long_stay_classifier(spark, sf001)
    labelled = models.labelled_stays(arrivals_fact(spark, sf001)).where(F.col("Month") >= 10)
    assert out.count() == labelled.count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    features = models.stay_features(models.labelled_stays(arrivals_fact(spark, sf001)))
    model = models.fit_long_stay_model(features)
    test = features.where(F.col("Month") >= 10).withColumn("weight", F.lit(1.0))
    auc = BinaryClassificationEvaluator().evaluate(model.transform(test))
    assert auc >= 0.70


def test_long_stays_are_predicted_in_a_session_that_has_observed_a_query(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1))).count()
    rows = [(month, visa, "air", 30.0, float(visa == "3")) for month in (1, 12) for visa in "123"]
    features = spark.createDataFrame(rows, "Month int, f_visa string, f_mode string, f_age double, label double")
    scored = models.fit_long_stay_model(features).transform(features.withColumn("weight", F.lit(1.0)))
    assert scored.where("(prediction = 1) != (f_visa = '3')").count() == 0


def test_port_clusters_cover_every_port_once(spark, sf001):
    out = models.port_origin_clusters(spark, sf001)
    ports = arrivals_fact(spark, sf001).where(F.col("port_code").isNotNull()).select("port_code").distinct()
    assert out.count() == ports.count() == out.select("port_code").distinct().count()
    assert out.where((F.col("cluster") < 0) | (F.col("cluster") >= 8)).count() == 0
