"""Models over the fact: monthly forecasts, a long-stay classifier and port clusters.

Features are built with DataFrame aggregates and fitted with Spark ML, so
training data never passes through the driver; only fitted coefficients and
cluster centres do, and their size is bounded by the number of feature
levels, not by the number of arrivals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.calendar import days_between, years_between
from landfall.operators.lookup import BROADCAST_MAX_ROWS
from landfall.plans.fact import arrivals_fact
from landfall.session import scratch_path

FORECAST_YEAR = 2016
TRAIN_MONTHS = tuple(range(1, 10))
FORECAST_MONTHS = (10, 11, 12)
LONG_STAY_DAYS = 30


def _days_in_month(year: int, month) -> F.Column:
    return F.dayofmonth(F.last_day(F.make_date(F.lit(year), month, F.lit(1))))


def forecast_port_months(fact: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Forecast of each port's arrivals in months 10-12 from months 1-9.

    Each port keeps its share of the training months' arrivals; the overall
    level is the median daily arrival rate across the training months (robust
    to a summer peak that a plain mean would carry forward) times the days of
    the forecast month. Only ports with arrivals in every training month are
    forecast.
    """
    counts = (fact.where((F.col("Year") == year) & F.col("port_code").isNotNull()
                         & F.col("Month").isin(*TRAIN_MONTHS))
              .groupBy("port_code", "Month").agg(F.count(F.lit(1)).alias("n")))
    ports = (counts.groupBy("port_code")
             .agg(F.count_distinct("Month").alias("months"), F.sum("n").alias("port_total"))
             .where(F.col("months") == len(TRAIN_MONTHS)))
    monthly = counts.groupBy("Month").agg(F.sum("n").alias("month_total"))
    level = (monthly.withColumn("rate", F.col("month_total") / _days_in_month(year, F.col("Month")))
             .agg(F.percentile("rate", 0.5).alias("daily_rate"), F.sum("month_total").alias("all"))
             .withColumn("_k", F.lit(1)))
    months = F.explode(F.array(*[F.lit(m) for m in FORECAST_MONTHS])).alias("Month")
    # ``level`` is a single row.
    return (ports.withColumn("_k", F.lit(1)).join(F.broadcast(level), "_k")
            .select("port_code", months, "port_total", "all", "daily_rate")
            .select("port_code", "Month",
                    (F.col("port_total") / F.col("all") * F.col("daily_rate")
                     * _days_in_month(year, F.col("Month"))).alias("predicted_arrivals")))


def arrival_forecast_by_port(spark: SparkSession, root: str) -> DataFrame:
    return forecast_port_months(arrivals_fact(spark, root))


# ---------------------------------------------------------------- long stays

def labelled_stays(fact: DataFrame) -> DataFrame:
    """Fact rows with both dates and a non-negative stay, labelled stay > 30 days."""
    stay = days_between(F.col("departure_date"), F.col("arrival_date"))
    return (fact.withColumn("stay", stay).where(F.col("stay").isNotNull() & (F.col("stay") >= 0))
            .withColumn("label", (F.col("stay") > LONG_STAY_DAYS).cast("double")))


def stay_features(df: DataFrame) -> DataFrame:
    """Model inputs from fact columns other than the departure date.

    Visa category carries nearly all of the signal (students mostly stay
    longer than 30 days); travel mode and age are kept as weak inputs.
    High-cardinality codes such as port, citizenship and airline showed no
    signal and only added variance, so they are left out.
    """
    age = years_between("birth_year", "Year")
    return df.select(
        "*",
        F.coalesce(F.col("visa_type"), F.lit("none")).alias("f_visa"),
        F.coalesce(F.col("mode_of_travel"), F.lit("none")).alias("f_mode"),
        F.when(age.between(0, 120), age).otherwise(F.lit(35)).cast("double").alias("f_age"),
    )


def long_stay_pipeline() -> Pipeline:
    cats = ["f_visa", "f_mode"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["f_age"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


FEATURE_COLUMNS = ("f_visa", "f_mode", "f_age")


def training_groups(labelled: DataFrame) -> DataFrame:
    """Training rows collapsed to distinct (features, label) with their count as weight.

    The weighted log-loss over the groups equals the loss over the rows, so
    the fit is the same, while its input is bounded by the number of feature
    combinations (a few thousand), not by the number of arrivals.
    """
    return (labelled.groupBy(*FEATURE_COLUMNS, "label")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def fit_long_stay_model(labelled_features: DataFrame):
    """Fits the long-stay pipeline on grouped training rows (months 1-9).

    The model is saved and loaded again: a freshly fitted one holds a training summary with its
    session, which can't be sent to tasks once the session has observed a query.
    """
    train = training_groups(labelled_features.where(F.col("Month").isin(*TRAIN_MONTHS))).checkpoint()
    path = scratch_path(train.sparkSession, "long-stay-model")
    long_stay_pipeline().fit(train).save(path)
    return PipelineModel.load(path)


def predict_long_stays(fact: DataFrame) -> DataFrame:
    """Probability of a stay over 30 days for labelled rows of months 10-12.

    Trained on labelled rows of months 1-9.
    """
    labelled = stay_features(labelled_stays(fact))
    model = fit_long_stay_model(labelled)
    scored = model.transform(labelled.where(F.col("Month").isin(*FORECAST_MONTHS))
                             .withColumn("weight", F.lit(1.0)))
    return scored.select("immigration_id", "Month", "arrival_date",
                         vector_to_array("probability")[1].alias("probability"))


def long_stay_classifier(spark: SparkSession, root: str) -> DataFrame:
    return predict_long_stays(arrivals_fact(spark, root))


# ---------------------------------------------------------------- port clusters

def citizenship_mix(fact: DataFrame) -> tuple[DataFrame, int]:
    """Per port, a vector of the shares of each citizenship among its arrivals."""
    counts = (fact.where(F.col("port_code").isNotNull())
              .withColumn("cit", F.coalesce(F.col("country_of_citizenship"), F.lit(-1)))
              .groupBy("port_code", "cit").agg(F.count(F.lit(1)).alias("n")))
    # Distinct citizenship codes number a few hundred (the country list plus
    # invalid codes), so numbering them in one ordered window is cheap, and a
    # port's list of (code, share) entries is at most that long.
    codes = counts.select("cit").distinct()
    indexed = codes.withColumn("i", F.dense_rank().over(Window.orderBy("cit")) - 1)
    width = indexed.count()
    index = F.broadcast(indexed) if width <= BROADCAST_MAX_ROWS else indexed
    shares = (counts.join(index, "cit")
              .withColumn("share", F.col("n") / F.sum("n").over(
                  Window.partitionBy("port_code"))))
    per_port = shares.groupBy("port_code").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "share"))).alias("m"),
        F.sum("n").alias("arrivals"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    return per_port.select("port_code", "arrivals", array_to_vector(dense).alias("features")), width


def cluster_ports(fact: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means clusters of ports by the citizenship mix of their arrivals."""
    mix, _ = citizenship_mix(fact)
    # One row per port: materialise it once so the iterations do not rescan the fact.
    mix = mix.checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(mix)
    return model.transform(mix).select("port_code", F.col("cluster").cast("int"), "arrivals")


def port_origin_clusters(spark: SparkSession, root: str) -> DataFrame:
    return cluster_ports(arrivals_fact(spark, root))
