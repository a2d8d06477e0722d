"""Models over the marts, trained and applied with Spark ML (distributed fitting).

* :func:`earnings_beat_classifier` predicts whether a company's next EPS
  beats its estimate from the company's own earlier reports.
* :func:`company_ratio_clusters` groups companies by their latest margins
  and balance-sheet ratios with k-means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.latest import latest_per_key
from tickvault.plans.warehouse import Warehouse

BEAT_FEATURES = ["prior_n", "prior_beat_rate", "last_beat", "prior_mean_surprise", "last_surprise",
                 "eps_estimated_d", "log_revenue_estimated"]


def earnings_examples(wh: Warehouse) -> DataFrame:
    """Latest earnings row per (id, date_key) with both EPS figures, labelled and with history features.

    Features of a row use only its own estimates and the same company's
    examples with an earlier date (labels included), through a window per
    company over its bounded history.
    """
    facts = wh.fact("fact_earnings", lineage=True).where(
        F.col("eps_actual").isNotNull() & F.col("eps_estimated").isNotNull()
    )
    ex = latest_per_key(facts, ["id", "date_key"]).select(
        "id", "date_key", "eps_actual", "eps_estimated", "revenue_estimated"
    )
    ex = ex.withColumn("beat", F.col("eps_actual") > F.col("eps_estimated"))
    surprise = F.when(
        F.col("eps_estimated") != 0,
        (F.col("eps_actual") - F.col("eps_estimated")).cast("double") / F.abs(F.col("eps_estimated")).cast("double"),
    )
    ex = ex.withColumn("_surprise", surprise).withColumn("_beat_d", F.col("beat").cast("double"))
    prior = Window.partitionBy("id").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("id").orderBy("date_key")
    return ex.select(
        "id", "date_key", "beat",
        F.count(F.lit(1)).over(prior).cast("double").alias("prior_n"),
        F.avg("_beat_d").over(prior).alias("prior_beat_rate"),
        F.lag("_beat_d").over(last).alias("last_beat"),
        F.avg("_surprise").over(prior).alias("prior_mean_surprise"),
        F.lag("_surprise").over(last).alias("last_surprise"),
        F.col("eps_estimated").cast("double").alias("eps_estimated_d"),
        F.log1p(F.greatest(F.col("revenue_estimated").cast("double"), F.lit(0.0))).alias("log_revenue_estimated"),
    )


def earnings_beat_classifier(spark, raw_dir, split_date_key: int = 20230701, min_history: int = 2):
    """Score each report on or after ``split_date_key`` (with two earlier reports) by P(beat).

    A logistic regression over history features is fitted on reports before
    the split date; missing features are imputed with training medians.
    """
    wh = Warehouse(spark, raw_dir)
    ex = earnings_examples(wh).cache()
    try:
        train = ex.where(F.col("date_key") < split_date_key)
        score = ex.where((F.col("date_key") >= split_date_key) & (F.col("prior_n") >= min_history))
        filled = [f"{c}_f" for c in BEAT_FEATURES]
        pipeline = Pipeline(stages=[
            Imputer(inputCols=BEAT_FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ])
        model = pipeline.fit(train.withColumn("label", F.col("beat").cast("double")))
        scored = model.transform(score.withColumn("label", F.col("beat").cast("double")))
        out = scored.select("id", "date_key", "beat",
                            vector_to_array("probability")[1].alias("p_beat"))
        path = wh.path("marts", "earnings_beat_scores")
        out.write.mode("overwrite").parquet(path)
    finally:
        ex.unpersist()
    return spark.read.parquet(path)


RATIO_FEATURES = ["gross_margin", "operating_margin", "net_margin", "rd_to_revenue_ratio",
                  "assets_to_liabilities_ratio", "debt_to_equity_ratio", "current_asset_ratio"]


def latest_quarter(latest_rows: DataFrame, cols) -> DataFrame:
    """Per company, the values of its most recent fiscal quarter."""
    packed = F.struct(*[F.col(c) for c in cols])
    return latest_rows.groupBy("id").agg(F.max_by(packed, F.struct("year", "quarter")).alias("_v")).select(
        "id", *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def company_ratio_clusters(spark, raw_dir, k: int = 4, seed: int = 7):
    """Cluster companies by their latest quarterly margins and balance-sheet ratios (k-means).

    Features are the four income-statement margins and three balance-sheet
    ratios of each company's latest quarter, imputed with medians and
    standardised.  One row per company: id, symbol, cluster, its features
    and its distance to the cluster centre.
    """
    wh = Warehouse(spark, raw_dir)
    inc = latest_quarter(wh.latest_statements("fact_income_statement", RATIO_FEATURES[:4]), RATIO_FEATURES[:4])
    bal = latest_quarter(wh.latest_statements("fact_balance_sheet", RATIO_FEATURES[4:]), RATIO_FEATURES[4:])
    names = wh.ids().df.select(F.col("company_id").alias("id"), "symbol")
    feats = inc.join(bal, "id", "full").join(names, "id", "inner")
    feats = feats.select("id", "symbol", *[F.col(c).cast("double").alias(c) for c in RATIO_FEATURES]).cache()
    try:
        n = feats.count()
        path = wh.path("marts", "company_ratio_clusters")
        if n < 2:
            # one company (or none) is its own cluster
            single = feats.select("id", "symbol", F.lit(0).alias("cluster"), *RATIO_FEATURES,
                                  F.lit(0.0).alias("distance"))
            single.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)
        k_eff = min(k, n)
        filled = [f"{c}_f" for c in RATIO_FEATURES]
        stages = [
            Imputer(inputCols=RATIO_FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k_eff, seed=seed),
        ]
        model = Pipeline(stages=stages).fit(feats)
        centers = model.stages[-1].clusterCenters()
        out = model.transform(feats)
        center_lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
        vec = vector_to_array("features")
        dist = F.sqrt(F.aggregate(
            F.zip_with(vec, F.element_at(center_lit, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda acc, x: acc + x,
        ))
        result = out.select("id", "symbol", F.col("cluster").cast("int"), *RATIO_FEATURES, dist.alias("distance"))
        result.write.mode("overwrite").parquet(path)
    finally:
        feats.unpersist()
    return spark.read.parquet(path)
