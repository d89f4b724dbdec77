"""K-means clustering of campaigns by grade distribution and conversion rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from funnelmill.rules import GRADES
from funnelmill.sources.scratch import materialize

NUM_SEGMENTS = 4

# Rates are too noisy for campaigns with fewer leads than this.
MIN_LEADS = 10

# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(5)
MAX_ITERATIONS = 100


def campaign_segments(
    leads: DataFrame, num_segments: int = NUM_SEGMENTS, min_leads: int = MIN_LEADS
) -> DataFrame:
    """Compute each campaign's grade shares and MQL rate, and run k-means on them to assign a ``segment``."""
    conditions = {
        f"share_{grade.lower()}": col("icp_score") == grade for grade in GRADES
    }
    conditions["mql_rate"] = col("converted_to_mql")
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    campaigns = (
        leads.filter("campaign IS NOT NULL")
        .groupBy("campaign")
        .agg(count("*").alias("leads"), *shares)
    )
    campaigns = materialize(campaigns.filter(col("leads") >= min_leads))

    k = min(num_segments, campaigns.select(*conditions).distinct().count())
    if k < 2:
        return campaigns.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(conditions), outputCol="features"
    ).transform(campaigns)
    for seed in SEEDS:
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-6, predictionCol="segment"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(features_df).drop("features")
