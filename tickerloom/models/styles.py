"""Cluster stocks into styles by trend, volatility and liquidity."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, log1p, stddev_pop

from tickerloom.operators.prices import with_returns

FEATURES = ["mean_return", "volatility", "liquidity"]


def style_features(daily_prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute mean return, volatility and mean log volume for each stock with enough returns."""
    return (
        with_returns(daily_prices)
        .groupBy("stock")
        .agg(
            count("day_return").alias("n_returns"),
            avg("day_return").alias("mean_return"),
            stddev_pop("day_return").alias("volatility"),
            avg(log1p(greatest("volume", lit(0)))).alias("liquidity"),
        )
        .filter(col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def with_cluster(features: DataFrame, n_clusters: int = 5, seed: int = 7) -> DataFrame:
    """Add ``cluster_no`` using k-means on standardised features. Scans the input multiple times."""
    if features.isEmpty():
        return features.withColumn("cluster_no", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_no"
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(*features.columns, "cluster_no")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and centre in the original, unscaled feature units."""
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("n_stocks"), *[avg(name).alias(name) for name in FEATURES]
    )
