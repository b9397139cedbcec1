"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.reports.customers import customer_totals
from starload.reports.star import Star
from starload.sources.scratch import materialize_with_metric

RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def segment_customers(
    star: Star, today: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's RFM metrics and `segment`, using k-means on the log-transformed, standardised metrics."""
    recency = F.datediff(F.lit(today), "last_day")
    rfm = (
        customer_totals(star)
        .withColumn("recency_days", recency)
        .select("customer_id", *RFM_COLUMNS)
    )
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats_expr = F.array(
        *(
            F.struct(F.avg(col).alias("mean"), F.stddev_pop(col).alias("deviation"))
            for col in log_cols
        )
    )
    rfm, stats = materialize_with_metric(rfm, stats_expr)
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features = rfm.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")
