"""Order cancellation risk prediction using logistic regression on bucketed features."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_ntz_literal
from starload.sources.literal import literal_array
from starload.sources.scratch import materialize, materialize_with_metric

FEATURE_COLUMNS = (
    "time_of_day",
    "line_band",
    "amount_band",
    "account_age_band",
    "has_email",
    "country",
)
# Number of hash buckets per feature. Feature hashing bounds the size of the model.
SLOTS_PER_FEATURE = 512
REGULARISATION = 0.01


def build_order_features(
    orders: DataFrame, order_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return `ordered_at`, the `cancelled` label and `FEATURE_COLUMNS` per dated order id. No feature uses status."""

    def log_bucket(value: Column) -> Column:
        return F.when(
            value.isNotNull(), F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))
        )

    order_headers = (
        orders.filter(F.isnotnull("order_id") & F.isnotnull("order_date"))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            F.min("customer_id").alias("customer_id"),
            F.bool_or(F.col("status").eqNullSafe("CANCELLED")).alias("cancelled"),
        )
    )
    order_totals = order_lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("quantity") * F.col("unit_price").cast("double")).alias("amount"),
    )
    feature_exprs = (
        F.floor(F.hour("ordered_at") / 3),
        log_bucket(F.col("lines")),
        log_bucket(F.col("amount")),
        log_bucket(F.datediff("ordered_at", "created_at")),
        F.trim("email") != "",
        F.col("country_code"),
    )
    feature_cols = [
        F.coalesce(expr.cast("string"), F.lit("unknown")).alias(name)
        for name, expr in zip(FEATURE_COLUMNS, feature_exprs)
    ]
    enriched_orders = order_headers.join(order_totals, "order_id", "left").join(
        customers, "customer_id", "left"
    )
    return enriched_orders.select("order_id", "ordered_at", "cancelled", *feature_cols)


def predict_cancellation_risk(features: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before `cutoff` and predict `risk` for orders on or after it.

    Training rows are pre-aggregated by feature combination, so each optimiser iteration scans a
    small table of counts instead of all orders. If the training data lacks either class, no
    classifier can be fitted and every order gets the smoothed base rate.
    """
    hashed = features.withColumns(
        {name: F.pmod(F.hash(name), SLOTS_PER_FEATURE) for name in FEATURE_COLUMNS}
    )
    is_train = F.col("ordered_at") < timestamp_ntz_literal(cutoff)
    train_counts = F.array(
        F.count_if(is_train), F.count_if(is_train & F.col("cancelled"))
    )
    hashed, (num_train, num_cancelled) = materialize_with_metric(hashed, train_counts)
    risk = (
        _fit_risk_model(hashed.filter(is_train))
        if 0 < num_cancelled < num_train
        else F.lit((num_cancelled + 1) / (num_train + 2))
    )
    return hashed.filter(~is_train).select("order_id", "cancelled", risk.alias("risk"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over the hashed features."""
    counts = train_df.groupBy(
        *FEATURE_COLUMNS, F.col("cancelled").cast("double").alias("label")
    ).count()
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": SLOTS_PER_FEATURE}}
    feature_cols = [
        F.col(name).alias(name, metadata=nominal_metadata) for name in FEATURE_COLUMNS
    ]
    weighted_examples = materialize(counts).select("label", "count", *feature_cols)
    one_hot_cols = [f"{name}_slots" for name in FEATURE_COLUMNS]
    stages = [
        OneHotEncoder(
            inputCols=list(FEATURE_COLUMNS), outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=REGULARISATION, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(weighted_examples).stages[-1]
    weights = model.coefficients.toArray().reshape(
        len(FEATURE_COLUMNS), SLOTS_PER_FEATURE
    )
    log_odds = sum(
        (
            literal_array(row.tolist(), "double")[F.col(name)]
            for name, row in zip(FEATURE_COLUMNS, weights)
        ),
        F.lit(0),
    )
    return 1 / (1 + F.exp(-log_odds - model.intercept))
