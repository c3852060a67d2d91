"""Forecasts and clusters: next month's product demand, next month's volatility per
security, and groups of securities with similar return and volatility.

All fitting runs on Spark: per-key least-squares lines come from the ``regr_*``
aggregates, the pooled volatility model from ``pyspark.ml`` linear regression, and the
clusters from ``pyspark.ml`` k-means. Every forecast takes an ``as_of`` month so it can
be scored against a month it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.operators.retail import completed_items
from batchmart.operators.series import daily_returns
from batchmart.session import ensure_checkpoint_dir


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_number(day: str) -> int:
    d = dt.date.fromisoformat(day)
    return d.year * 12 + d.month - 1


def _month_start(idx) -> F.Column:
    return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def monthly_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per (product id, month index) in completed orders of known products."""
    lines = completed_items(orders, items).where(F.col("order_date").isNotNull())
    known = products.select("product_id")
    per_month = lines.groupBy("order_item_product_id", _month_index("order_date").alias("m")).agg(
        F.sum(F.col("order_item_quantity").cast("bigint")).alias("units")
    )
    return per_month.join(known, per_month.order_item_product_id == known.product_id, "inner").select(
        "product_id", "m", F.coalesce("units", F.lit(0)).alias("units")
    )


def product_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame,
                            as_of: str | None = None) -> DataFrame:
    """Units per product forecast for the month after ``as_of`` (default: the latest month
    with sales), from a least-squares trend over its whole history.

    Months without sales count as 0 from the product's first sale on. The trend is fitted
    per product with ``regr_slope``/``regr_intercept``; products with fewer than 3 months
    get their mean instead. Forecasts are never negative.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    # Monthly units are small; materialising them once serves both the "latest month"
    # lookup and the fit without running the order-item join twice.
    units = monthly_units(orders, items, products).checkpoint(eager=True)
    if as_of is None:
        last = units.agg(F.max("m")).first()[0]
    else:
        last = _month_number(as_of)
    if last is None:
        last = 0
    seen = units.where(F.col("m") <= last)
    spans = seen.groupBy("product_id").agg(F.min("m").alias("first_m"))
    months = spans.select(
        "product_id",
        F.explode(F.sequence("first_m", F.lit(last))).alias("m"),
    )
    filled = months.join(seen, ["product_id", "m"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    xy = filled.select("product_id", F.col("m").cast("double").alias("x"), F.col("units").cast("double").alias("y"))
    fit = xy.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.avg("y").alias("mean_units"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    trend = F.col("intercept") + F.col("slope") * F.lit(float(last + 1))
    point = F.when((F.col("months_used") >= 3) & F.col("slope").isNotNull(), trend).otherwise(F.col("mean_units"))
    names = products.select("product_id", "product_name")
    return fit.join(names, "product_id", "left").select(
        "product_id", "product_name",
        _month_start(F.lit(last + 1)).alias("forecast_month"),
        "months_used",
        F.greatest(point, F.lit(0.0)).alias("forecast_units"),
        F.when(F.col("months_used") >= 3, "trend").otherwise("mean").alias("method"),
    )


def monthly_volatility(bars: DataFrame) -> DataFrame:
    """Standard deviation and number of daily returns per (ticker, month index) with at
    least two returns."""
    rets = daily_returns(bars).where(F.col("ret").isNotNull())
    return (
        rets.groupBy("ticker", _month_index("trade_date").alias("m"))
        .agg(F.stddev_samp("ret").alias("vol"), F.count(F.lit(1)).cast("double").alias("days"))
        .where(F.col("vol").isNotNull())
    )


def _vol_features(vol: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("m")
    return vol.select(
        "ticker", "m", "vol", "days",
        F.avg("vol").over(w.rowsBetween(-2, 0)).alias("vol_3m"),
        F.avg("vol").over(w.rowsBetween(-11, 0)).alias("vol_12m"),
        F.lead("vol").over(w).alias("next_vol"),
        F.lead("m").over(w).alias("next_m"),
    )


def volatility_forecast(bars: DataFrame, as_of: str | None = None) -> DataFrame:
    """Next month's volatility (std. dev. of daily returns) of each security.

    A pooled linear model ``next = a + b·vol + c·vol_3m + d·vol_12m`` is fitted on every
    ticker-month up to ``as_of`` whose next month is known, each weighted by its number of
    returns. It is applied to the last month of the data, the same for every ticker. A
    ticker with fewer than two returns in that month gets a NULL forecast and a reason.
    """
    ensure_checkpoint_dir(bars.sparkSession)
    vol = monthly_volatility(bars)
    if as_of is not None:
        vol = vol.where(F.col("m") <= _month_number(as_of))
    # One row per ticker-month: written once so the regression's passes and the scoring
    # read it instead of recomputing the bars behind it.
    feats = _vol_features(vol).checkpoint(eager=True)
    last = feats.agg(F.max("m")).first()[0]
    latest = feats.where(F.col("m") == F.lit(last))
    train = feats.where(F.col("next_vol").isNotNull() & (F.col("next_m") == F.col("m") + 1))
    if train.isEmpty():
        scored = latest.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = Pipeline(stages=[
            VectorAssembler(inputCols=["vol", "vol_3m", "vol_12m"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="next_vol", weightCol="days", regParam=0.0),
        ]).fit(train).transform(latest)
    tickers = bars.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return tickers.join(scored.select("ticker", "vol", "prediction"), "ticker", "left").select(
        "ticker",
        _month_start(F.lit(last).cast("int") + 1).alias("forecast_month"),
        F.col("vol").alias("last_vol"),
        F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction")).alias("predicted_vol"),
        F.when(F.col("vol").isNull(), "fewer than 2 returns in the last month")
        .when(F.col("prediction").isNull(), "no two months in a row to learn from").alias("reason"),
    )


def ticker_clusters(bars: DataFrame, k: int = 4, seed: int = 7, min_returns: int = 20) -> DataFrame:
    """k-means clusters of securities on mean daily return and daily volatility
    (standardised), one row per ticker. Tickers with fewer than ``min_returns`` returns
    would blur the clusters; they come back with a NULL cluster and a reason."""
    returns = daily_returns(bars).where(F.col("ticker").isNotNull())
    profile = returns.groupBy("ticker").agg(
        F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("volatility"), F.count("ret").alias("returns"),
    )
    # One row per ticker: written once so the count, the scaler, every k-means pass and
    # the assignment read it instead of recomputing the bars behind it.
    ensure_checkpoint_dir(bars.sparkSession)
    profile = profile.checkpoint(eager=True)
    enough = (F.col("returns") >= min_returns) & F.col("volatility").isNotNull()
    known = profile.where(enough)
    columns = ("ticker", "cluster", "mean_return", "volatility", "returns", "reason")
    thin = profile.where(~enough).withColumns({"cluster": F.lit(None).cast("int"), "reason": F.lit(f"fewer than {min_returns} returns")})
    n_tickers = known.count()
    if n_tickers == 0:
        return thin.select(*columns)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["mean_return", "volatility"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=min(k, n_tickers), seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(known)
    return model.transform(known).withColumn("reason", F.lit(None).cast("string")).select(*columns).unionByName(thin.select(*columns))
