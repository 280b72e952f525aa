"""A per-symbol AR(1) model of one-minute returns, fitted by least squares."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.operators.returns import regression_slope, with_returns
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize


def fit_autoregression(
    closes: DataFrame, test_from: datetime, min_examples: int
) -> DataFrame:
    """Fit an AR(1) model per symbol on the returns before ``test_from`` and compute its RMSE on the rest."""
    return_pairs = with_returns(closes, later=0, earlier=-1).filter(
        F.col("earlier").isNotNull()
    )
    is_test = F.col("window_start") >= timestamp_literal(test_from)
    examples = materialize(
        return_pairs.select("symbol", "earlier", "later", is_test.alias("is_test"))
    )
    coefficients = (
        examples.filter("not is_test")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("train_rows"),
            F.regr_intercept("later", "earlier").alias("intercept"),
            regression_slope("later", "earlier").alias("slope"),
        )
        .filter((F.col("train_rows") >= min_examples) & F.col("slope").isNotNull())
    )
    residual = F.col("later") - F.col("intercept") - F.col("slope") * F.col("earlier")
    test_by_symbol = salted_join(
        examples.filter("is_test"), coefficients, ["symbol"]
    ).groupBy("symbol")
    test_metrics = test_by_symbol.agg(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg(residual * residual)).alias("test_rmse"),
    )
    models = coefficients.join(test_metrics, "symbol", "left").fillna(0, ["test_rows"])
    return models.select(
        "symbol", "train_rows", "test_rows", "intercept", "slope", "test_rmse"
    )
