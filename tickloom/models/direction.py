"""A logistic regression, pooled across all symbols, that predicts whether the next minute closes up."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, timestamp_literal
from tickloom.models.linear import Term, fit_logistic
from tickloom.operators.returns import with_returns
from tickloom.sources.workspace import materialize

# Scale of the asinh transform. Larger returns are compressed so that a few bad prices can't dominate the fit.
_TYPICAL_RETURN = 0.001

# Prior mean and standard deviation of each feature's weight, most recent return first. The priors assume weak momentum
# and little predictive value in older returns.
_FEATURES = {
    "last_move": (0.1, 0.05),
    "move_before": (0.0, 0.02),
    "move_before_that": (0.0, 0.01),
}
_DRIFT_PRIOR_STDDEV = 0.2


def predict_direction(closes: DataFrame, score_from: datetime) -> DataFrame:
    """Train on the candles before ``score_from``, then score each remaining minute whose next return is nonzero."""
    returns = with_returns(
        closes, next_move=1, **{name: -lag for lag, name in enumerate(_FEATURES)}
    )
    examples = materialize(
        returns.filter(
            F.col("last_move").isNotNull() & (F.col("next_move") != 0)
        ).select(
            "symbol",
            "window_start",
            (F.col("next_move") > 0).alias("went_up"),
            *[
                F.asinh(F.coalesce(name, F.lit(0.0)) / _TYPICAL_RETURN).alias(name)
                for name in _FEATURES
            ],
        )
    )
    terms = [
        Term(F.lit(1.0), 0.0, _DRIFT_PRIOR_STDDEV),
        *(Term(F.col(name), *prior) for name, prior in _FEATURES.items()),
    ]
    # The label comes from the next minute's candle, which must also precede the cutoff to avoid leakage.
    train_examples = examples.filter(
        F.col("window_start") < timestamp_literal(score_from - MINUTE)
    )
    probability_up = fit_logistic(train_examples, terms, F.col("went_up")).alias(
        "probability_up"
    )
    test_examples = examples.filter(
        F.col("window_start") >= timestamp_literal(score_from)
    )
    return test_examples.select("symbol", "window_start", "went_up", probability_up)
