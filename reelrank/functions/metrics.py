"""Regression metrics as aggregate expressions.

``rmse``, ``mse`` and ``mae`` are lower-is-better; ``r2`` is higher-is-better.
With ``e = label - prediction`` these equal Spark's ``RegressionEvaluator``.
All are one ``agg`` with partial (map-side) aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGER_IS_BETTER = {"rmse": False, "mse": False, "mae": False, "r2": True}


def metric_columns(label: str = "rating", prediction: str = "prediction") -> dict[str, Column]:
    """Aggregate columns n, rmse, mse, mae and r2 over the rows of a group."""
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    n = F.count(F.lit(1))
    mse = F.when(n > 0, F.avg(e * e))
    var = F.var_pop(F.col(label).cast("double"))
    return {
        "n": n,
        "rmse": F.sqrt(mse),
        "mse": mse,
        "mae": F.when(n > 0, F.avg(F.abs(e))),
        "r2": F.when((n > 0) & (var != 0), F.lit(1.0) - mse / var),
    }


def is_real(c: Column) -> Column:
    """True when the value is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
