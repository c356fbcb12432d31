"""Vector arithmetic on ARRAY columns, kept inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Dot product of two arrays in DOUBLE; null when either array is null.

    Elements are multiplied pairwise and summed left to right.
    """
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_of_length(left: Column, right: Column, length: int) -> Column:
    """As :func:`dot`, for arrays of a known, moderate length.

    Spark compiles the sum of products, but interprets the functions of
    :func:`dot` element by element, which is slow where rows are many.
    """
    products = [F.get(left, i).cast("double") * F.get(right, i).cast("double") for i in range(length)]
    return sum(products, F.lit(0.0))
