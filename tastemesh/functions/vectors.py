"""Operations on short dense vectors stored in array columns.

The length is passed in so that each operation unrolls into plain arithmetic that supports
code generation; ``aggregate`` and ``zip_with`` would be interpreted for every row.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, sqrt, when

from tastemesh.functions.numeric import as_column


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def entries(vector: Column | str, length: int) -> list[Column]:
    vector = as_column(vector)
    return [get(vector, index) for index in range(length)]


def dot(left: Column | str, right: Column | str, length: int) -> Column:
    return total(a * b for a, b in zip(entries(left, length), entries(right, length)))


def norm(vector: Column | str, length: int) -> Column:
    return sqrt(dot(vector, vector, length))


def squared_distance(left: Column | str, right: Column | str, length: int) -> Column:
    return total(
        (a - b) * (a - b) for a, b in zip(entries(left, length), entries(right, length))
    )


def divide_or_zero(vector: Column | str, divisor: Column | str, length: int) -> Column:
    """Divide a vector by a scalar, returning the zero vector if the divisor is 0."""
    divisor = as_column(divisor)
    return array(
        *(
            when(divisor == 0, 0.0).otherwise(entry / divisor)
            for entry in entries(vector, length)
        )
    )


def vector_sum(
    vector: Column | str, length: int, weight: Column | float = 1.0
) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of a group's vectors."""
    return array(*(F.sum(entry * weight) for entry in entries(vector, length)))
