"""Small building blocks for larger column expressions."""

import sys
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def any_of(conditions: Iterable[Column]) -> Column:
    """True if any of ``conditions`` holds; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """The name of the first of ``conditions`` that holds, else ``otherwise``."""
    return F.coalesce(
        *(F.when(holds, label) for label, holds in conditions.items()), F.lit(otherwise)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a costly ``value`` once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """``value`` as a column of its own that later filters read instead of computing it again.

    The optimizer pushes a filter below a projection by copying the expression into it, but not below a
    generator. The result must stand at the top level of a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division towards minus infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def element_count(collection: Column) -> Column:
    """The size of an array or map; null for a null one, whether or not ANSI mode is on."""
    return F.when(collection.isNotNull(), F.size(collection))


def register_module_by_value(function: Callable) -> None:
    """Make what ``function`` uses of its module travel with tasks, so executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])


def apply_string_udf(
    function: Callable[..., object],
    result_type: DataType,
    text: Column,
    *arguments: object
) -> Column:
    """Call a Python ``function`` with every non-null text and ``arguments``, once per distinct text of a batch."""
    register_module_by_value(function)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = [function(one, *arguments) for one in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)(text)
