"""Helpers for nested data: compute flattened row counts, split arrays into child tables and rebuild structs."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from landfall.functions.expressions import any_of
from landfall.functions.names import column, columns
from landfall.operators.flatten import (
    ELEMENT_SUFFIX,
    FIELD_SEPARATOR,
    INDEX_SUFFIX,
    flatten_all_structs,
)


def flat_row_count(schema: StructType) -> Column:
    """Compute how many rows ``flatten_dataframe`` would produce per input row, without exploding it."""
    return _product(
        [
            _fanout(column(field.name), field.dataType)
            for field in schema
            if _contains_array(field.dataType)
        ]
    )


def split_into_tables(
    df: DataFrame,
    keys: Sequence[str],
    table_name: str,
    inherited_columns: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Normalize nested rows into the parent table ``table_name`` and one child table per array, at any depth.

    Each child table is named after its flattened array column and has one row per element, containing the
    ``keys``, the index in each enclosing array, and the element with its structs flattened. This avoids the
    Cartesian product of sibling arrays that a single flat table has. ``inherited_columns``, given as flattened
    names, are propagated to descendant tables to save consumers a join.
    """
    flattened = flatten_all_structs(df)
    array_columns = [
        field.name
        for field in flattened.schema
        if isinstance(field.dataType, ArrayType)
    ]
    parent_columns = [
        *keys,
        *(
            name
            for name in flattened.columns
            if name in inherited_columns and name not in keys
        ),
    ]
    tables = {table_name: flattened.drop(*array_columns)}
    for array in array_columns:
        index = array + INDEX_SUFFIX
        exploded = flattened.select(
            *columns(parent_columns),
            F.posexplode(column(array)).alias(index, array + ELEMENT_SUFFIX),
        )
        tables |= split_into_tables(
            exploded, [*parent_columns, index], array, inherited_columns
        )
    return tables


def nest_structs(df: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Rebuild structs from flattened ``parent.child`` columns. A struct is null if all its fields are null."""
    nested_columns = _nest({name: column(name) for name in df.columns}, sep)
    return df.select([value.alias(name) for name, value in nested_columns.items()])


def _nest(flat_columns: Mapping[str, Column], sep: str) -> dict[str, Column]:
    children_by_parent = defaultdict(dict)
    for name, value in flat_columns.items():
        parent, found_sep, child_path = name.partition(sep)
        children_by_parent[parent][child_path if found_sep else None] = value

    nested_columns = {}
    for parent, children in children_by_parent.items():
        if None not in children:
            fields = _nest(children, sep)
            has_value = any_of(value.isNotNull() for value in fields.values())
            nested_columns[parent] = F.when(
                has_value,
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )
        elif len(children) == 1:
            nested_columns[parent] = children[None]
        else:
            raise ValueError(
                f"{parent!r} names both a column and the parent of other columns"
            )
    return nested_columns


def _fanout(value: Column, data_type: DataType) -> Column:
    """Count flattened rows by multiplying across struct fields and map entries, and summing across array elements."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    match data_type:
        case ArrayType(elementType=item_type) if _contains_array(item_type):
            return F.greatest(
                one,
                F.aggregate(
                    value, zero, lambda acc, item: acc + _fanout(item, item_type)
                ),
            )
        case ArrayType():
            return F.greatest(one, F.size(value))
        case MapType(valueType=item_type):
            items = F.map_values(value)
            return F.greatest(
                one,
                F.aggregate(
                    items, one, lambda acc, item: acc * _fanout(item, item_type)
                ),
            )
        case _:
            fields = [field for field in data_type if _contains_array(field.dataType)]
            return _product(
                [_fanout(value[field.name], field.dataType) for field in fields]
            )


def _product(factors: Sequence[Column]) -> Column:
    return reduce(mul, factors, F.lit(1).cast("bigint"))


def _contains_array(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_array(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _contains_array(data_type.valueType)
    return isinstance(data_type, ArrayType)
