"""Flatten structs, arrays and maps into scalar columns.

A flattened column name is the path to its value, and segments can be combined (``subjects[].grades_index``):

    parent.child    struct field
    parent[]        array element, one row each
    parent_index    zero-based index of that element, if requested
    parent->key     map value for one key

Flattening never shuffles the data. The only job it triggers discovers the keys of all maps, at all depths, and reads
nothing else; pass the keys explicitly to skip it. Exploding sibling arrays produces their Cartesian product: see
:mod:`landfall.operators.nesting` for ways to measure and avoid that.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from landfall.functions.names import (
    find_name_collisions,
    column,
    deduplicate_names,
    quote,
)

FIELD_SEPARATOR = "."
ELEMENT_SUFFIX = "[]"
INDEX_SUFFIX = "_index"
KEY_SEPARATOR = "->"

MAX_MAP_KEYS = 2000

_NESTED_TYPES = (StructType, ArrayType, MapType)


class TooManyKeysError(ValueError):
    """The number of distinct map keys exceeds the limit on generated columns."""


class NameCollisionError(ValueError):
    """Two flattened columns would have the same name."""


class _Part(NamedTuple):
    """A column or nested value, with its flattened name and data type."""

    name: str
    value: Column
    data_type: DataType

    def fields(self, separator: str = FIELD_SEPARATOR) -> list["_Part"]:
        return [
            _Part(
                self.name + separator + field.name,
                self.value[field.name],
                field.dataType,
            )
            for field in self.data_type
        ]

    def entries(self, keys: Sequence, separator: str = KEY_SEPARATOR) -> list["_Part"]:
        key_type = self.data_type.keyType
        value_type = self.data_type.valueType
        if isinstance(key_type, _NESTED_TYPES):
            raise ValueError(
                f"The keys of map {self.name!r} are nested and cannot name columns"
            )
        cast_key = (
            str if key_type == StringType() else lambda key: F.lit(key).cast(key_type)
        )
        return [
            _Part(f"{self.name}{separator}{key}", self.value[cast_key(key)], value_type)
            for key in keys
        ]


def get_complex_fields(df: DataFrame) -> dict[str, DataType]:
    """Return the top-level struct, array and map columns of ``df`` with their types, in schema order."""
    return {
        part.name: part.data_type
        for part in _get_column_parts(df)
        if isinstance(part.data_type, _NESTED_TYPES)
    }


def flatten_dataframe(
    df: DataFrame,
    sort_columns: bool = False,
    add_array_index: bool = False,
    *,
    map_keys: Mapping[str, Sequence] | None = None,
    max_keys: int = MAX_MAP_KEYS,
    number_collisions: bool = False,
) -> DataFrame:
    """Flatten every struct, array and map of ``df``, at any depth.

    Columns are returned in breadth-first order: top-level scalars first, then each level of nesting. Rows with
    a null or empty array are kept, with null values.

    Args:
        sort_columns: order the columns by their quoted names instead.
        add_array_index: add the index of every array element.
        map_keys: the keys of every map by its flattened name, such as ``{"m": ["a"], "m->a": ["x", "y"]}``.
            Required for streams, and whenever the output schema must not depend on the data.
        max_keys: the maximum number of keys to discover across all maps before raising :class:`TooManyKeysError`.
        number_collisions: when flattened names collide (e.g. keys that differ only in case), keep the first name
            and suffix the rest with ``#2``, ``#3`` and so on, instead of raising :class:`NameCollisionError`.
    """
    discovered_keys = _find_map_keys(df, max_keys) if map_keys is None else None
    exploded, leaves, queue = df, [], deque(_get_column_parts(df))
    while queue:
        part = queue.popleft()
        match part.data_type:
            case StructType():
                queue += part.fields()
            case MapType() if discovered_keys is not None:
                queue += part.entries(
                    _sort_map_keys(discovered_keys[part.name], part.data_type)
                )
            case MapType() if part.name in map_keys:
                queue += part.entries(map_keys[part.name])
            case MapType():
                raise ValueError(f"map_keys has no entry for the map {part.name!r}")
            case ArrayType(elementType=element_type):
                index, element = (
                    f"__flat_{role}_{len(exploded.columns)}"
                    for role in ("index", "element")
                )
                exploded = exploded.select(
                    "*", F.posexplode_outer(part.value).alias(index, element)
                )
                if add_array_index:
                    queue.append(
                        _Part(part.name + INDEX_SUFFIX, F.col(index), IntegerType())
                    )
                queue.append(
                    _Part(part.name + ELEMENT_SUFFIX, F.col(element), element_type)
                )
            case _:
                leaves.append(part)
    if number_collisions:
        names = deduplicate_names(
            [leaf.name for leaf in leaves], _is_case_sensitive(df)
        )
        leaves = [
            leaf._replace(name=name) for leaf, name in zip(leaves, names, strict=True)
        ]
    if sort_columns:
        leaves.sort(key=lambda leaf: quote(leaf.name))
    return _project(exploded, leaves)


def flatten_all_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs, preserving column order. Arrays, maps and the row count are unchanged."""

    def get_leaves(part: _Part) -> list[_Part]:
        if isinstance(part.data_type, StructType):
            return [leaf for field in part.fields() for leaf in get_leaves(field)]
        return [part]

    return _project(
        df, [leaf for part in _get_column_parts(df) for leaf in get_leaves(part)]
    )


def flatten_structs(
    df: DataFrame, col_name: str, *, sep: str = FIELD_SEPARATOR
) -> DataFrame:
    """Replace a struct column with one column per field, appended at the end. A null struct yields null fields."""
    struct_part, other_parts = _split_off_column(df, col_name, StructType)
    return _project(df, other_parts + struct_part.fields(sep))


def explode_arrays(
    df: DataFrame,
    col_name: str,
    add_array_index: bool = False,
    sep: str = ELEMENT_SUFFIX,
) -> DataFrame:
    """Explode an array column into one row per element. Rows with a null or empty array are kept, with null values."""
    array_part, other_parts = _split_off_column(df, col_name, ArrayType)
    new_names = (
        [col_name + INDEX_SUFFIX, col_name + sep]
        if add_array_index
        else [col_name + sep]
    )
    _require_unique_names(df, [part.name for part in other_parts] + new_names)
    explode = F.posexplode_outer if add_array_index else F.explode_outer
    return df.select(
        *(part.value for part in other_parts),
        explode(array_part.value).alias(*new_names),
    )


def flatten_maps(
    df: DataFrame,
    col_name: str,
    sep: str = KEY_SEPARATOR,
    *,
    keys: Sequence | None = None,
    max_keys: int = MAX_MAP_KEYS,
) -> DataFrame:
    """Replace a map column with one column per key, appended at the end. Missing keys yield null.

    If ``keys`` is omitted, all keys in the data are used, in ascending order. Finding more than ``max_keys`` raises
    :class:`TooManyKeysError`.
    """
    map_part, other_parts = _split_off_column(df, col_name, MapType)
    if keys is None:
        top_level_keys = next(
            _explode_map_keys(df, F.lit(col_name), map_part.value, map_part.data_type)
        )
        keys = _sort_map_keys(
            _collect_distinct_keys([top_level_keys], max_keys)[col_name],
            map_part.data_type,
        )
    return _project(df, other_parts + map_part.entries(keys, sep))


def collect_keys(keys: DataFrame, max_keys: int) -> list[Row]:
    """Collect ``keys``, one row per output column. Raise :class:`TooManyKeysError` if there are over ``max_keys``."""
    rows = keys.take(max_keys + 1)
    if len(rows) > max_keys:
        raise TooManyKeysError(
            f"Over {max_keys} distinct map keys; name the keys you need or raise max_keys"
        )
    return rows


def _get_column_parts(df: DataFrame) -> list[_Part]:
    return [
        _Part(field.name, column(field.name), field.dataType) for field in df.schema
    ]


def _split_off_column(
    df: DataFrame, name: str, expected_type: type[DataType]
) -> tuple[_Part, list[_Part]]:
    parts = {part.name: part for part in _get_column_parts(df)}
    target = parts.pop(name, None)
    if target is None or not isinstance(target.data_type, expected_type):
        raise ValueError(
            f"There is no {expected_type.typeName()} column {name!r} in {df.schema.simpleString()}"
        )
    return target, list(parts.values())


def _project(df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
    _require_unique_names(df, [part.name for part in parts])
    return df.select([part.value.alias(part.name) for part in parts])


def _is_case_sensitive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"


def _require_unique_names(df: DataFrame, names: Sequence[str]) -> None:
    if collisions := find_name_collisions(names, _is_case_sensitive(df)):
        raise NameCollisionError(
            f"Flattening would give several columns the same name: {sorted(collisions)}"
        )


def _sort_map_keys(keys: Sequence[str], map_type: MapType) -> list[str]:
    return sorted(keys, key=int if isinstance(map_type.keyType, IntegralType) else str)


def _find_map_keys(df: DataFrame, max_keys: int) -> dict[str, list[str]]:
    """Return the keys of every map in ``df`` as strings, grouped by the map's flattened name."""
    key_dfs = (
        _explode_map_keys(df, F.lit(part.name), part.value, part.data_type)
        for part in _get_column_parts(df)
    )
    return _collect_distinct_keys(list(chain.from_iterable(key_dfs)), max_keys)


def _explode_map_keys(
    df: DataFrame, name: Column, value: Column, data_type: DataType
) -> Iterator[DataFrame]:
    """Yield a DataFrame for each map in ``value``, outermost first, with a (flattened name, key) row per entry.

    Each map is traversed independently, which avoids a Cartesian product of sibling arrays.
    """
    if not _contains_map(data_type):
        return
    df = df.select(name.alias("name"), value.alias("value"))
    name = F.col("name")
    value = F.col("value")
    match data_type:
        case StructType():
            for field in data_type:
                field_name = F.concat(name, F.lit(FIELD_SEPARATOR + field.name))
                yield from _explode_map_keys(
                    df, field_name, value[field.name], field.dataType
                )
        case ArrayType(elementType=element_type):
            yield from _explode_map_keys(
                df,
                F.concat(name, F.lit(ELEMENT_SUFFIX)),
                F.explode(value),
                element_type,
            )
        case MapType(valueType=value_type):
            entries = df.select(name, F.explode(value).alias("key", "value"))
            key = F.col("key").cast("string")
            yield entries.select(name, key)
            yield from _explode_map_keys(
                entries, F.concat(name, F.lit(KEY_SEPARATOR), key), value, value_type
            )


def _collect_distinct_keys(
    key_dfs: Sequence[DataFrame], max_keys: int
) -> dict[str, list[str]]:
    if any(key_df.isStreaming for key_df in key_dfs):
        raise ValueError("The map keys of a stream cannot be discovered; name them")
    keys_by_map = defaultdict(list)
    if key_dfs:
        for map_name, key in collect_keys(
            reduce(DataFrame.union, key_dfs).distinct(), max_keys
        ):
            keys_by_map[map_name].append(key)
    return keys_by_map


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    return isinstance(data_type, MapType)
