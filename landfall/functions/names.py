"""Helpers for column names containing dots, brackets, arrows or backticks, such as those produced by flattening."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote ``name`` so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal ``name``."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with the literal ``names``."""
    return [column(name) for name in names]


def deduplicate_names(names: Sequence[str], case_sensitive: bool = False) -> list[str]:
    """Make ``names`` unique by appending the first unused suffix (``#2``, ``#3``, ...) to each later duplicate."""
    normalize = str if case_sensitive else str.lower
    reserved = set(map(normalize, names))
    seen = set()
    result = []
    for name in names:
        if normalize(name) in seen:
            name += next(
                f"#{suffix}"
                for suffix in count(2)
                if normalize(f"{name}#{suffix}") not in reserved
            )
        seen.add(normalize(name))
        reserved.add(normalize(name))
        result.append(name)
    return result


def find_name_collisions(
    names: Sequence[str], case_sensitive: bool = False
) -> set[str]:
    """Return the ``names`` that would collide as columns of the same table."""
    normalize = str if case_sensitive else str.lower
    name_counts = Counter(map(normalize, names))
    return {name for name in names if name_counts[normalize(name)] > 1}
