"""Upserts with SQL ``MERGE`` semantics, implemented as DataFrame transformations with no writes.

A source row updates every matching target row, or is inserted if it has no match. Null keys never match.
Unmatched target rows are retained. Multiple source rows matching the same target row raise an error.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.functions.expressions import any_of
from landfall.functions.names import columns, quote
from landfall.operators.joins import lookup_join, skew_join_key

SOURCE, TARGET = "source", "target"

Assignments = Sequence[str] | Mapping[str, str]

_MATCHED = "__matched"
_IDENTITY = "__identity"


@dataclass(frozen=True)
class MergeRule:
    """Match conditions and actions for a merge. Expressions are SQL over ``source.column`` and ``target.column``.

    Attributes:
        keys: equi-join key columns. May be empty if ``match_condition`` fully defines the match.
        update: a mapping of columns to update expressions, or a list of columns to copy from the source.
        insert: like ``update``, for inserted rows. Unassigned columns are null. Defaults to copying all columns.
        match_condition: an additional join predicate. Include an equality to avoid a Cartesian product.
        update_condition: matched rows that fail it are left unchanged, and their source rows are not inserted.
        delete_condition: matched rows that satisfy it are deleted instead of updated.
        insert_condition: unmatched source rows that fail it are ignored.
        unique_source: skip the ambiguity check. The caller guarantees at most one match per target row.
    """

    keys: Sequence[str]
    update: Assignments
    insert: Assignments | None = None
    match_condition: str | None = None
    update_condition: str = "true"
    delete_condition: str = "false"
    insert_condition: str = "true"
    unique_source: bool = False

    def __post_init__(self) -> None:
        if not self.keys and self.match_condition is None:
            raise ValueError("A merge needs keys or a match condition")

    @property
    def on(self) -> str:
        """The full SQL join condition, combining ``keys`` and ``match_condition``."""
        predicates = [
            f"{TARGET}.{quote(key)} = {SOURCE}.{quote(key)}" for key in self.keys
        ]
        return " AND ".join(
            predicates
            + ([] if self.match_condition is None else [f"({self.match_condition})"])
        )

    def updates(self, target_columns: Sequence[str]) -> dict[str, str]:
        """Return the update expressions, keyed by target column."""
        return _resolve_assignments(self.update, target_columns)

    def inserts(self, target_columns: Sequence[str]) -> dict[str, str]:
        """Return the insert expressions, keyed by target column."""
        return _resolve_assignments(
            target_columns if self.insert is None else self.insert, target_columns
        )


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


def count_rows_per_key(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return one row per key, with its row count in ``count_column``."""
    return df.groupBy(*columns(keys)).agg(F.count("*").alias(count_column))


def require_unambiguous(target: DataFrame, source: DataFrame, rule: MergeRule) -> None:
    """Raise :class:`AmbiguousMergeError`, with examples, if a target row matches multiple source rows."""
    if rule.unique_source:
        return
    duplicate_keys = count_rows_per_key(source, rule.keys, "source_rows").filter(
        "source_rows > 1"
    )
    if duplicate_keys.isEmpty():
        return
    if rule.match_condition is None:
        conflicts = lookup_join(
            duplicate_keys,
            target.select(*columns(rule.keys)).distinct(),
            rule.keys,
            "left_semi",
        )
    else:
        matched = _join_target_and_source(
            target.distinct(), source, rule, "inner"
        ).select(f"{TARGET}.*")
        conflicts = count_rows_per_key(matched, target.columns, "source_rows").filter(
            "source_rows > 1"
        )
    if examples := conflicts.take(5):
        raise AmbiguousMergeError(
            f"Several source rows match one target row, for example {[row.asDict() for row in examples]}. "
            "Keep one source row per key."
        )


def merge_frames(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of merging ``source`` into ``target``.

    Uses a left join and an anti join because Spark cannot apply broadcast or skew join optimization to a full
    outer join. ``source`` is read several times, so materialize or cache it if it is expensive to compute.

    Raises:
        AmbiguousMergeError: if a target row matches multiple source rows.
    """
    require_unambiguous(target, source, rule)
    existing = (
        target.select(*columns(rule.keys)).distinct()
        if rule.match_condition is None
        else target
    )
    unmatched = source.alias(SOURCE).join(
        existing.alias(TARGET), F.expr(rule.on), "left_anti"
    )
    return apply_updates_and_deletes(target, source, rule).union(
        _project_inserts(unmatched, target.schema, rule)
    )


def classify_matches(
    target: DataFrame, source: DataFrame, rule: MergeRule, location: str
) -> DataFrame:
    """Identify the matched source rows and the ``location`` of each target row they change.

    ``location`` is null for no-op matches. Only ``location`` and the columns that the rule compares or assigns
    are read from ``target``.
    """
    is_changed = _is_matched_and(rule.delete_condition) | any_of(
        ~_updated_value(target.schema[name], rule, target.columns).eqNullSafe(
            _target_column(name)
        )
        for name in rule.updates(target.columns)
    )
    projection = _match_identity(source, rule).alias(_IDENTITY), F.when(
        is_changed, _target_column(location)
    ).alias(location)
    return (
        _join_target_and_source(target, source, rule, "inner")
        .select(*projection)
        .distinct()
    )


def apply_updates_and_deletes(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return ``target`` with the rule's updates and deletes applied."""
    joined = _join_target_and_source(target, source, rule, "left").filter(
        ~_is_matched_and(rule.delete_condition)
    )
    return joined.select(
        [
            _updated_value(field, rule, target.columns).alias(field.name)
            for field in target.schema
        ]
    )


def get_rows_to_insert(
    source: DataFrame, matches: DataFrame | None, schema: StructType, rule: MergeRule
) -> DataFrame:
    """Return the unmatched source rows to insert, projected to ``schema``.

    ``matches`` is the result of :func:`classify_matches`, or ``None`` if the target does not exist yet.
    """
    unmatched = source.alias(SOURCE)
    if matches is not None:
        unmatched = unmatched.join(
            matches.select(_IDENTITY),
            _match_identity(source, rule) == F.col(_IDENTITY),
            "left_anti",
        )
    return _project_inserts(unmatched, schema, rule)


def _resolve_assignments(
    assignments: Assignments, target_columns: Sequence[str]
) -> dict[str, str]:
    if unknown := [name for name in assignments if name not in target_columns]:
        raise ValueError(f"The target has no columns {unknown} to assign to")
    if isinstance(assignments, Mapping):
        return dict(assignments)
    return {name: f"{SOURCE}.{quote(name)}" for name in assignments}


def _join_target_and_source(
    target: DataFrame, source: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    """Join on the merge condition in a way that lets Spark split skewed target partitions."""
    predicates = [
        skew_join_key(_target_column(key))
        == skew_join_key(F.col(f"{SOURCE}.{quote(key)}"))
        for key in rule.keys
    ]
    flagged_source = source.withColumn(_MATCHED, F.lit(True)).alias(SOURCE)
    return target.alias(TARGET).join(
        flagged_source, [*predicates, F.expr(rule.match_condition or "true")], how
    )


def _match_identity(source: DataFrame, rule: MergeRule) -> Column:
    """Return a struct of the source columns that determine whether a row matches."""
    return F.struct(
        *(
            f"{SOURCE}.{quote(name)}"
            for name in (source.columns if rule.match_condition else rule.keys)
        )
    )


def _target_column(name: str) -> Column:
    return F.col(f"{TARGET}.{quote(name)}")


def _is_matched_and(condition: str) -> Column:
    return F.expr(f"{_MATCHED} IS NOT NULL AND ({condition}) <=> true")


def _updated_value(
    field: StructField, rule: MergeRule, target_columns: Sequence[str]
) -> Column:
    update_expr = rule.updates(target_columns).get(field.name)
    if update_expr is None:
        return _target_column(field.name)
    return F.when(
        _is_matched_and(rule.update_condition), F.expr(update_expr).cast(field.dataType)
    ).otherwise(_target_column(field.name))


def _project_inserts(
    unmatched: DataFrame, schema: StructType, rule: MergeRule
) -> DataFrame:
    insert_exprs = rule.inserts(schema.names)
    values = [
        F.expr(insert_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return unmatched.filter(rule.insert_condition).select(values)
