r"""Render conversations as training text with round-trip validation, using only DataFrame operations.

The grammar, in which neither a label nor a text contains ``###`` or ``</turn>``::

    conversation = { "### " label ": " text "</turn>" newline }
    label        = "System" | "User" | "Assistant" | "@" any other role

A backslash escapes the next character. Each turn is first rendered unescaped, parsed, and compared with its source.
On a mismatch, it is retried with one more class of conflicting content escaped, until it round-trips. Ordinary text
is therefore unchanged. The concatenated turns are validated once more, and a mismatch raises an error.

Inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a null ``conv_id`` are
dropped. A null role or text is treated as empty, and a null turn sorts last. Rows with duplicate turn numbers are all
kept, ordered by role and then text. Empty input produces an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_pushdown_barrier, floor_div, let

OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>\n"
ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
OTHER_ROLE = "@"

# Patterns to escape, in the order they are tried: backslashes, turn delimiters, and the label separator.
_TEXT_CONFLICTS = (r"\\", r"(?<=#)#|(?<=<)/(?=turn>)")
_ROLE_CONFLICTS = (*_TEXT_CONFLICTS, "(?<=:) ")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, the ``formatted`` text and its ``loss_mask``.

    Each conversation is split into parts by turn number, to distribute very large ones across tasks. Concatenating
    them in ``part`` order gives the full text. The mask lists the zero-based ``start`` and the ``length``, in code
    points within the part, of each text from ``trained_role``.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    rows = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        floor_div(turn_number, turns_per_part).alias("part"),
        turn_number.alias("turn"),
        role,
        text,
    )
    # Render after the only shuffle, so that just one copy of each text is shuffled.
    rendered = with_pushdown_barrier(render_turn(F.col("role"), F.col("text")))
    rows = rows.repartition("conv_id", "part").withColumn("rendered", rendered)

    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    rows = rows.withColumn(
        "end",
        F.sum(F.length("rendered")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    length = (
        F.length("rendered")
        - (F.instr("rendered", SEPARATOR) - 1 + len(SEPARATOR))
        - len(CLOSE)
    )
    span = F.struct(
        (F.col("end") - len(CLOSE) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    loss_span = F.when(F.col("role") == trained_role, span).alias("span")
    entry = F.struct(
        "end", "rendered", F.struct("role", "text").alias("source"), loss_span
    )

    parts = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    parts = parts.withColumn("formatted", F.array_join("entries.rendered", ""))
    error = F.raise_error(
        F.format_string("Conversation %s does not parse back to its turns", "conv_id")
    )
    validated = F.when(
        parse_turns(F.col("formatted")) == F.col("entries.source"), F.col("formatted")
    ).otherwise(error)
    loss_mask = F.array_compact("entries.span")
    return parts.select(
        "conv_id", "part", validated.alias("formatted"), loss_mask.alias("loss_mask")
    )


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips to ``role`` and ``text``."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_render(level: int) -> Column:
        custom_label = F.concat(
            F.lit(OTHER_ROLE), _escape(role, _ROLE_CONFLICTS[:level])
        )
        label = _map_values(role, ROLE_LABELS, custom_label)
        rendered = F.concat(
            F.lit(OPEN),
            label,
            F.lit(SEPARATOR),
            _escape(text, _TEXT_CONFLICTS[:level]),
            F.lit(CLOSE),
        )
        return let(rendered, lambda turn: F.when(parse_turns(turn) == expected, turn))

    return F.coalesce(*map(try_render, range(len(_ROLE_CONFLICTS) + 1)))


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn, returning null for a malformed or unterminated turn."""

    def parse_turn(turn: Column) -> Column:
        separator_pos = F.instr(turn, SEPARATOR)
        label = F.substr(turn, F.lit(len(OPEN) + 1), separator_pos - len(OPEN) - 1)
        custom_role = F.when(
            label.startswith(OTHER_ROLE),
            unescape(F.substr(label, F.lit(len(OTHER_ROLE) + 1))),
        )
        role = _map_values(
            label,
            {role_label: name for name, role_label in ROLE_LABELS.items()},
            custom_role,
        )
        has_delimiter = F.substr(turn, F.lit(2)).contains(OPEN.strip()) | turn.contains(
            CLOSE.strip()
        )
        text = unescape(F.substr(turn, separator_pos + len(SEPARATOR)))
        is_valid = turn.startswith(OPEN) & role.isNotNull() & ~has_delimiter
        return F.when(is_valid, F.struct(role.alias("role"), text.alias("text")))

    def parse_segments(segments: Column) -> Column:
        parsed = F.transform(F.slice(segments, 1, F.size(segments) - 1), parse_turn)
        return F.when(F.element_at(segments, -1) == "", parsed).otherwise(
            F.concat(parsed, F.array(F.lit(None)))
        )

    return let(F.split(formatted, CLOSE, -1), parse_segments)


def unescape(text: Column) -> Column:
    """Replace each backslash escape with the character that follows the backslash."""
    return F.when(
        text.contains("\\"), F.regexp_replace(text, r"(?s)\\(.?)", "$1")
    ).otherwise(text)


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape and concatenate the text spans selected by ``loss_mask``."""
    spans = F.transform(
        loss_mask,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(spans, "")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute audit metrics per conversation, using only the formatted text and its loss mask.

    Returns ``n_turns``; ``turns_sha256`` over the roles and texts, each followed by a newline; ``loss_chars`` and
    ``loss_sha256`` of the masked text; and ``formatted_chars``. SHA-256 does not support partial aggregation, so this
    audit, unlike formatting, requires each conversation to fit in one row.
    """
    turns = parts.withColumn(
        "turns", with_pushdown_barrier(parse_turns(F.col("formatted")))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    masked = masked_text(F.col("formatted"), F.col("loss_mask"))
    parsed = turns.withColumn(
        "read",
        F.struct("part", F.array_join(lines, "").alias("turns"), masked.alias("loss")),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list("read")).alias("read"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(value: Column, patterns: tuple[str, ...]) -> Column:
    return F.regexp_replace(value, "|".join(patterns), r"\\$0") if patterns else value


def _map_values(value: Column, mapping: dict[str, str], default: Column) -> Column:
    return reduce(
        lambda acc, key: F.when(value == key, mapping[key]).otherwise(acc),
        mapping,
        default,
    )
