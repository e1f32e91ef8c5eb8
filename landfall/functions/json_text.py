"""Fallback JSON parser with no depth or length limits, for rare payloads that Spark's parsers cannot handle."""

import json
import re
from collections.abc import Iterator

# Maximum string length that Spark supports.
MAX_TEXT_LENGTH = 2**31 - 16

# Longer than any declared field name, so a truncated key cannot match one.
_NAME_PREFIX_LENGTH = 1000

_TOKEN_PATTERN = re.compile(
    r"[ \t\r\n]*+(?:"
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")(?P<colon>[ \t\r\n]*+:)?'
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<boolean>true|false)|(?P<null>null)|(?P<object>\{[ \t\r\n]*+\})|(?P<array>\[[ \t\r\n]*+\])"
    r"|(?P<mark>.|\Z))",
    re.DOTALL,
)

PathSegments = list[str | int]


def leaves(text: str) -> list[tuple] | None:
    """Return each leaf's path, positions, type and value, or ``None`` unless ``text`` is exactly one strict JSON object."""
    raw_leaves = []
    try:
        for segments, json_type, literal in _iter_leaves(text):
            path = "".join(
                "[]" if isinstance(segment, int) else f".{segment}"
                for segment in segments
            )[1:]
            raw_leaves.append(
                (
                    path,
                    ",".join(
                        str(segment) for segment in segments if isinstance(segment, int)
                    ),
                    json_type,
                    literal,
                )
            )
    except ValueError:
        return None
    decoders = {"string": _decode_literal, "number": plain_decimal, "boolean": str}
    return [
        (
            *location,
            json_type,
            decoders[json_type](literal) if json_type in decoders else None,
        )
        for *location, json_type, literal in raw_leaves
    ]


def skeleton(text: str, levels: int) -> str | None:
    """Return a minimal object with the same keys and value types down to ``levels``, or ``None`` for a non-object.

    Short integers are preserved and other numbers become ``0.5``. Strings and deeper containers are emptied, and long
    keys are truncated.
    """
    root = {}
    try:
        for segments, json_type, literal in _iter_leaves(text):
            parent, depth = root, 1
            while depth < min(len(segments), levels) and isinstance(
                segments[depth], str
            ):
                if not isinstance(
                    parent.get(key := segments[depth - 1][:_NAME_PREFIX_LENGTH]), dict
                ):
                    parent[key] = {}
                parent, depth = parent[key], depth + 1
            if depth < len(segments):
                literal = "{}" if isinstance(segments[depth], str) else "[]"
            elif json_type == "string" or (
                json_type == "number" and not re.fullmatch("-?[0-9]{1,19}", literal)
            ):
                literal = '""' if json_type == "string" else "0.5"
            parent[segments[depth - 1][:_NAME_PREFIX_LENGTH]] = json.loads(literal)
    except ValueError:
        return None
    return json.dumps(root)


def plain_decimal(literal: str) -> str:
    """Format a JSON number in plain decimal notation, without an exponent or redundant zeros.

    Raises:
        OverflowError: if the result is too long to be stored.
    """
    sign, integer_part, fraction, exponent = re.fullmatch(
        r"(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)", literal
    ).groups()
    digits = (integer_part + fraction).lstrip("0")
    if not digits:
        return "0"
    decimal_pos = len(digits) - len(fraction) + float(exponent or 0)
    if abs(decimal_pos) + len(digits) + 3 > MAX_TEXT_LENGTH:
        raise OverflowError(
            f"The number {literal[:40]} has too many digits to be stored in plain decimals"
        )
    decimal_pos = int(decimal_pos)
    digits = digits.rstrip("0")
    if decimal_pos <= 0:
        return f"{sign}0.{'0' * -decimal_pos}{digits}"
    return f"{sign}{digits[:decimal_pos].ljust(decimal_pos, '0')}.{digits[decimal_pos:]}".removesuffix(
        "."
    )


def _iter_leaves(text: str) -> Iterator[tuple[PathSegments, str, str]]:
    """Yield each leaf's path segments, type and literal. Raise ``ValueError`` unless ``text`` is one strict object."""
    if not text.lstrip(" \t\r\n").startswith("{"):
        raise ValueError("Not an object")
    segments, expected = [], "value"
    for token in _TOKEN_PATTERN.finditer(text):
        token_type = token.lastgroup
        delimiter = token["mark"]
        in_array = bool(segments) and isinstance(segments[-1], int)
        if expected == "name" and token_type == "colon":
            segments[-1], expected = _decode_literal(token["string"]), "value"
        elif expected == "value" and delimiter in ("{", "["):
            segments.append("" if delimiter == "{" else 0)
            expected = "name" if delimiter == "{" else "value"
        elif expected == "value" and token_type not in ("mark", "colon"):
            expected = "end"
            if segments:
                yield segments, token_type, token[token_type]
        elif expected == "end" and segments and delimiter == ",":
            segments[-1], expected = (
                (segments[-1] + 1, "value") if in_array else ("", "name")
            )
        elif expected == "end" and segments and delimiter == ("]" if in_array else "}"):
            segments.pop()
        elif expected == "end" and not segments and delimiter == "":
            return
        else:
            raise ValueError(f"Not JSON at character {token.start()}")


def _decode_literal(literal: str) -> str:
    """Decode a JSON string literal. Unpaired surrogates, which UTF-8 cannot encode, become ``?`` as in Spark."""
    return (
        json.loads(literal).encode(errors="replace").decode()
        if "\\" in literal
        else literal[1:-1]
    )
