"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
from random import Random

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size count row rank score label digest locator claim keeper text_hash position bucket piece length pool offset
    part rendered list_id radius segment word place times kept source_key __range
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "É é 😀 \u00a0\u2003 \x00 \x1f \x85",
    "12 34 !?",
]


def generate_sentence(
    seed,
    num_words,
    syllables=("ta", "ri", "mon", "el", "ku", "sha", "o", "pen", "di", "vor"),
):
    """Generate a deterministic sentence of ``num_words`` synthetic words."""
    rng = Random(seed)
    text = " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return f"{text.capitalize()}."


def words_in(text):
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def ascii_lower(text):
    return text.translate(_LOWER)


def make_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions and quoting bugs in operators."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
