"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def words(text: Column) -> Column:
    """Split the text into words, preserving order."""
    # Splitting on a single literal character is faster than matching a regex.
    for char in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines(text: Column) -> Column:
    """Split the text on line feeds. Empty text yields one empty line."""
    return F.split(text, "\n")


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of the text with ``replacement(span)``.

    Spans have ``start`` and exclusive ``end`` offsets in code points and must be sorted by start.
    Overlapping spans are merged and use the first span's replacement. Null spans are ignored.
    """

    def make_state(pieces: Column, position: Column) -> Column:
        return F.struct(pieces.alias("pieces"), position.cast("int").alias("position"))

    def apply_span(acc: Column, span: Column) -> Column:
        prefix = F.substr(text, acc.position + 1, span.start - acc.position)
        extended = F.concat(acc.pieces, F.array(prefix, replacement(span)))
        pieces = F.when(span.start >= acc.position, extended).otherwise(acc.pieces)
        return make_state(pieces, F.greatest(acc.position, span.end))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc.pieces, ""), F.substr(text, acc.position + 1))

    initial_state = make_state(F.array().cast("array<string>"), F.lit(0))
    return F.coalesce(F.aggregate(spans, initial_state, apply_span, finish), text)
