"""Splitting CSV record text into fields.

A record is split at commas outside double quotes. A quote toggles the quoted
state, so a quoted span is a quote, any non-quote characters, and a closing
quote (or the end of the record when the quote is never closed). A field that
starts and ends with a quote loses those quotes, and doubled quotes inside it
become one. The exact texts ``''``, ``NULL`` and ``null`` (quoted or not) are
the catalog's null tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-ins while splitting: MARK separates the parts, and ESCAPE starts the
# two-character codes of both characters where the text holds them itself.
MARK, ESCAPE = "\u0001", "\u0002"
# Texts that stand for a missing value in the catalog export.
NULL_TOKENS = ("", "NULL", "null")


def split_outside_quotes(text: Column, delimiter: str) -> Column:
    """Parts of ``text`` between the delimiters that stand outside double quotes.

    Cut at every quote, a text is outside quotes in the pieces at even places.
    No pattern matching is involved, so fields may have any length.
    """
    plain = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e")), F.lit(MARK), F.lit(ESCAPE + "m"))
    marked = F.transform(
        F.split(plain, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(delimiter), F.lit(MARK))).otherwise(piece),
    )
    parts = F.split(F.array_join(marked, '"'), MARK, -1)
    return F.transform(
        parts, lambda p: F.replace(F.replace(p, F.lit(ESCAPE + "m"), F.lit(MARK)), F.lit(ESCAPE + "e"), F.lit(ESCAPE))
    )


def split_fields(text: Column) -> Column:
    """Raw field texts of a record, quotes still in place."""
    return split_outside_quotes(text, ",")


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and turn doubled quotes into one."""
    enclosed = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def null_tokens(value: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value is one of ``tokens``, else the value unchanged."""
    return F.when(~value.isin(*tokens), value)


def field_values(text: Column) -> Column:
    """Unquoted field values of a record with null tokens turned into NULL."""
    return F.transform(split_fields(text), lambda f: null_tokens(unquote(f)))
