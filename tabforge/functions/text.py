"""String parsing on columns: titles, deck letters, ticket prefixes, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing spaces and tabs (Spark's ``trim`` only removes spaces).
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"
# Leading and trailing white space of any kind.
_EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def extract_title(name: Column) -> Column:
    """Honorific of a ``Surname, Title. Given`` name.

    The text after the first comma, up to the next comma, cut before its first
    dot and stripped of spaces and tabs. A name without a comma gives null.
    """
    comma = F.instr(name, ",")
    rest = F.substr(name, comma + 1)
    field = F.substring_index(rest, ",", 1)
    before_dot = F.substring_index(field, ".", 1)
    return F.when(comma > 0, strip_blanks(before_dot))


def first_letter(c: Column, default: str = "X") -> Column:
    """First character; a null or empty string gives ``default``."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(F.substring(c, 1, 1))


def token_prefix(c: Column, drop_chars: str = "./") -> Column:
    """Delete ``drop_chars``, then keep the text before the first space."""
    return F.substring_index(F.translate(c, drop_chars, ""), " ", 1)


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last ``.`` of the file name ('' if none)."""
    name = file_name(path)
    return F.lower(F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit("")))


def label_from_filename(name: Column) -> Column:
    """Class label of a file name: drop the extension, then every ``_digits`` run."""
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.regexp_replace(stem, "_[0-9]+", "")


def recode(c: Column, mapping: dict) -> Column:
    """Map values through a fixed dictionary; anything else gives null."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    return expr
