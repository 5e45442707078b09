"""String helpers for null and blank handling, message templates, tokenization and record hashing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column


def null_to_empty(value: ColumnOrName) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def is_blank(value: ColumnOrName) -> Column:
    """Return whether the value is null, empty or only spaces. Tabs and other whitespace are not considered blank."""
    return F.trim(null_to_empty(value)) == ""


def blank_to_null(value: ColumnOrName) -> Column:
    """Replace blank values with null and leave all others unchanged."""
    return F.when(F.trim(value) != "", as_column(value))


def has_visible_text(value: ColumnOrName) -> Column:
    """Return whether the value contains any character other than Unicode whitespace; false for null."""
    return null_to_empty(value).rlike(r"(?U)\S")


def ascii_upper(value: ColumnOrName) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    return F.translate(value, string.ascii_lowercase, string.ascii_uppercase)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with the given expression, or else the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(null_to_empty(values.get(name, name)))
    return F.concat(*parts)


def word_set(value: ColumnOrName) -> Column:
    """Tokenize the full text into distinct lowercase words, defined as runs of Unicode letters and digits."""
    words = F.regexp_extract_all(value, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def join_sorted(values: Column) -> Column:
    """Sort an array of strings by code point and join them with commas."""
    return F.array_join(F.sort_array(values), ",")


def record_hash(*fields: ColumnOrName) -> Column:
    """Compute a deterministic SHA-256 hash of the fields.

    Each field is length-prefixed, so moving text between adjacent fields, or replacing a null with an empty string,
    changes the hash.
    """
    string_cols = [as_column(field).cast("string") for field in fields]
    encoded = [
        F.coalesce(F.concat(F.length(col).cast("string"), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    ]
    return F.sha2(F.concat(*encoded), 256)
