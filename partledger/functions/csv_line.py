"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray and unclosed quotes. Ingested lines need strict validation instead, so that
malformed ones can be quarantined. Possessive quantifiers keep matching time linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields. Return null if the line is null, empty or malformed."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_LINE_PATTERN), F.transform(quoted_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
