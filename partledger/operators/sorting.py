"""Sort large tables of short values with a small shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _ESCAPE = "\x1f", "\x1e"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}
_NULL_MARKER = _ESCAPE


def sort_compactly(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows.orderBy(*keys)`` for a stored frame of text, integer and decimal columns.

    A shuffled row spends eight bytes on each column and pads each text, and that compresses badly. Here a row travels
    as one line of text, from which the range that it belongs to is read as well.
    """
    types = dict(rows.dtypes)
    texts = [
        _escape(rows[name]) if kind == "string" else rows[name].cast("string")
        for name, kind in types.items()
    ]
    lines = rows.select(
        F.concat_ws(
            _SEPARATOR, *[F.coalesce(text, F.lit(_NULL_MARKER)) for text in texts]
        ).alias("line")
    )

    def key_of_line(name: str) -> Column:
        head = F.substring_index("line", _SEPARATOR, rows.columns.index(name) + 1)
        return _decode_cell(F.substring_index(head, _SEPARATOR, -1), types[name])

    cells = lines.repartitionByRange(*map(key_of_line, keys)).select(
        F.split("line", _SEPARATOR).alias("cells")
    )
    columns = [
        _decode_cell(F.col("cells")[place], types[name]).alias(name)
        for place, name in enumerate(types)
    ]
    return cells.select(*columns).sortWithinPartitions(*keys)


def _escape(text: Column) -> Column:
    """The text without separators. Looking for a character is much cheaper than replacing it."""
    safe = text
    for plain, escaped in _ESCAPE_SEQUENCES.items():
        safe = F.replace(safe, F.lit(plain), F.lit(escaped))
    return F.when(text.contains(_ESCAPE) | text.contains(_SEPARATOR), safe).otherwise(
        text
    )


def _decode_cell(cell: Column, data_type: str) -> Column:
    text = cell
    for plain, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return (
        F.when(~cell.contains(_ESCAPE), cell)
        .when(cell != _NULL_MARKER, text)
        .cast(data_type)
    )
