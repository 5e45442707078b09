"""Flag parsing and code lookups. Matching is case- and whitespace-sensitive."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column
from partledger.vocabulary import UNKNOWN_LABEL


def parse_flag(value: ColumnOrName, marker: str = "Y") -> Column:
    """Return true if the value equals ``marker``, and false for anything else, including null."""
    return as_column(value).eqNullSafe(marker)


def is_allowed(value: ColumnOrName, allowed_values: Collection[str]) -> Column:
    """Return whether the value is in ``allowed_values``; false for null."""
    return F.coalesce(as_column(value).isin(*allowed_values), F.lit(False))


def map_codes(
    value: ColumnOrName, labels: Mapping[str, str], default: str | None = UNKNOWN_LABEL
) -> Column:
    """Map a code to its label, falling back to ``default`` for null or unmapped codes."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, as_column(value)), F.lit(default))
