"""Normalized keys for matching supplier records."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName
from partledger.functions.text import null_to_empty
from partledger.vocabulary import NAME_SYNONYMS


def normalize_name(
    name: ColumnOrName, synonyms: Mapping[str, str] = NAME_SYNONYMS
) -> Column:
    """Uppercase the name, normalize whitespace and replace whole-word synonyms. Punctuation is preserved."""
    normalized = F.trim(F.regexp_replace(F.upper(name), r"(?U)\s+", " "))
    for word, replacement in synonyms.items():
        normalized = F.regexp_replace(
            normalized, rf"(?U)\b{re.escape(word)}\b", replacement
        )
    return normalized


def match_key(normalized_name: ColumnOrName, country: ColumnOrName) -> Column:
    """Build a ``NAME|country`` match key. A null name produces a null key, which never matches."""
    return F.concat(normalized_name, F.lit("|"), null_to_empty(country))


def tax_key(tax_id: ColumnOrName) -> Column:
    """Normalize a tax ID to uppercase ASCII letters and digits. Return null if the result is empty."""
    return F.nullif(F.upper(F.regexp_replace(tax_id, "[^A-Za-z0-9]+", "")), F.lit(""))
