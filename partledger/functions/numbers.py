"""Number parsing and exact arithmetic. Rounding always applies to the exact value, with ties away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(13,2)"
TOTAL_TYPE = "decimal(38,2)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def parse_number(text: ColumnOrName, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a plain decimal string. Return null for other formats (``12,5``, ``1e3``, ``NaN``) or on overflow."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(data_type))


def sum_or_zero(value: ColumnOrName, data_type: str = TOTAL_TYPE) -> Column:
    """Aggregate values into an exact sum, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(value)).cast(data_type)


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``100 * part / whole`` for two counts to one decimal place using integer math; null if ``whole`` is 0."""
    part, whole = as_column(part), as_column(whole)
    return F.when(
        whole > 0, F.call_function("div", part * 2000 + whole, whole * 2) / 10.0
    )


def extended_cost(quantity: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Compute ``quantity * unit_cost``, rounded once to cents.

    Spark reduces the scale of a high-precision decimal product to six, which would cause double rounding. Multiplying
    by an integer number of cents does not increase the scale, so the product is exact.
    """
    cents = (as_column(unit_cost) * 100).cast("decimal(13,0)")
    return (F.round(as_column(quantity) * cents) * Decimal("0.01")).cast(TOTAL_TYPE)


def scale_quantity(
    quantity: ColumnOrName, factor: ColumnOrName, divisor: ColumnOrName
) -> Column:
    """Compute ``quantity * factor / divisor`` for non-negative decimals of scale 3, rounded once to the same scale."""
    quantity, factor, divisor = (
        (as_column(value) * 1000).cast(WHOLE_NUMBER_TYPE)
        for value in (quantity, factor, divisor)
    )
    numerator = quantity * factor * 2 + divisor
    denominator = divisor * 2
    return ((numerator - numerator % denominator) / (denominator * 1000)).cast(
        "decimal(38,3)"
    )
