"""Date parsing, validity periods and inventory aging."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column
from partledger.vocabulary import AGING_BUCKETS, OLDEST_BUCKET

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for any other format or an invalid calendar date."""
    text = as_column(text)
    return F.when(text.rlike(rf"{_DAY_PATTERN}\z"), text.try_cast("date"))


def parse_date_part(text: ColumnOrName) -> Column:
    """Parse a date like ``parse_date``, but allow a trailing time component, as found in spreadsheet exports."""
    text = as_column(text)
    return F.when(text.rlike(rf"{_DAY_PATTERN}(?:\z|[ T])"), text.try_cast("date"))


def local_timestamp(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def is_valid_on(as_of: date) -> Column:
    """Return whether ``as_of`` is between ``valid_from`` and ``valid_to``, inclusive; null if a date is missing."""
    return F.lit(as_of).between(F.col("valid_from"), F.col("valid_to"))


def days_since(start_date: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from ``start_date`` to ``as_of``; negative if ``start_date`` is later."""
    return F.datediff(F.lit(as_of), start_date)


def aging_bucket(days: ColumnOrName) -> Column:
    """Return the aging bucket label. Negative ages map to the first bucket and null ages to the last."""
    days = as_column(days)
    bucket_cases = [
        F.when(days <= max_days, label) for label, max_days in AGING_BUCKETS.items()
    ]
    return F.coalesce(*bucket_cases, F.lit(OLDEST_BUCKET))
