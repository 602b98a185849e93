"""Lenient parsing of numbers and invoice times held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import PARSED_NUMBER

# A plain decimal: optional sign, digits with an optional point, surrounding
# blanks allowed. Thousands separators, exponents, 'inf' and 'NaN' do not match.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"

# An invoice time: YYYY-MM-DD, optionally followed by ' HH:MM' or ' HH:MM:SS'.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"


# A month-first invoice time: MM/DD/YYYY HH:MM.
US_DATE_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def lenient_decimal(cell: Column) -> Column:
    """Parse a plain decimal rounded half-up to six places; NULL if it does not
    parse or needs more than twelve integer digits."""
    return F.when(cell.rlike(PLAIN_DECIMAL), cell.try_cast(PARSED_NUMBER))


def lenient_timestamp(cell: Column) -> Column:
    """Parse an ISO invoice time without zone; NULL for other shapes or
    impossible dates such as 2021-02-30."""
    return F.when(cell.rlike(ISO_DATE_TIME), cell.try_cast("timestamp_ntz"))


def us_or_iso_timestamp(cell: Column) -> Column:
    """Also parse 'MM/DD/YYYY HH:MM', as some tills write it, if it is a real time."""
    return F.coalesce(lenient_timestamp(cell), lenient_timestamp(F.regexp_replace(cell, US_DATE_TIME, "$3-$1-$2 $4")))


def truncate_to_int(number: Column) -> Column:
    """Truncate a parsed decimal toward zero; NULL outside the int range."""
    return number.try_cast("int")


def line_revenue(quantity: Column, price: Column) -> Column:
    """Quantity times price on the unrounded parsed values, rounded half-up to
    cents; NULL when it needs more than twelve integer digits."""
    return (quantity * price).try_cast("decimal(14,2)")
