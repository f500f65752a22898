"""Strict parsers for sale fields. Malformed values become null instead of raising an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.schema import MONEY

# Missing-value tokens written by spreadsheets and data tools. Matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Exports are expected to use ISO dates; individual stores also send the other two formats.
ISO_DATES = ("yyyy-MM-dd",)
STORE_DATES = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd")

# Supported time formats. The last accepts one to six fractional-second digits.
_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_FORMATS = {
    "HH:mm": _MINUTES,
    "HH:mm:ss": _MINUTES + ":[0-5][0-9]",
    "HH:mm:ss.SSSSSS": _MINUTES + r":[0-5][0-9]\.[0-9]{1,6}",
}
SECOND_PRECISION_TIMES = ("HH:mm:ss",)

_DATE_PARTS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}
_DATE_PART = re.compile("|".join(_DATE_PARTS))
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

# Amounts outside this range round to zero or overflow. Checking the range as doubles avoids
# decimal arithmetic on extreme exponents such as 1e-999999999, which would hang.
_NEGLIGIBLE_AMOUNT = 1e-5
_OVERFLOWING_AMOUNT = 1e15


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_amount(text: Column) -> Column:
    """Parse a numeric string as a decimal amount, rounded half up to four decimal places."""
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~text.rlike(_NUMBER), None)
        .when(magnitude < _NEGLIGIBLE_AMOUNT, F.lit(0).cast(MONEY))
        .when(magnitude < _OVERFLOWING_AMOUNT, text.try_cast(MONEY))
    )


def matching_date_format(text: Column, date_formats: Sequence[str]) -> Column:
    """Return the first format that matches the text, even if the calendar date is invalid."""
    return F.coalesce(
        *(F.when(text.rlike(timestamp_pattern(fmt)), fmt) for fmt in date_formats)
    )


def parse_timestamp(
    text: Column,
    date_formats: Sequence[str],
    time_formats: Sequence[str] = SECOND_PRECISION_TIMES,
) -> Column:
    """Parse a date and optional time in any of the given formats as ``timestamp_ntz``."""
    iso_text = F.coalesce(
        *(
            F.when(
                text.rlike(pattern),
                F.regexp_replace(text, pattern, "${year}-${month}-${day}${time}"),
            )
            for pattern in (
                timestamp_pattern(fmt, time_formats) for fmt in date_formats
            )
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def timestamp_pattern(
    date_format: str, time_formats: Sequence[str] = SECOND_PRECISION_TIMES
) -> str:
    """Build a regex for the given formats, raising ``ValueError`` if any is unsupported."""
    if not time_formats or not set(time_formats) <= set(TIME_FORMATS):
        raise ValueError(
            f"Time formats are {', '.join(TIME_FORMATS)}; got {time_formats!r}"
        )
    if sorted(_DATE_PART.findall(date_format)) != sorted(_DATE_PARTS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each; got {date_format!r}"
        )
    date_pattern = _DATE_PART.sub(
        lambda match: _DATE_PARTS[match[0]], re.escape(date_format)
    )
    time_pattern = "|".join(TIME_FORMATS[fmt] for fmt in time_formats)
    return rf"\A *{date_pattern}(?<time>(?:[ T](?:{time_pattern}))?) *\z"
