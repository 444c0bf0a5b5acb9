"""Parse manually entered text into dates, timestamps, numbers, monetary amounts and ids.

Every parser ignores surrounding whitespace and returns null for malformed input. The
results do not depend on the session's time zone, ANSI mode or time parser policy.
"""

from lotbook.functions.amounts import to_amount
from lotbook.functions.sql import literal

WHITESPACE = " \t\r\n"


def _full_match_pattern(pattern: str) -> str:
    """Build a SQL regex literal that fully matches ``pattern``, allowing surrounding whitespace."""
    return literal(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z")


_YEAR = r"(?!0000)\d{4}"
_MONTH_DAY_YEAR = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_ISO_LOCAL = rf"({_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)"

_DATE = _full_match_pattern(_MONTH_DAY_YEAR)
_TIME_24H = _full_match_pattern(rf"{_MONTH_DAY_YEAR} (\d\d?:\d\d(?::\d\d)?)")
_TIME_12H = _full_match_pattern(
    rf"{_MONTH_DAY_YEAR} ((?:0?[1-9]|1[0-2]):\d\d:\d\d) [AP]M"
)
_TIME_UTC = _full_match_pattern(rf"{_ISO_LOCAL}Z?")
_TIME_OFFSET = _full_match_pattern(rf"{_ISO_LOCAL}([+-](?:[01]\d|2[0-3]):[0-5]\d)")
_NUMBER = _full_match_pattern(r"[+-]?(?=\.?\d)0*+\d{0,9}(?:\.\d*+)?")
_INTEGER = _full_match_pattern(r"([+-]?)(?=\.?\d)(\d*+)(?:\.0*+)?")


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def trim_to_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def normalize_text(text: str) -> str:
    """Trim and lowercase the text, for comparing manually entered names."""
    return f"lower({trim_whitespace(text)})"


def read_date(text: str) -> str:
    """Parse a valid calendar date in month/day/year format with a four-digit year."""
    return (
        f"CASE WHEN {text} RLIKE {_DATE} "
        f"THEN try_cast(regexp_replace({text}, {_DATE}, '$3-$1-$2') AS DATE) END"
    )


def read_time(text: str) -> str:
    """Parse a month/day/year (24- or 12-hour) or ISO timestamp as a UTC ``TIMESTAMP_NTZ``."""

    def parse_timestamp(pattern: str, iso_template: str) -> str:
        return f"try_cast(regexp_replace({text}, {pattern}, '{iso_template}') AS TIMESTAMP_NTZ)"

    half_days = f"int(contains({text}, 'PM')) - int(contains({text}, ' 12:'))"
    utc_offset = (
        f"CAST(regexp_extract({text}, {_TIME_OFFSET}, 2) AS INTERVAL HOUR TO MINUTE)"
    )
    return f"""CASE
        WHEN {text} RLIKE {_TIME_24H} THEN {parse_timestamp(_TIME_24H, "$3-$1-$2 $4")}
        WHEN {text} RLIKE {_TIME_UTC} THEN {parse_timestamp(_TIME_UTC, "$1")}
        WHEN {text} RLIKE {_TIME_12H}
            THEN {parse_timestamp(_TIME_12H, "$3-$1-$2 $4")} + INTERVAL 12 HOURS * ({half_days})
        WHEN {text} RLIKE {_TIME_OFFSET} THEN {parse_timestamp(_TIME_OFFSET, "$1")} - {utc_offset}
    END"""


def read_number(text: str) -> str:
    """Parse a plain decimal with magnitude below one billion, rounding half up to four places."""
    return (
        f"CASE WHEN {text} RLIKE {_NUMBER} THEN {to_amount(trim_whitespace(text))} END"
    )


def number_or_zero(text: str) -> str:
    """Parse a spreadsheet cell as a quantity, defaulting to 0 if it is blank or malformed."""
    return f"coalesce({read_number(text)}, {to_amount('0')})"


def read_money(text: str) -> str:
    """Parse a number, ignoring dollar signs and thousands separators."""
    return read_number(f"replace(replace({text}, '$'), ',')")


def read_id(text: str) -> str:
    """Parse a 64-bit integer, also accepting spreadsheet formatting such as 7.0 for 7."""
    replacement = literal(r"$1\0$2")
    return (
        f"CASE WHEN {text} RLIKE {_INTEGER} "
        f"THEN try_cast(regexp_replace({text}, {_INTEGER}, {replacement}) AS BIGINT) END"
    )
