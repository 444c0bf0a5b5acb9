"""Reference parsers for manually entered text, built on the Python standard library."""

import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

_DATE_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?"
_TIMESTAMP_FORMATS = {
    _DATE_PATTERN + r" \d{1,2}:\d\d": "%m/%d/%Y %H:%M",
    _DATE_PATTERN + r" \d{1,2}:\d\d:[0-5]\d": "%m/%d/%Y %H:%M:%S",
    _DATE_PATTERN + r" \d{1,2}:\d\d:[0-5]\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
}


def trim(text):
    return (text or "").strip(" \t\r\n")


def _matches_pattern(pattern, text):
    return re.fullmatch(pattern, trim(text), re.ASCII)


def to_date(text):
    try:
        return (
            datetime.strptime(trim(text), "%m/%d/%Y").date()
            if _matches_pattern(_DATE_PATTERN, text)
            else None
        )
    except ValueError:
        return None


def to_time(text):
    try:
        if _matches_pattern(_ISO_TIMESTAMP_PATTERN, text):
            timestamp = datetime.fromisoformat(trim(text))
            return (
                timestamp.astimezone(timezone.utc).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        formats = [
            fmt
            for pattern, fmt in _TIMESTAMP_FORMATS.items()
            if _matches_pattern(pattern, text)
        ]
        return datetime.strptime(trim(text), formats[0]) if formats else None
    except ValueError:
        return None


def to_number(text):
    if (
        not _matches_pattern(r"[+-]?(\d+\.?\d*|\.\d+)", text)
        or Decimal(trim(text)).copy_abs() >= 10**9
    ):
        return None
    return Decimal(trim(text)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def to_money(text):
    return to_number(re.sub("[$,]", "", text or ""))
