"""Test parsing of manually entered text. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from lotbook.functions import text
from lotbook.functions.sql import identifier, literal
from tests import plain_text
from tests.support import make_df, settings, sorted_tuples

EXAMPLES = {
    text.read_date: {
        "1/2/2025": date(2025, 1, 2),
        "\t01/02/2025\r\n": date(2025, 1, 2),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2025", "13/1/2025", "1/2/25", "2025-01-02", "1/2/2025 9:00"]
        ),
        **dict.fromkeys(["1/2/0000", "1/2/2025\u2028", "١/٢/٢٠٢٥", "", None]),
    },
    text.read_time: {
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "1/2/2025 12:00:01 AM": datetime(2025, 1, 2, 0, 0, 1),
        " 12/12/2025 12:12:12 PM": datetime(2025, 12, 12, 12, 12, 12),
        "1/2/2025 1:12:00 PM": datetime(2025, 1, 2, 13, 12),
        "2025-01-02 03:04:05Z": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-01T02:00:00+05:30": datetime(2024, 12, 31, 20, 30),
        "2025-01-01T02:00:00-00:30": datetime(2025, 1, 1, 2, 30),
        **dict.fromkeys(
            ["1/2/2025", "1/2/2025 24:00", "1/2/2025 13:00:00 PM", "1/2/2025 1:00 PM"]
        ),
        **dict.fromkeys(
            ["2025-02-30T00:00:00", "2025-01-02T03:04", "2025-01-02T03:04:60", None]
        ),
    },
    text.read_number: {
        " 2.0 ": 2,
        "+.5": Decimal("0.5"),
        "7.": 7,
        "-1.00005": Decimal("-1.0001"),
        "0000999999999": 999999999,
        **dict.fromkeys(["1000000000", "1e3", "NaN", "1,000", ".", "-", "", None]),
    },
    text.read_money: {
        "$1,000.50": Decimal("1000.5"),
        "-$3": -3,
        "free": None,
        "$": None,
    },
    text.read_id: {
        "7.0": 7,
        " -12 ": -12,
        ".0": 0,
        "9223372036854775807.00": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "7.5", "nan", "1e3", ".", "", None]),
    },
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}
NEAR_VALID_STRINGS = st.one_of(
    st.from_regex(r" ?[01]?[0-9]/[0-3]?[0-9]/202[0-9]", fullmatch=True),
    st.from_regex(
        r"1/[1-3]?1/2025 [0-2]?[0-9]:[0-6][09](:[0-6]0)?( [AP]M)?", fullmatch=True
    ),
    st.from_regex(
        r"2025-0[1-3]-[23]0[ T][0-2]3:15:[56]0(Z|[+-][0-2]4:[036]0)?", fullmatch=True
    ),
    st.text("0159.+-$, e", max_size=13),
)


def parse_texts(spark, reader, texts):
    return dict(
        sorted_tuples(
            make_df(spark, "text string", [(t,) for t in texts]), "text", reader("text")
        )
    )


@pytest.mark.parametrize(
    "session", [{}, NON_DEFAULT_SESSION_CONF], ids=["usual", "odd"]
)
@pytest.mark.parametrize("reader", EXAMPLES)
def test_parsing_is_independent_of_session_config(spark, reader, session):
    with settings(spark, session):
        assert parse_texts(spark, reader, EXAMPLES[reader]) == EXAMPLES[reader]


@search(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NEAR_VALID_STRINGS, min_size=40, max_size=80))
def test_parsing_matches_python_reference(spark, texts):
    for reader, reference_reader in (
        (text.read_date, plain_text.to_date),
        (text.read_time, plain_text.to_time),
        (text.read_number, plain_text.to_number),
        (text.read_money, plain_text.to_money),
    ):
        assert parse_texts(spark, reader, texts) == {
            value: reference_reader(value) for value in texts
        }


def test_sql_quoting_preserves_special_characters_in_literals_and_identifiers(spark):
    special_chars = "it's \\n ${spark.master} `8.5x11`\n市"
    assert spark.range(1).selectExpr(literal(special_chars)).first()[0] == special_chars
    assert (
        spark.range(1).toDF("a.`b` c").selectExpr(identifier("a.`b` c")).first()[0] == 0
    )
