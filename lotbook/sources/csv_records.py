"""Parse CSV files into records and fields, and detect malformed quoting.

Spark's CSV reader pads short records, truncates long ones and lets an unclosed quote consume the
rest of a file. This module reads files as plain lines, so large files can be split across tasks. A
running quote count then identifies the line breaks that fall inside a field.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.sql import exprs, literal
from lotbook.operators.ordering import OrderedGroups
from lotbook.operators.skew import Dimension
from lotbook.runtime import stage

# All quantifiers are possessive, so long inputs are matched without backtracking or deep recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
BYTE_ORDER_MARK = literal(r"\A\x{FEFF}")

_WELL_QUOTED_LINE = literal(rf"\A{FIELD}(?:,{FIELD})*+\r?\z")
_FIELD_AND_COMMA = literal(rf"({_QUOTED}|[^,]*+),")
_TRAILING_CR = literal(r"\r\z")


class SplitFiles(NamedTuple):
    """CSV files split into records, keyed by ``file_id`` and numbered from 1 after the header.

    ``files`` holds each file's ``sheet``, ``header`` and ``first_broken`` record, if any. ``texts``
    holds the raw ``text`` of each record before that one. Later record boundaries cannot be
    determined, so ``broken_lines`` holds the ``text`` of each remaining line.
    """

    files: Dimension
    texts: DataFrame
    broken_lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """``texts`` with ``header`` and ``fields`` added, at several times the shuffle size."""
        with_header_df = self.files.attach(self.texts, "header")
        return with_header_df.selectExpr("*", f"{split_fields('text')} AS fields")

    def of_sheet(self, sheet: str) -> "SplitFiles":
        """Filter to one sheet, keeping other sheets' headers out of the join with its records."""
        predicate = f"sheet = {literal(sheet)}"
        files = Dimension(self.files.rows.where(predicate), "file_id")
        return SplitFiles(
            files, self.texts.where(predicate), self.broken_lines.where(predicate)
        )


def split_fields(record_expr: str) -> str:
    """Return SQL that splits a correctly quoted record into unquoted fields."""
    unquoted_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform(
        regexp_extract_all({record_expr} || ',', {_FIELD_AND_COMMA}, 1),
        field -> IF(startswith(field, '"'), {unquoted_expr}, field)
    )"""


def split_contents(files_df: DataFrame) -> SplitFiles:
    """Split files given as rows of ``file_id``, ``sheet`` and full ``content`` into records."""
    lines_expr = (
        rf"posexplode(split(regexp_replace(content, {BYTE_ORDER_MARK}, ''), '\n'))"
    )
    return _split_records(
        files_df.selectExpr(
            "file_id", "sheet", "0L AS block", f"{lines_expr} AS (place, line)"
        )
    )


def split_path(spark: SparkSession, path: str, sheet: str) -> SplitFiles:
    """Split the file or directory at ``path`` into records, using file paths as ``file_id``."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        f"{literal(sheet)} AS sheet",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    return _split_records(lines_df)


def _concat_lines_expr(condition: str) -> str:
    """Return a SQL aggregate that concatenates matching lines, without the final line ending."""
    lines_expr = f"sort_array(collect_list(struct(block, place, line)) FILTER (WHERE {condition}))"
    return rf"regexp_replace(array_join({lines_expr}.line, '\n'), {_TRAILING_CR}, '')"


def _split_records(lines_df: DataFrame) -> SplitFiles:
    quote_counts_df = lines_df.selectExpr(
        "*", """length(line) - length(replace(line, '"')) AS quotes"""
    )
    is_continuation = "quotes_before % 2 = 1"
    is_blank = r"line IN ('', '\r')"
    numbered_df = (
        OrderedGroups(quote_counts_df, ["file_id"], ["block", "place"])
        .add_sums(quotes_before="quotes")
        .add_sums(begun=f"int(NOT ({is_continuation} OR {is_blank}))")
        .rows.where(f"{is_continuation} OR NOT {is_blank}")
    )
    # Once open quotes at either end are balanced, each line must be a valid record on its own.
    balanced_line_expr = """repeat('"', int(quotes_before % 2)) || line
        || repeat('"', int((quotes_before + quotes) % 2))"""
    numbered_df = stage(
        numbered_df.selectExpr(
            "* EXCEPT (quotes_before, begun)",
            f"begun - int({is_continuation}) AS record_no",
            f"({balanced_line_expr}) RLIKE {_WELL_QUOTED_LINE} AS is_sound",
        )
    )
    first_broken_expr = """least(
        min(IF(is_sound, NULL, record_no)), IF(sum(quotes) % 2 = 1, max(record_no), NULL))"""
    file_summary_df = numbered_df.groupBy("file_id").agg(
        *exprs(
            "min(sheet) AS sheet",
            f"{_concat_lines_expr('record_no = 0')} AS header",
            f"{first_broken_expr} AS first_broken",
        )
    )
    header_expr = f"IF(first_broken = 0, NULL, {split_fields('header')}) AS header"
    files = Dimension(
        file_summary_df.selectExpr("file_id", "sheet", header_expr, "first_broken"),
        "file_id",
    )

    annotated_df = files.attach(numbered_df, "first_broken")
    key_cols = ("file_id", "sheet", "record_no")
    texts_df = (
        annotated_df.where("record_no > 0 AND (record_no < first_broken) IS NOT FALSE")
        .groupBy(*key_cols)
        .agg(*exprs(f"{_concat_lines_expr('true')} AS text"))
    )
    broken_lines_df = annotated_df.where("record_no >= first_broken").selectExpr(
        *key_cols, "line AS text"
    )
    return SplitFiles(files, texts_df, broken_lines_df)
