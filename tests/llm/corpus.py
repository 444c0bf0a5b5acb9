"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.support import make_df

ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WHITESPACE_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 -- !!!",
    "ÉCOLE École école İstanbul ΑΣ",
    "日本語のテキスト　 😀👩‍👩‍👧 \x00 end",
    "again " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score kept digest line text_key row_key word key n matches n_chars bits tested".split()


def words_of(text, pattern=WHITESPACE_TOKEN):
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    return pattern.findall((text or "").encode().lower().decode())


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = make_df(spark, schema, list(rows)).coalesce(3)
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def with_edge_case_ids(texts):
    """Enumerate ``texts``, then append a duplicate row, a reused id with another text, and null ids."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], texts[-2]),
        (None, texts[-3]),
        (None, "no id at all"),
    ]


def sort_rows(rows):
    """Sort rows deterministically for comparison, allowing any value type, including nulls."""
    return sorted(map(tuple, rows), key=repr)


# Forces the large-table code paths on small inputs: many shards, no broadcasts, salted keys.
LARGE_SCALE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000",
    "spark.lotbook.llm.maxBroadcastRows": "0",
    "spark.lotbook.maxGroupRows": "20",
}
