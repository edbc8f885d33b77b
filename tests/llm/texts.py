"""Small synthetic corpora for tests."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = "row_key kept keep_id score lang_pred digest block part size ids salt class_id n_tokens item_id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's 12,5  or  so?\r\n\tYes: <|endoftext|>x <|startoftext|> \x00 café é ΟΔΟΣ. 😀 日本語　です ",
    "word " * 20_000,
    "x" * 30_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a DataFrame from texts (doc_id starts at 0) or tuples of leading columns, adding CONFLICTING_COLUMNS."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    return [f"w{int(20_000 ** rng.random())}" for _ in range(num_words)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
