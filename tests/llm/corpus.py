"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size rank block offset score digest content spans words toxic count length start"
    " verdict whole epoch _lane _fresh"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (9005, "naïve 😀 straße İ joined \x00 nul"),
    (None, "a row without an id, which is long enough to hold a repeat of fifty bytes"),
    (-5, "a repeated row that is long enough to hold a repeat of fifty bytes or more"),
    (-5, "a repeated row that is long enough to hold a repeat of fifty bytes or more"),
    (2**62, "an id that needs all its bits"),
]


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate deterministic text from synthetic words of three to eight letters."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _word(word_id: int) -> str:
    letters = "".join("etaoinshrd"[int(digit)] for digit in str(word_id * 7919 + 10**8))
    return letters[-(3 + word_id % 6) :]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        make_df(spark, schema, rows).repartition(3, "doc_id").withColumns(extra_columns)
    )
