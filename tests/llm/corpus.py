"""Small synthetic test corpora and pure-Python reference implementations of the text functions."""

import random
import re

from tests.lakes import get_physical_plan

DOCUMENT_SCHEMA = "doc_id LONG, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two  THREE",
    "É é x   İ 🙂 a\x1cb \x00 end\n",
    "x" * 50_000,
    "again " * 40,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "total",
    "count",
    "class",
    "cell",
    "draw",
    "word",
    "anchor",
    "place",
]


def prose(seed, n_words, vocab_size=5000):
    """Generate a string of random space-separated words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in a text."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(1000)}"
    return " ".join(tokens)


def words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def shingles(text, width=5):
    """Return the set of word shingles (n-grams) in a text."""
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def make_documents_df(spark, texts):
    """Build a documents DataFrame with zero-based IDs and conflicting column names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df):
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def uses_python(df):
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
