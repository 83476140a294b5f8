"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostline.llm.tokens import TokenizerFile

# Synthetic languages, each defined by a small set of syllables.
SYLLABLES = {
    "aa": ["th", "er", "ing", "an", "wh", "ly", "ou", "st", "ed", "ble", "tion", "ha"],
    "bb": ["sch", "ü", "ein", "keit", "pf", "ß", "ung", "ge", "tz", "ö", "lich", "ver"],
    "cc": ["é", "eau", "oi", "ç", "ment", "è", "que", "aux", "elle", "ê", "vi", "pa"],
}

# Covers null, empty and blank text, text without letters, unusual whitespace, non-Latin scripts and a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12345 !!!",
    "it's  we'LL\n\n  x   y　  z\x85 \x1c  ",
    "日本語のテキスト、句読点。🙂🙂 é İ \x00",
    "a  <|endoftext|><|endoftext|> b<|endoftext|",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate deterministic synthetic text."""
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with two partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, to test for name collisions with an operator's columns."""
    return df.withColumns({name: F.lit(name) for name in names})


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    """Return the set of lowercased word shingles in a text."""
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity, or 0 if both sets are empty."""
    return len(left & right) / max(1, len(left | right))


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_str(TokenizerFile.load().content)


def get_reference_token_ids(text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
