"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
STOPWORDS = {
    "en": "the of and to in a is that it for".split(),
    "de": "der die und in den von zu das mit für".split(),
}
SYLLABLES = {
    "en": "th er on an re he ing ed nd ha at".split(),
    "de": "en ch ei ung sch ä ö ver keit au ß".split(),
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "kept score size row_key document content fingerprint copies pattern bytes spans cluster count _lane".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of stopwords and synthetic words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_words = [
            (
                rng.choice(STOPWORDS[lang])
                if rng.random() < 0.4
                else "".join(rng.choices(SYLLABLES[lang], k=3))
            )
            for _ in range(min(num_words, rng.randint(5, 14)))
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= len(sentence_words)
    return "".join(sentences).strip()


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    clean_words = prose(seed, num_words).split()
    return [
        " ".join(f"{word}###" for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:4] for _ in range(num_words // 4)),
    ][seed % 4]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "web"),
    (902, " \t\n\x0b\x0c\r", "", ""),
    (903, "one", "en", None),
    (
        904,
        "no\u00a0break \u2003 wide\u0085 \x00 nul 😀 İß ǅ\r\nline\r\nline\r\n",
        "xx",
        "ünï",
    ),
    (905, prose(905, 30_000), "en", "web"),
    (906, prose(906, 90), "en", "web"),
    (906, prose(906, 90), "en", "web"),
    (907, prose(907, 90), "en", "web"),
    (907, prose(908, 90), None, "books"),
    (None, prose(909, 90), "en", "web"),
    (None, None, None, None),
    (-(2**63), prose(910, 90), "en", "web"),
]
