"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to ra ri".split(),
    "bb": "sch ber ung ein ver lich eit gen auf tz".split(),
    "cc": "eau oi qué ment lle eux ier çon dé vr".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# The long text is larger than one Arrow batch, and the last two texts are duplicates.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    ", one.'s two,,. e.g. end.",
    "  two  spaces ,\ttabs\r\nand lines \n\n",
    "It's they're we've I'm we'll he'd 'S ''s x'r 'l",
    "Größe ΟΔΟΣ İstanbul é ́ 日本語 🙂🙂   　\x85\x1c ▁marked▁▁ ﻿\x00",
    "<|endoftext|> <s></s><unk> a<|startoftext|>b <0x41>",
    "12345 ½ ²³ 3.14 !!! ### x^2",
    "ab" * 3000,
    "word " * 2000,
    generate_text(random.Random(0), 400_000),
    "the same text twice",
    "the same text twice",
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's output or temporary columns, and a map with a dotted name."""
    extra_columns = {
        name: F.lit("extra") for name in ("_result_0", "row", *column_names)
    }
    return docs_df.withColumns(
        {**extra_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
