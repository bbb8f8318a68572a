"""Synthetic texts, and document DataFrames with extra columns for testing name collisions."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "size",
    "block",
    "bits",
    "label",
    "count",
    "family",
    "site",
    "a.b",
    "_computed",
    "_value",
    "_Block",
    "_row",
    "_part",
    "_score",
    "_site",
    "_gone",
    "_key",
    "_plan",
)

_FRAGMENTS = [
    *"' s t re ve ll l r e d a the ing 1 23 ! -- ==== aaaa é 漢 😀 ▁ <s> <| <|endoftext|>".split(),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u0301",
        "\ufffd",
        "\u1c89",
        "\U00031350",
    ),
]


def generate_edge_case_texts(count: int) -> list[str | None]:
    """Generate null, empty and duplicate texts, long character runs, and random mixes of tokenizer edge cases."""
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)
    ]
    long_runs = [
        "a" * 5001,
        " " * 3001 + "x",
        "-" * 4001 + "=" * 700,
        "".join(rng.choices("acgt", k=3000)),
    ]
    return [None, "", "twice", "twice", *long_runs, *random_texts]


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def conflicting_columns_unchanged(df: DataFrame) -> bool:
    return df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)).first() == (
        "extra",
    ) * len(CONFLICTING_COLUMN_NAMES)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
