"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyrail.operators.frames import literal_frame

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ko", "la"],
    "bb": ["str", "ech", "und", "ßen", "ür", "zig", "ach"],
    "cc": ["жи", "до", "ва", "ре", "ну", "ло", "ми"],
}
# Names that the operators use for internal columns, and names that need quoting.
CLASHING_COLUMNS = [
    "row",
    "key",
    "draw",
    "n",
    "count",
    "digest",
    "fingerprint",
    "position",
    "c0",
    "pool",
    "a.b",
    "`x` y",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        *(
            None,
            "",
            " ",
            " \t\r\n\x0b\x0c",
            "a",
            "A",
            "a b",
            "a  b",
            " a b",
            "a b\n",
            "a\xa0b",
            "a\x1cb",
            "\x00",
        ),
        *(
            "ÉCOLE İstanbul ΟΔΟΣ",
            "école istanbul οδος",
            "é 😀 𝒳 中文没有空格",
            "12 345 !?",
            "it's we'll I'M",
        ),
        *(
            "<|endoftext|>",
            "x <|endoftext|> y<|endoftext|><|startoftext|> <|ENDOFTEXT|>",
            "  two  \n\n  gaps  ",
        ),
        *("ab" * 20_000, generate_text(rng, 70_000), "one two three " * 500),
        *(
            generate_text(rng, rng.randint(1, 400), lang)
            for lang in SYLLABLES
            for _ in range(8)
        ),
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its ``doc_id``."""
    return literal_frame(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)], SCHEMA
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(f"mine: {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def kept_clashing_columns(row: dict) -> bool:
    return all(row[name] == f"mine: {name}" for name in CLASHING_COLUMNS)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows(df: DataFrame) -> float:
    """Return the row count of the largest shuffle. ``df`` must already have been collected."""
    jvm = df.sparkSession._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)))
