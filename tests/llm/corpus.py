"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = (
    "an be ció do el fu gi hü is jo ka lé mi no or pa qu re st th un vo wh ya".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "ÄÖÜ İstanbul ǅ no\u00a0break\u2028 \x00 nul \x1c\x85 🙂🙂 漢字",
    "a <|endoftext|> b<|endoftext|>, it's 'll\n\n\nend.  ",
    "x" * 3000,
    "la " * 500,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Build a documents DataFrame with three partitions. By default, ids are sequential from 0."""
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal ones, plus a dotted name and a map."""
    edge_case_columns = {"a.b": lit("mine"), "tags": create_map(lit("k"), lit(1))}
    return df.withColumns({name: lit("mine") for name in names} | edge_case_columns)
