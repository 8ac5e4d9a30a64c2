"""Test corpora. All text is synthetic, including the addresses, numbers and junk content."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftcast.llm.tables import CORPUS_SCHEMAS
from liftcast.operators.reports import records_to_df

SYLLABLES = [
    "an",
    "bel",
    "cor",
    "du",
    "en",
    "fi",
    "gor",
    "hal",
    "is",
    "jo",
    "ka",
    "lum",
    "ne",
    "os",
    "pra",
    "ti",
]
CONFLICTING_COLUMN_NAMES = """
    anchor base block bucket bytes component_id content count depth digest end features fingerprint formatted id ids
    kept kept_bytes kept_text key kind lang_pred layout leaf length n_words name node offset pairs piece pii place
    position problem quality quality_score removed repeats root row score segments shard size start tree turns variant
    votes _rank
""".split()


def generate_prose(
    seed: int, num_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


EDGE_CASE_TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " \t\r\n\x0b\x0c",
            "One",
            "two WORDS",
            "12 345 ?!",
            "ÀÉ İß ΟΔΟΣ 漢字 🙂 no break\x1cand\x85more é \x00 it's <|endoftext|> <unk> ▁ "
            * 3,
            "a" * 5000,
            "same line\n\nsame line\r\nsame line\n \n \n" * 40,
            generate_prose(1, 40_000) + " last@example.org",
            generate_prose(1, 40_000)[100_000:101_000],
            generate_prose(2),
            generate_prose(2),
        ],
        start=-3,
    )
)


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of a corpus table. Missing trailing columns are filled with nulls."""
    schema = StructType.fromDDL(CORPUS_SCHEMAS[table_name])
    return records_to_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_corpus_df(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )
