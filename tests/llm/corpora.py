"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "  Padded\tAND\r\nbroken  ",
    "no break space \x1c \x85 \x00",
    "Été ΟΔΟΣ İstanbul 漢字かな 🙂",
]
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key result place row size copies weight level rank fingerprint component_id node excerpts "
    "n_words n_removed start score kept token_ids digest _salt _key Key.with`dot"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(parts)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string", parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_overlapping_documents(
    seed: int, count: int, length: int
) -> list[tuple[int, str]]:
    """Generate documents from random words, repeated phrases and slices of shared passages.

    Shared passages are on the order of ``length`` words long.
    """
    rng = random.Random(seed)
    passages = [
        random_words(rng, rng.randint(length // 2, 4 * length))
        for _ in range(count // 6)
    ]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 5)):
            passage = passages[int(len(passages) * rng.random() ** 3)]
            split_at = rng.randrange(len(passage) + 1)
            repeated = random_words(rng, rng.randint(1, 3), 3) * rng.randint(1, length)
            filler = random_words(rng, rng.randint(1, length))
            words += rng.choice(
                [
                    passage,
                    passage,
                    passage[split_at:],
                    passage[:split_at],
                    repeated,
                    filler,
                    filler,
                ]
            )
        if texts and rng.random() < 0.2:
            words = [
                word if rng.random() > 0.02 else "edit"
                for word in rng.choice(texts).split()
            ]
        texts.append(
            "".join(word + rng.choice([" ", " ", " ", "\n", "\t "]) for word in words)
        )
    return list(zip(rng.sample(range(-count, 5 * count), count), texts, strict=True))
