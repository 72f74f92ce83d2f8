"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.schemas import LONG, TEXT, struct_of
from tests.helpers import make_df

DOCUMENT_SCHEMA = struct_of(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
BENCHMARK_ITEM_SCHEMA = struct_of(item_id=LONG, text=TEXT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "Two WORDS",
    "É é İ ß 😀",
    "a\x00b \x1c c\x85d e f",
    "12 34",
]

# Output and intermediate column names, added to the input to test for name collisions.
CONFLICTING_COLUMN_NAMES = """size row key lane hash count spans kept score shard slot position fingerprint id n_words copies target
    block words start end clean_text chance lot holders shared offset virtual_slot repeat checksum""".split()


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    base_df = make_df(
        spark, rows.items() if isinstance(rows, Mapping) else rows, DOCUMENT_SCHEMA
    )
    return base_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def index_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign shuffled ids to the texts, including the minimum and maximum long values."""
    texts = list(texts)
    ids = [-(2**63), 2**63 - 1, *range(-3, 7 * len(texts), 7)][: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
        )
        + "."
    )


def generate_overlapping_texts(
    seed: int, count: int, vocabulary: list[str], separator: str, passage_length: int
) -> list[str]:
    """Generate texts from random tokens and slices of a few shared passages, one of which is very frequent."""
    rng = random.Random(seed)
    passages = [rng.choices(vocabulary, k=passage_length) for _ in range(4)]

    def generate_segment() -> list[str]:
        if rng.random() < 0.4:
            return rng.choices(vocabulary, k=rng.randrange(passage_length // 2))
        start, end = sorted(rng.choices(range(passage_length + 1), k=2))
        return (
            rng.choice([passages[0], *passages])[start:end]
            if rng.random() < 0.7
            else passages[0]
        )

    return [
        separator.join(
            token for _ in range(rng.randint(1, 4)) for token in generate_segment()
        )
        for _ in range(count)
    ]


def load_sample_texts(data_dir: str, table: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))
