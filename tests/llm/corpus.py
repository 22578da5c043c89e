"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STOP_WORDS = (
    "the the the the of of and and to to a in is that it for was on with as".split()
)
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "words",
    "doc",
    "size",
    "rank",
    "kept",
    "start",
    "length",
    "line",
    "lines",
    "shard",
    "runs",
    "a.b",
]


def generate_text(seed: int, word_count: int) -> str:
    """Generate sentences of random words mixed with English stop words at a realistic frequency."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        )

    words = [generate_word() for _ in range(word_count)]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, word_count, 12)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, records: list[str | None] | list[tuple]
) -> DataFrame:
    """Build a three-partition DataFrame from texts (IDs start at 0), (id, text) or (id, text, source) tuples."""
    rows = [
        record if isinstance(record, tuple) else (i, record)
        for i, record in enumerate(records)
    ]
    full_rows = [
        (i, text, "en", rest[0] if rest else "web", None if text is None else len(text))
        for i, text, *rest in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(full_rows, 3), DOCUMENTS_SCHEMA
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def sample(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table_name}.parquet")).to_pylist()


def load_sample_texts(sample_dir: str) -> list[tuple[int, str]]:
    return sorted((row["doc_id"], row["text"]) for row in sample(sample_dir))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\n\n\n",
    "naïve café İK 日本語 😀 \x00 end",
    " \x1c\x85 <|endoftext|>",
    "a" * 5000,
]
