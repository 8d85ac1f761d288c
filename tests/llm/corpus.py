"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodwire.llm.encoding import tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing ",
    "two  spaces\n\nand\r\nbreaks\tand\x0btabs\x00",
    "no\u00a0break \u00a0 space \u2003 em \u3000 wide\u0085 next",
    "émoji 😀😀 世界 你好。 Привет, мир’s “quoted”",
    "it's a <|endoftext|> b\n\n<|endoftext|> <s> ▁ </s>",
    "x" * 5000,
]

_SYLLABLES = "ba be di do fa gu ha ki lo mu ne po ra si tu va wo ze".split()


def byte_bpe_path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences with capitalization, periods and line breaks."""
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        sentences.append(
            " ".join(random_words(rng, length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from tuples of ID, text and, optionally, language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
