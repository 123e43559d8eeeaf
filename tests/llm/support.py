"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelmerge.llm.corpus import SCHEMAS
from reelmerge.llm.tokens import DEFAULT_TOKENIZER
from reelmerge.operators.frames import create_local_df
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "key",
    "hash",
    "size",
    "rows",
    "group",
    "node",
    "root",
    "pool",
    "band",
    "draw",
    "SCORE",
    "length",
    "first",
)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'spare' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_columns)]
    )


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def thue_morse(alphabet: str) -> str:
    """Return a Thue-Morse string, whose polynomial hash modulo 2^64 is unchanged by swapping its two letters."""
    return "".join(alphabet[i.bit_count() % 2] for i in range(1_024))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return collect_rows(connection.sql(sql).to_arrow_table())
