"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels.
All stages except the last return the ``documents`` schema. ``run`` materializes each stage's output to
shared storage, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, ignores extra columns regardless of
their names, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.llm.corpus import read_corpus_table
from reelmerge.llm.jobs import EOS_TOKEN_ID, SEQUENCE_LENGTH, SOURCE_WEIGHTS
from reelmerge.llm.lines import delete_runs, find_repeated_runs
from reelmerge.llm.mixing import WORD_PATTERN, plan_mix, explode_copies, cyclic_weights
from reelmerge.llm.near_duplicates import (
    drop_near_duplicates,
    exclude_near_duplicate_runs,
)
from reelmerge.llm.packing import pack_documents
from reelmerge.llm.quality import co_train
from reelmerge.session import start_session
from reelmerge.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words.

    If there are no labels, all other documents are kept. Duplicate rows are kept or dropped together.
    """
    scored = co_train(docs, read_corpus_table(spark, sf_dir, "labels")).score(docs)
    return scored.filter("keep").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; update ``n_chars`` and drop documents that lose all their words.

    A near-duplicate keeps the lines it shares with its original, so the next stage can drop the whole document.
    Documents with no removed lines are returned unchanged, even if the text is null or empty or the ID is null.
    """
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    cleaned = delete_runs(
        docs, exclude_near_duplicate_runs(find_repeated_runs(docs), docs)
    ).withColumn("n_chars", n_chars)
    return cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group with 80% five-word shingle similarity, and deduplicate identical rows.

    Documents with no words or a null ID are never grouped and are kept.
    """
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times, preserving its ID, to match the target source weights.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    return explode_copies(plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS))).select(
        *DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token IDs with their positions in the packed sequences.

    Copies of a document created by mixing are numbered in ``copy`` and never share a sequence.
    Null or empty text produces one chunk containing the EOS token.
    """
    return pack_documents(docs, EOS_TOKEN_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels, as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    with start_session() as session:
        run(session, arguments.data).write.parquet(arguments.output)
