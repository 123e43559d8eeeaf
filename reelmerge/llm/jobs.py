"""Jobs that run the operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmerge.llm.corpus import read_corpus_table
from reelmerge.llm.language import fit_and_identify
from reelmerge.llm.lexical import rank_documents
from reelmerge.llm.lines import remove_repeated_runs
from reelmerge.llm.maxent import train_language_model
from reelmerge.llm.mixing import plan_mix, cyclic_weights
from reelmerge.llm.near_duplicates import near_duplicate_groups
from reelmerge.llm.packing import pack_documents
from reelmerge.llm.quality import co_train
from reelmerge.llm.repair import audit_repairs, plan_repairs, apply_repairs
from reelmerge.llm.search import quantize, top_inner_products
from reelmerge.llm.sharding import write_shards
from reelmerge.llm.shingles import Resemblance
from reelmerge.workspace import new_folder

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_BYTES = 16 << 20


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, with a ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = co_train(docs, read_corpus_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "content_score", "page_score", "score", "keep")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's location and token ID checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth of them from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = fit_and_identify(
        docs, ~F.col("held_out"), keep=["doc_id", "held_out"]
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "rejected",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three lines or fifty words and return each document's text and removed lines."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_runs(docs).select("doc_id", "text", "removed_lines")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized in steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, linking those that share 85% of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, Resemblance(shingle_words=3, percent=85))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    n_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_words.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write documents to a new folder in shards of at most 16 MiB of text and return their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = write_shards(
        docs, folder or new_folder(spark, "shards"), SHARD_BYTES
    )
    return sharded_docs.select(
        "doc_id", "shard", "depth", "bytes", F.crc32("text").alias("text_crc32")
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations after the minimum-cost edits that remove invalid turns and make roles alternate."""
    return apply_repairs(
        plan_repairs(read_corpus_table(spark, data_dir, "conversations"))
    )


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects, the edits that would repair it, and their cost."""
    return audit_repairs(
        plan_repairs(read_corpus_table(spark, data_dir, "conversations"))
    )


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents by BM25 for each benchmark item to find likely sources of contamination."""
    items, docs = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return rank_documents(items, docs, k=50)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the corpus held out and return every document's log10 probability."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
