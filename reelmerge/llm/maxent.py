"""A hashed maximum-entropy language model for scoring text fluency.

Tokens are predicted with a hierarchical softmax: first the class, then the subclass, and so on
down to the word (Goodman, "Classes for Fast Maximum Entropy Training", 2001). At each level, the
context's n-gram and skip-gram features are hashed to rows of a shared weight table (Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models", 2011). The weights adjust an
add-one smoothed unigram baseline, so an untrained model equals that baseline. Within the rare-word
class the baseline's proportions apply, so both models sum to one over the known and unknown tokens.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each round, all tasks
start from the same weights and take gradient steps on their own shard of documents. The weight deltas
are then averaged in a shuffle. Each document belongs to exactly one shard in one round.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_batch_slices,
    flatten_utf8,
)
from reelmerge.llm.rows import ROW_KEY_TYPE, left_join_columns, row_key
from reelmerge.llm.vocabulary import (
    BRANCHING_FACTOR,
    TOKENIZE_BATCH_BYTES,
    WordClasses,
    count_tokens,
    fit_word_classes,
    tokenize,
)

# Each feature uses the words or clusters at given distances before the token. All features predict the cluster.
# Only the first few are used within a cluster, where the wider ones would mostly add hash collisions.
FEATURE_TEMPLATES = (
    ("words", (1,)),
    ("words", (1, 2)),
    ("words", (2,)),
    ("clusters", (1, 2, 3)),
)
INNER_FEATURES = 2
CONTEXT_SIZE = max(max(distances) for _, distances in FEATURE_TEMPLATES)

SCORE_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
TOKENS_PER_STEP = 2_048
# In round r, the step size for a weight row used n times in a shard is LEARNING_RATE / sqrt(r * (PRIOR_USES + n)).
LEARNING_RATE, PRIOR_USES = 0.7, 10
MAX_LOGIT = 30
# Limit the broadcast size to 256 MiB of weights and about 100 MiB of words and classes.
MAX_HASH_BITS, MAX_HEAD_SIZE = 22, 1 << 20
# Target tokens per weight row in each shard, so that a shard's weight deltas are smaller than its input text.
TOKENS_PER_ROW = 10
# Beyond the shard limit, shards grow larger and are streamed. Averaging a block reads at most 32 MiB.
MAX_LOTS, ROWS_PER_BLOCK = 4_096, 256


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: ``weights`` indexed by hash and branch, training token ``counts``, and their total."""

    classes: WordClasses
    weights: np.ndarray
    counts: DataFrame
    train_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities of the full text.

        ``score`` comes from the model and ``base_score`` from the add-one unigram baseline. Text is split
        on ASCII whitespace, with A-Z lowercased. A null or empty text contains only the end token. Each
        row is scored on its own text regardless of id, and empty input produces empty output. Only rare
        words are shuffled for the join with their counts, which avoids hot keys.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (vars(self.classes), self.weights)
        )

        def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network = _Network(WordClasses(**model_bc.value[0]), model_bc.value[1])
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                    sums, rare_words = network.score(batch["text"][row_slice])
                    yield pa.record_batch(
                        {
                            "key": batch["key"][row_slice],
                            "sums": sums,
                            "rare_words": rare_words,
                        }
                    )

        texts = docs.select(row_key().alias("key"), "text")
        fields = ", ".join(
            f"{name}: {dtype}" for name, dtype in SCORE_COLUMN_TYPES.items()
        )
        scored = texts.mapInArrow(
            score_head,
            f"key {ROW_KEY_TYPE}, sums struct<{fields}>, rare_words array<binary>",
        )
        # Attach each text's sums to a sentinel word. Its leading space prevents collisions with real tokens.
        sentinel = F.concat(F.lit(" "), F.xxhash64("key").cast("string")).cast("binary")
        rare_tokens = scored.select(
            "key",
            "sums",
            F.posexplode(F.array_prepend("rare_words", sentinel)).alias(
                "place", "word"
            ),
        )
        rare_tokens = rare_tokens.select(
            "key", "word", F.when(F.col("place") == 0, F.col("sums")).alias("sums")
        ).hint("merge")
        # Rare words were scored as unknown. In both models, a count of c multiplies the probability by c + 1.
        n_copies = F.count("sums")
        score_adjustment = F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)) / n_copies
        totals = rare_tokens.join(self.counts, "word", "left").groupBy("key")
        totals = totals.agg(
            F.max("sums.n_tokens").alias("n_tokens"),
            (F.max("sums.n_known") + F.count("count") / n_copies)
            .cast("bigint")
            .alias("n_known"),
            *[
                F.round(F.max(f"sums.{name}") + score_adjustment, 9).alias(name)
                for name in ("base_score", "score")
            ],
        )
        return left_join_columns(docs, row_key(), totals, list(SCORE_COLUMN_TYPES))


def train_language_model(
    docs: DataFrame, hash_bits: int = 18, head_size: int = 1 << 17, rounds: int = 3
) -> MaxEntModel:
    """Train a model on all tokens in ``docs``. Duplicate rows each count, and null text is treated as empty.

    The weight table has ``2 ** hash_bits`` rows, and the features distinguish up to ``head_size``
    words; increase both for a very large corpus. Counts are exact for all words. The model does not
    depend on row order or partitioning. A model trained on empty input scores every text as 0.
    """
    if not (
        8 <= hash_bits <= MAX_HASH_BITS
        and 0 <= head_size <= MAX_HEAD_SIZE
        and rounds > 0
    ):
        raise ValueError("hash_bits, head_size or rounds is out of range")
    counts = count_tokens(docs)
    classes = fit_word_classes(counts, head_size)
    train_tokens = counts.agg(F.sum("count")).first()[0] or 0
    sc = docs.sparkSession.sparkContext
    classes_bc = sc.broadcast(vars(classes))
    weights = np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32)

    n_shards = min(
        MAX_LOTS, train_tokens // (rounds * TOKENS_PER_ROW * len(weights)) + 1
    )
    # Hash on both id and text so that duplicate texts are spread across all shards.
    doc_hash = F.col("draw")
    hashed_docs = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    shard_id = F.pmod(F.shiftright(doc_hash, 32), F.lit(n_shards)).cast("int")
    for round_index in range(rounds):
        shards = hashed_docs.filter(
            F.pmod(doc_hash, F.lit(rounds)) == round_index
        ).repartitionById(n_shards, shard_id)
        weights_bc = sc.broadcast(weights)
        learning_rate = LEARNING_RATE / (round_index + 1) ** 0.5
        deltas = _average_weight_deltas(
            shards.sortWithinPartitions(doc_hash), classes_bc, weights_bc, learning_rate
        )
        weights_bc.destroy()
        if len(deltas):
            weights = weights + deltas.reshape(weights.shape)
    return MaxEntModel(classes, weights, counts.select("word", "count"), train_tokens)


def _average_weight_deltas(
    shards: DataFrame,
    classes_bc: Broadcast,
    weights_bc: Broadcast,
    learning_rate: float,
) -> np.ndarray:
    """Train on one shard per partition and return the mean weight deltas, or an empty array if all shards are empty."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _Network(WordClasses(**classes_bc.value), weights_bc.value)
        n_tokens = 0
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                n_tokens += network.learn(batch["text"][row_slice], learning_rate)
        if n_tokens:
            deltas = (
                (network.weights - weights_bc.value)
                .astype(np.float16)
                .reshape(-1, ROWS_PER_BLOCK * BRANCHING_FACTOR)
            )
            blocks = [block.tobytes() for block in deltas]
            yield pa.record_batch(
                {
                    "block": range(len(blocks)),
                    "tokens": [n_tokens] * len(blocks),
                    "changes": blocks,
                }
            )

    def average_block(block: pa.Table) -> pa.Table:
        # Products of float16 deltas and counts sum exactly in float64, so shard order does not affect the result.
        mean = np.average(
            _decode_float16_deltas(block).reshape(len(block), -1),
            axis=0,
            weights=block["tokens"].to_numpy(),
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "changes": [mean.astype(np.float16).tobytes()],
            }
        )

    shard_deltas = shards.select("text").mapInArrow(
        train_partition, "block bigint, tokens bigint, changes binary"
    )
    mean_deltas = (
        shard_deltas.groupBy("block")
        .applyInArrow(average_block, "block bigint, changes binary")
        .toArrow()
    )
    return _decode_float16_deltas(mean_deltas.sort_by("block"))


def _decode_float16_deltas(blocks: pa.Table) -> np.ndarray:
    return flatten_utf8(blocks["changes"].combine_chunks())[0].view(np.float16)


class _SoftmaxBatch(NamedTuple):
    """Per-softmax token index in the mini-batch, feature weight rows, branch probabilities and flat target index."""

    tokens: np.ndarray
    rows: np.ndarray
    chances: np.ndarray
    taken: np.ndarray


class _Network:
    """A task-local copy of the weights. Updates are sparse: each step touches only the rows its features hash to."""

    def __init__(self, classes: WordClasses, weights: np.ndarray) -> None:
        # Arrow buffers are aligned, so each weight row occupies exactly one cache line.
        self.classes = classes
        self.weights = np.ndarray(
            weights.shape, np.float32, pa.allocate_buffer(weights.nbytes)
        )
        self.weights[:], self._uses = weights, np.zeros(len(weights), np.int64)
        self._class_keys = mix64(
            np.arange(1, len(classes.priors) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._shift = np.uint64(65 - len(weights).bit_length())

    def score(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's ``SCORE_COLUMN_TYPES`` values and its rare words, which are scored as unknown."""
        vocab, token_indices, bounds = tokenize(texts)
        ids = self.classes.ids(vocab)[token_indices]
        masses = self.classes.masses
        is_rare = ids == self.classes.rare
        log_probs = np.zeros(len(ids))
        for token_slice, (tokens, _, probs, targets) in self._steps(ids, bounds):
            np.add.at(
                log_probs[token_slice],
                tokens,
                np.log10(probs.ravel()[targets], dtype=float),
            )
        base_log_probs = np.log10(np.append(masses[:-1], 1) / masses.sum())
        n_rare = np.add.reduceat(is_rare, bounds[:-1], dtype=np.int64)
        sums = [
            np.diff(bounds),
            np.diff(bounds) - n_rare,
            np.add.reduceat(base_log_probs[ids], bounds[:-1]),
            np.add.reduceat(log_probs, bounds[:-1]) - n_rare * np.log10(masses[-1]),
        ]
        offsets = lengths_to_offsets(n_rare).astype(np.int32)
        rare_words = vocab.cast(pa.binary()).take(token_indices[is_rare])
        return pa.StructArray.from_arrays(
            sums, list(SCORE_COLUMN_TYPES)
        ), pa.ListArray.from_arrays(offsets, rare_words)

    def learn(self, texts: pa.Array, learning_rate: float) -> int:
        """Run mini-batch gradient updates over the texts and return the number of tokens processed."""
        vocab, token_indices, bounds = tokenize(texts)
        for _, (_, rows, probs, targets) in self._steps(
            self.classes.ids(vocab)[token_indices], bounds
        ):
            gradients = np.negative(probs, out=probs)
            gradients.ravel()[targets] += 1
            uses_before = self._uses[rows]
            np.add.at(self._uses, rows.ravel(), 1)
            uses_after = self._uses[rows]
            # Cap the step size so that no weight changes by more than 1, however often a mini-batch uses its row.
            damping = np.sqrt(PRIOR_USES + uses_after, dtype=np.float32) / learning_rate
            for row, step_size in zip(
                rows,
                1 / np.maximum(damping, uses_after - uses_before, dtype=np.float32),
            ):
                # Viewing pairs of floats as complex numbers halves the cost of the scatter-add.
                deltas = (gradients * step_size[:, None]).view(np.complex64)
                for weight_pair, delta in zip(
                    self.weights.view(np.complex64).T, deltas.T
                ):
                    np.add.at(weight_pair, row, delta)
        return len(token_indices)

    def _steps(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[slice, _SoftmaxBatch]]:
        """For each mini-batch of tokens, yield the cluster-level softmaxes, then the within-cluster softmaxes."""
        # Left-pad each text with zeros so that features never include tokens from the previous text.
        positions = concat_ranges(
            bounds[:-1] + CONTEXT_SIZE * np.arange(1, len(bounds)), np.diff(bounds)
        )
        history = dict(
            zip(("words", "clusters"), np.zeros((2, positions[-1] + 1), np.uint32))
        )
        history["words"][positions], history["clusters"][positions] = (
            ids + 1,
            self.classes.clusters[ids] + 1,
        )
        for start in range(0, len(ids), TOKENS_PER_STEP):
            token_slice = slice(start, start + TOKENS_PER_STEP)
            contexts = _context_hashes(history, positions[token_slice])
            cluster_slots, tokens, inner_slots = self.classes.paths(ids[token_slice])
            yield token_slice, self._softmaxes(
                np.arange(len(cluster_slots)), contexts, cluster_slots
            )
            yield token_slice, self._softmaxes(
                tokens, contexts[:INNER_FEATURES].take(tokens, axis=1), inner_slots
            )

    def _softmaxes(
        self, tokens: np.ndarray, contexts: np.ndarray, slots: np.ndarray
    ) -> _SoftmaxBatch:
        class_ids = slots // BRANCHING_FACTOR
        rows = (contexts * self._class_keys[class_ids] >> self._shift).view(np.int64)
        logits = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            logits += self.weights.take(row, axis=0)
        probs = np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
        probs *= self.classes.priors.take(class_ids, axis=0)
        probs *= 1 / (probs @ np.ones((BRANCHING_FACTOR, 1), np.float32))
        return _SoftmaxBatch(
            tokens,
            rows,
            probs,
            (np.arange(len(slots)) - class_ids) * BRANCHING_FACTOR + slots,
        )


def _context_hashes(
    history: dict[str, np.ndarray], positions: np.ndarray
) -> np.ndarray:
    hashes = np.empty((len(FEATURE_TEMPLATES), len(positions)), np.uint64)
    for i, (feature_type, distances) in enumerate(FEATURE_TEMPLATES):
        hashes[i] = (i + 1) << 32
        for distance in distances:
            hashes[i] = mix64(hashes[i] + history[feature_type][positions - distance])
    return hashes
