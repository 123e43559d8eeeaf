"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language's
vectors are clustered so that different scripts or styles are not averaged into a centroid that fits
none of them. A text is assigned the language of the centroid with the highest cosine similarity,
unless that similarity is below the rejection threshold learned for that language and text length.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import (
    to_code_points,
    to_list_array,
    flatten_lists,
    iter_strings,
)
from reelmerge.llm.rows import with_struct_fields
from reelmerge.llm.sampling import bottom_k_per_group
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import DOUBLE, INT, STRING, schema_of
from reelmerge.workspace import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3)
FEATURE_BITS = 15
# Sublinear TF scaling. Log scaling would give a short foreign passage as much weight as the surrounding text.
COUNT_EXPONENT = 0.75
# With 4 centroids per language, this limits the broadcast model to 256 MiB.
MAX_LANGUAGES = 512
POINTS_PER_STEP = 1 << 16
KMEANS_ITERATIONS = 8
# Resolution of the cosine histogram for each language and length bucket (log2 of the letter count).
COSINE_BINS = 200
LENGTH_BUCKETS = 32
# A bucket with fewer texts gives an unreliable estimate, so it falls back to the next shorter bucket's threshold.
MIN_TEXTS_PER_BUCKET = 20
REJECTION_RATE = 0.005

_NUM_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = np.uint32(1)
_THRESHOLD_SCHEMA = schema_of(nearest_lang=STRING, band=INT, floor=DOUBLE)


class NgramCounter:
    """Counts character n-grams in lowercased text, collapsing each run of non-letters into one word boundary."""

    def __init__(self) -> None:
        # Lookup table of symbols to hash: code point + 1 for letters, the word boundary marker otherwise.
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._symbols *= np.strings.isalpha(self._symbols.view("U1"))
        self._symbols += _WORD_BOUNDARY

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the feature indices, their counts and the letter count. A text without letters has no features."""
        symbols = self._symbols.take(to_code_points(f" {text.lower()} "))
        is_letter = symbols != _WORD_BOUNDARY
        n_letters = np.count_nonzero(is_letter)
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[0] = n_letters > 0
        symbols = symbols[keep_mask]
        # Most texts have far fewer n-grams than there are features, so a dense count array would be mostly zeros.
        if len(symbols) <= min(POINTS_PER_STEP, _NUM_FEATURES // len(NGRAM_LENGTHS)):
            return *_count_by_sorting(self._features_from(symbols)), n_letters
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for start in range(0, len(symbols), POINTS_PER_STEP):
            chunk = symbols[start : start + POINTS_PER_STEP + max(NGRAM_LENGTHS) - 1]
            counts += np.bincount(self._features_from(chunk), minlength=_NUM_FEATURES)
        features = np.flatnonzero(counts > 0)
        return features, counts[features], n_letters

    @staticmethod
    def _features_from(symbols: np.ndarray) -> np.ndarray:
        """Return the feature index of each n-gram that starts within the first ``POINTS_PER_STEP`` symbols."""
        hashes = [symbols * _HASH_MULTIPLIER]
        for offset in range(1, max(NGRAM_LENGTHS)):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ symbols[offset:])
                * _HASH_MULTIPLIER
            )
        return np.concatenate(
            [hashes[length - 1][:POINTS_PER_STEP] for length in NGRAM_LENGTHS]
        ) >> (32 - FEATURE_BITS)


def _count_by_sorting(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and counts, avoiding the overhead of ``np.unique_counts`` on small arrays. Sorts in place."""
    features.sort()
    is_boundary = np.ones(len(features) + 1, bool)
    is_boundary[1:-1] = features[1:] != features[:-1]
    (offsets,) = is_boundary.nonzero()
    return features.take(offsets[:-1]).astype(np.int64), offsets[1:] - offsets[:-1]


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = counts.astype(np.float32) ** COUNT_EXPONENT * idf.take(features)
    return weights / np.sqrt(weights @ weights) if len(weights) else weights


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted nearest-centroid language classifier.

    ``owners`` maps each column of ``centroids`` to its language index. ``floors`` holds the
    rejection thresholds, indexed by language and length bucket.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    def identify(self, docs: DataFrame, with_band: bool = False) -> DataFrame:
        """Add ``nearest_lang``, its ``cosine`` similarity (0 to 1), ``rejected`` and ``language`` to ``docs``.

        ``language`` is ``nearest_lang``, or ``und`` if the prediction is rejected. Null texts and texts
        without letters get ``und`` in both columns and cosine 0, as do all texts if the model has no
        languages. Ties go to the first language in code point order. Prediction uses the full text and
        no other column, and requires no shuffle. ``with_band`` also adds the length bucket as ``band``.
        """
        fields = [
            "nearest_lang",
            "cosine",
            "rejected",
            *(["band"] if with_band else []),
        ]
        return _with_language(with_struct_fields(docs, self._nearest(docs, *fields)))

    def _nearest(self, docs: DataFrame, *fields: str) -> Column:
        types = {
            "nearest_lang": "string",
            "cosine": "double",
            "rejected": "boolean",
            "band": "int",
        }
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf(", ".join(f"{field} {types[field]}" for field in fields))
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ngram_counter = NgramCounter()
            for texts in batches:
                columns = _classify(texts, ngram_counter, **broadcast_model.value)
                yield pa.StructArray.from_arrays(
                    [columns[field] for field in fields], fields
                )

        return predict_language.asNondeterministic()("text")


def _with_language(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "language",
        F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest_lang")),
    )


def _classify(
    texts: pa.Array, grams: NgramCounter, languages, idf, centroids, owners, floors
) -> dict[str, pa.Array]:
    lang_idx = np.full(len(texts), len(languages))
    cosines = np.zeros(len(texts))
    buckets = np.zeros(len(texts), np.int32)
    for row, text in enumerate(iter_strings(texts)):
        features, counts, n_letters = grams.count(text)
        if n_letters and languages:
            similarities = _normalized_tfidf(features, counts, idf) @ centroids.take(
                features, axis=0
            )
            nearest = similarities.argmax()
            lang_idx[row], cosines[row] = owners[nearest], similarities[nearest]
            buckets[row] = min(int(n_letters).bit_length(), LENGTH_BUCKETS - 1)
    cosines = cosines.round(6).clip(0, 1)
    return {
        "nearest_lang": pa.array([*languages, UNDETERMINED]).take(lang_idx),
        "cosine": pa.array(cosines),
        "rejected": pa.array(
            cosines
            < np.vstack([floors, np.full(LENGTH_BUCKETS, np.inf)])[lang_idx, buckets]
        ),
        "band": pa.array(buckets),
    }


def fit_language_identifier(
    train_df: DataFrame,
    centroids: int = 4,
    sample_size: int = 2_000,
    rejected_share: float | None = REJECTION_RATE,
) -> LanguageIdModel:
    """Fit a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Document frequencies and rejection thresholds use all such rows. Each threshold rejects up to
    ``rejected_share`` of a language's training texts of similar length. Centroids are fitted in one
    task per language, on a hash-based sample of at most ``sample_size`` distinct texts. The model is
    independent of row order. More than ``MAX_LANGUAGES`` languages is an error.
    If ``rejected_share`` is None, all thresholds are zero, which saves a pass over the texts.
    """
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select("text", "lang")
    idf = _inverse_document_frequencies(train_df)
    clusters = _fit_centroids(train_df, idf, centroids, sample_size)
    clusters = clusters.sort_by([("lang", "ascending"), ("number", "ascending")])
    languages = sorted(set(clusters["lang"].to_pylist()))
    lang_idx = np.array(
        [languages.index(lang) for lang in clusters["lang"].to_pylist()], np.int64
    )
    matrix = (
        flatten_lists(clusters["centroid"].combine_chunks())[0]
        .reshape(len(lang_idx), _NUM_FEATURES)
        .T.copy()
    )
    base_model = LanguageIdModel(
        languages, idf, matrix, lang_idx, np.zeros((len(languages), LENGTH_BUCKETS))
    )
    if rejected_share is None:
        return base_model
    scored = base_model.identify(train_df, with_band=True)
    return replace(
        base_model, floors=_fit_rejection_thresholds(languages, scored, rejected_share)
    )


def fit_and_identify(
    docs: DataFrame,
    is_training: Column,
    keep: Sequence[str],
    rejected_share: float = REJECTION_RATE,
    **fit_kwargs: int,
) -> DataFrame:
    """Fit on the training rows and return the ``keep`` columns of ``docs`` followed by the prediction columns.

    Predictions match ``fit_language_identifier(docs.where(is_training), ...).identify(docs)``, which
    scores each training text twice: once to fit thresholds and once to predict. This function eagerly
    scores every text once and materializes the scores and ``keep`` columns in the shared folder.
    The thresholds are then fitted on those scores and applied to them.
    """
    base_model = fit_language_identifier(
        docs.filter(is_training), rejected_share=None, **fit_kwargs
    )
    input_df = docs.select(
        F.struct(*keep).alias("kept"),
        F.when(is_training, F.col("lang")).alias("lang"),
        "text",
    )
    scored = materialize(
        base_model.identify(input_df, with_band=True).drop("text", "language"),
        "nearest-languages",
    )
    thresholds = _fit_rejection_thresholds(base_model.languages, scored, rejected_share)
    thresholds = [
        (base_model.languages[i], bucket, threshold)
        for (i, bucket), threshold in np.ndenumerate(thresholds)
    ]
    scored = scored.join(
        F.broadcast(create_local_df(docs.sparkSession, thresholds, _THRESHOLD_SCHEMA)),
        ["nearest_lang", "band"],
        "left",
    )
    # A text without a nearest language gets a null threshold, but is already marked as rejected.
    scored = _with_language(
        scored.withColumn(
            "rejected", F.col("rejected") | (F.col("cosine") < F.col("floor"))
        )
    )
    prediction_cols = ["nearest_lang", "cosine", "rejected", "language"]
    return scored.select(
        *[
            F.col("kept")[name].alias(name)
            for name in keep
            if name not in prediction_cols
        ],
        *prediction_cols,
    )


def _inverse_document_frequencies(train_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the number of texts with at least one letter.
        ngram_counter = NgramCounter()
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for text in iter_strings(batch["text"]):
                features, _, n_letters = ngram_counter.count(text)
                doc_freqs[features] += 1
                doc_freqs[-1] += n_letters > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    feature_counts = train_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    feature_counts = (
        feature_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "holders"
    ].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(
    train_df: DataFrame, idf: np.ndarray, n_centroids: int, sample_size: int
) -> pa.Table:
    hashed = train_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    sample_keys = bottom_k_per_group(
        hashed.select("lang", "draw").distinct(), ["lang"], sample_size, MAX_LANGUAGES
    )
    hash_cutoffs = (
        sample_keys.groupBy("lang").agg(F.max("draw").alias("last_draw")).toArrow()
    )
    sample = hashed.join(
        F.broadcast(train_df.sparkSession.createDataFrame(hash_cutoffs)), "lang"
    )
    sample = sample.filter(F.col("draw") <= F.col("last_draw")).select(
        "lang", "draw", "text"
    )
    sample = sample.dropDuplicates(["lang", "draw"])

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counter = NgramCounter()
        for batch in batches:
            ngram_counts = [
                ngram_counter.count(text)[:2] for text in iter_strings(batch["text"])
            ]
            features = to_list_array(
                [features for features, _ in ngram_counts], np.int32
            )
            weights = to_list_array(
                [_normalized_tfidf(*counts, idf) for counts in ngram_counts], np.float32
            )
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("weights", weights)

    def cluster(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("draw")
        features, offsets = flatten_lists(vectors["features"].combine_chunks())
        centroids = spherical_k_means(
            features,
            flatten_lists(vectors["weights"].combine_chunks())[0],
            offsets,
            n_centroids,
        )
        columns = (
            vectors["lang"][: len(centroids)],
            np.arange(len(centroids)),
            to_list_array(centroids, np.float32),
        )
        return pa.table(list(columns), ["lang", "number", "centroid"])

    return (
        sample.mapInArrow(
            vectorize,
            "lang string, draw bigint, features array<int>, weights array<float>",
        )
        .filter(F.size("features") > 0)
        .groupBy("lang")
        .applyInArrow(cluster, "lang string, number bigint, centroid array<float>")
        .toArrow()
    )


def spherical_k_means(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
) -> list[np.ndarray]:
    """Fit up to ``k`` unit centroids to sparse unit vectors, using k-means++-style initialisation."""
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)

    def compute_cosines(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                np.add.reduceat(centroid[features] * weights, offsets[:-1])
                for centroid in centroids
            ]
        )

    def compute_centroid(is_member: np.ndarray) -> np.ndarray:
        member_mask = np.repeat(is_member, lengths)
        total = np.bincount(features[member_mask], weights[member_mask], _NUM_FEATURES)
        return (total / np.linalg.norm(total)).astype(np.float32)

    centroids = [compute_centroid(np.ones(len(lengths), bool))]
    for _ in range(min(k, len(lengths)) - 1):
        # Weight by length to avoid wasting a centroid on a very short text.
        costs = (
            1 - compute_cosines(centroids).max(axis=0).astype(float)
        ) ** 2 * lengths + 1e-12
        centroids.append(
            compute_centroid(
                np.arange(len(lengths))
                == rng.choice(len(lengths), p=costs / costs.sum())
            )
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = compute_cosines(centroids).argmax(axis=0)
        centroids = [
            compute_centroid(assignments == cluster_id)
            for cluster_id in np.unique(assignments)
        ]
    return centroids


def _fit_rejection_thresholds(
    languages: list[str], scored: DataFrame, rejected_share: float
) -> np.ndarray:
    """Estimate the ``rejected_share`` quantile of cosine similarity for each language and length bucket.

    ``scored`` is the output of ``identify(..., with_band=True)``. Only correctly classified rows
    are used, so rows without a ``lang`` are ignored.
    """
    correct = scored.filter(
        (F.col("nearest_lang") == F.col("lang")) & (F.col("band") > 0)
    )
    counts = np.zeros((len(languages), LENGTH_BUCKETS, COSINE_BINS + 1), np.int64)
    histogram = correct.groupBy(
        "lang", "band", F.floor(F.col("cosine") * COSINE_BINS)
    ).count()
    for lang, bucket, cosine_bin, n_texts in histogram.collect():
        counts[languages.index(lang), bucket, cosine_bin] = n_texts
    totals = counts.sum(axis=2)
    thresholds = (counts.cumsum(axis=2) > rejected_share * totals[..., None]).argmax(
        axis=2
    ) / COSINE_BINS
    for bucket in range(LENGTH_BUCKETS):
        thresholds[:, bucket] = np.where(
            totals[:, bucket] >= MIN_TEXTS_PER_BUCKET,
            thresholds[:, bucket],
            thresholds[:, bucket - 1] * (bucket > 0),
        )
    return thresholds
