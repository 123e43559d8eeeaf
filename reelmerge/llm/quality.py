"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses page features (see ``views``). In each
round both score the whole corpus, and each passes high-confidence predictions on unlabelled documents
to the other as pseudo-labels. Both are calibrated on held-out labels, and a final regression on those
labels blends their predictions into one probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import flatten_utf8
from reelmerge.llm.rows import with_struct_fields
from reelmerge.llm.sampling import bottom_k_per_group
from reelmerge.llm.views import (
    NUM_CONTENT_FEATURES,
    NUM_PAGE_FEATURES,
    extract_view_features,
)
from reelmerge.workspace import materialize

VIEW_DIMENSIONS = {"content": NUM_CONTENT_FEATURES, "page": NUM_PAGE_FEATURES}
SCORE_COLUMNS = ("content_score", "page_score", "score")
METADATA_COLUMNS = ("source", "lang")
# Hold out every Nth label of each class for calibration.
HOLDOUT_INTERVAL = 4
# Maximum total weight of a view's pseudo-labels, relative to its real labels.
PSEUDO_LABEL_WEIGHT = 0.5
L2_PENALTY = 0.3
NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view ``weights`` and the ``blend`` coefficients that combine their log-odds. Intercepts come last."""

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    metadata: Sequence[str]
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``page_score``, the combined ``score``, and ``keep`` (``score >= threshold``).

        Scores are probabilities of good quality. Null texts and texts without words score 0. Each row
        is scored independently on its full text, without a shuffle. Empty input gives empty output.
        """
        weights, blend = self.weights, self.blend

        @F.arrow_udf(", ".join(f"{name} double" for name in SCORE_COLUMNS))
        def predict_scores(texts: pa.Array, fields: pa.Array) -> pa.Array:
            views = dict(
                zip(VIEW_DIMENSIONS, extract_view_features(texts, fields.flatten()))
            )
            logits = [_log_odds(views[view], weights[view]) for view in VIEW_DIMENSIONS]
            has_words = views["content"].any(axis=1)
            columns = [
                _sigmoid(values) * has_words
                for values in (*logits, _log_odds(np.column_stack(logits), blend))
            ]
            return pa.StructArray.from_arrays(
                [values.round(6) for values in columns], SCORE_COLUMNS
            )

        scored = with_struct_fields(
            docs,
            predict_scores.asNondeterministic()("text", _hash_metadata(self.metadata)),
        )
        return scored.withColumn("keep", F.col("score") >= threshold)


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = METADATA_COLUMNS,
    max_labels: int = 10_000,
    rounds: int = 3,
    labels_per_round: int = 1_000,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Train a quality model from ``labels``, which has ``doc_id`` and ``label_col`` (1 for good, 0 for bad).

    The regressions are fitted on at most ``max_labels`` labelled documents, sampled by hash; the rest
    are treated as unlabelled. In each round, a view pseudo-labels up to ``labels_per_round`` documents
    predicted with at least ``min_confidence``, in the class proportions of the labelled sample.

    Labels that are null, conflicting or match no document with words are ignored, and duplicates
    count once. Only one row per id is used for training. A null in a ``metadata`` column is treated
    as an ordinary value. Without labels or documents, every text with words scores 0.5.
    The model is independent of row order.
    """
    features = materialize(_extract_features(docs, metadata), "views")
    labelled = _sample_labelled(features, labels, label_col, max_labels)
    y = labelled["label"].to_numpy().astype(float)
    held_out = np.zeros(len(y), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(y == label)[HOLDOUT_INTERVAL - 1 :: HOLDOUT_INTERVAL]
        ] = True
    x_by_view = {
        view: _to_feature_matrix(labelled[view], view) for view in VIEW_DIMENSIONS
    }
    pseudo_labelled = {
        view: labelled.select(["doc_id", view, "label"])[:0] for view in VIEW_DIMENSIONS
    }

    def fit(view: str) -> np.ndarray:
        y_pseudo = pseudo_labelled[view]["label"].to_numpy()
        return _fit_view(
            x_by_view[view],
            y,
            held_out,
            _to_feature_matrix(pseudo_labelled[view][view], view),
            y_pseudo,
        )

    weights = {view: fit(view) for view in VIEW_DIMENSIONS}
    for round_idx in range(rounds if 0 < y.sum() < len(y) else 0):
        used_ids = np.concatenate(
            [
                table["doc_id"].to_numpy()
                for table in (labelled, *pseudo_labelled.values())
            ]
        )
        quotas = [
            max(1, round(labels_per_round * fraction))
            for fraction in (1 - y.mean(), y.mean())
        ]
        new_labels = _select_pseudo_labels(
            features, weights, used_ids, quotas, min_confidence, round_idx
        )
        for view in VIEW_DIMENSIONS:
            from_other_view = new_labels.filter(pc.field("teacher") != view).select(
                ["doc_id", view, "label"]
            )
            pseudo_labelled[view] = pa.concat_tables(
                [
                    pseudo_labelled[view],
                    from_other_view.cast(pseudo_labelled[view].schema),
                ]
            )
        weights = {view: fit(view) for view in VIEW_DIMENSIONS}

    logits = np.column_stack(
        [
            _log_odds(x_by_view[view][held_out], weights[view])
            for view in VIEW_DIMENSIONS
        ]
    )
    blend = fit_logistic(
        logits, _smooth_labels(y[held_out]), prior=np.array([0.5, 0.5, 0.0])
    )
    return QualityModel(
        weights,
        blend,
        tuple(metadata),
        {view: len(pseudo_labelled[view]) for view in VIEW_DIMENSIONS},
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(name), name).alias(name) for name in metadata]
    return F.struct(*hashes or [F.lit(0).cast("bigint")])


def _extract_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Extract float16 features for both views, skipping documents without an id or words."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = dict(
                zip(
                    VIEW_DIMENSIONS,
                    extract_view_features(batch["text"], batch["fields"].flatten()),
                )
            )
            columns = {
                view: pa.array([row.tobytes() for row in rows], pa.binary())
                for view, rows in views.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns}).filter(
                views["content"].any(axis=1)
            )

    inputs = docs.select(
        F.col("doc_id").cast("bigint"), "text", _hash_metadata(metadata).alias("fields")
    )
    inputs = inputs.filter(F.col("doc_id").isNotNull())
    return inputs.mapInArrow(
        featurize_batches, "doc_id bigint, content binary, page binary"
    )


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        flatten_utf8(column)[0]
        .view(np.float16)
        .reshape(len(column), VIEW_DIMENSIONS[view])
    )


def _collect_features(features: DataFrame, sample: pa.Table) -> pa.Table:
    """Collect both views' features to the driver for a bounded sample of ids, sorted by ``draw``."""
    joined = features.join(
        F.broadcast(features.sparkSession.createDataFrame(sample)), "doc_id"
    )
    deduplicated = joined.groupBy(*sample.column_names).agg(
        F.max(F.struct(*VIEW_DIMENSIONS)).alias("views")
    )
    return (
        deduplicated.select(*sample.column_names, "views.*").toArrow().sort_by("draw")
    )


def _sample_labelled(
    features: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> pa.Table:
    consistent_labels = (
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    matched_labels = consistent_labels.join(
        features.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidates = matched_labels.select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    return _collect_features(
        features, candidates.orderBy("draw").limit(max_labels).toArrow()
    )


def _select_pseudo_labels(
    features: DataFrame,
    weights: dict,
    used_ids: np.ndarray,
    quotas: list[int],
    min_confidence: float,
    seed: int,
) -> pa.Table:
    """Sample unused, high-confidence documents by hash, up to the quota for each ``teacher`` view and ``label``."""

    def predict_confident_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(~np.isin(batch["doc_id"].to_numpy(), used_ids))
            for view in VIEW_DIMENSIONS:
                probs = _sigmoid(
                    _log_odds(_to_feature_matrix(batch[view], view), weights[view])
                )
                teacher = pa.array([view] * len(batch), pa.string())
                label = (probs > 0.5).astype(np.int32)
                predictions = pa.record_batch(
                    {"doc_id": batch["doc_id"], "teacher": teacher, "label": label}
                )
                yield predictions.filter(np.maximum(probs, 1 - probs) >= min_confidence)

    candidates = features.mapInArrow(
        predict_confident_labels, "doc_id bigint, teacher string, label int"
    )
    candidates = candidates.withColumn(
        "draw", F.xxhash64("doc_id", "teacher", F.lit(seed))
    )
    sample = bottom_k_per_group(
        candidates,
        ["teacher", "label"],
        max(quotas),
        len(VIEW_DIMENSIONS) * len(quotas),
    )
    sample = sample.filter(F.col("position") <= F.lit(quotas)[F.col("label")]).drop(
        "position"
    )
    return _collect_features(features, sample.toArrow())


def _fit_view(
    x: np.ndarray,
    y: np.ndarray,
    held_out: np.ndarray,
    x_pseudo: np.ndarray,
    y_pseudo: np.ndarray,
):
    """Fit on labels and pseudo-labels, then calibrate on the held-out labels with Platt scaling (Platt, 1999)."""
    n_real = np.count_nonzero(~held_out)
    sample_weight = np.repeat(
        [1.0, min(1.0, PSEUDO_LABEL_WEIGHT * n_real / max(1, len(y_pseudo)))],
        [n_real, len(y_pseudo)],
    )
    weights = fit_logistic(
        np.vstack([x[~held_out], x_pseudo]),
        np.concatenate([y[~held_out], y_pseudo]),
        sample_weight,
    )
    logits = _log_odds(x[held_out], weights)[:, None]
    scale, shift = fit_logistic(
        logits, _smooth_labels(y[held_out]), prior=np.array([1.0, 0.0])
    )
    return np.append(scale * weights[:-1], scale * weights[-1] + shift)


def _smooth_labels(y: np.ndarray) -> np.ndarray:
    """Smooth labels away from 0 and 1 to avoid overconfidence on small, separable samples."""
    n_positive, n_negative = y.sum(), len(y) - y.sum()
    return np.where(y > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features.astype(float) @ weights[:-1] + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight=1.0,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights (intercept last) by damped Newton steps, with an L2 penalty towards ``prior``."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1]) + prior

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return np.sum(
            sample_weight * (np.logaddexp(0, logits) - targets * logits)
        ) + L2_PENALTY / 2 * np.sum((coefs - prior) ** 2)

    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (sample_weight * (probs - targets)) + L2_PENALTY * (
            weights - prior
        )
        scaled = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + L2_PENALTY * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
