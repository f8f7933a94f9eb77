"""Score toxicity by compression distance, with one Zstandard dictionary per class.

Each window of a text is compressed with both a non-toxic and a toxic dictionary. The window's gain
is the number of bytes saved by the toxic one. A calibrated threshold determines which gains count
as hits, and logistic regression maps the hits and text length to a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    get,
    lit,
    log1p,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.dictionaries import (
    MEASURES,
    THRESHOLDS,
    DictionarySettings,
    train_dictionaries,
)
from tripstrata.llm.frames import select_id_and_text
from tripstrata.sources.scratch import materialize

RIDGE_PENALTY = 0.05
# Use a large constant feature so that the ridge penalty barely affects the intercept.
INTERCEPT = 10.0


@dataclass(frozen=True)
class Calibration:
    """The index of the selected gain threshold (`choice`) and the fitted feature `weights`."""

    choice: int
    weights: tuple[float, ...]

    def score(self, profile: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it has no words."""
        features = _build_features(profile, lit(self.choice))
        log_odds = sum(
            weight * feature for weight, feature in zip(self.weights, features)
        )
        return when(profile["n_windows"] == 0, 0.0).otherwise(1 / (1 + exp(-log_odds)))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: DictionarySettings = DictionarySettings(),
) -> DataFrame:
    """Train on `labels` (`doc_id`, `toxic` 0 or 1) and score the full text of every document.

    Returns `doc_id`, `text_hash`, `n_windows`, `n_hits` and a `score` from 0 to 1 that depends only
    on the text. Null, empty and whitespace-only texts score 0. Duplicate rows and rows with a null
    id are scored normally. Other columns are ignored. Empty input returns no rows.

    Labels containing a null are ignored, and conflicting labels resolve to toxic. If no document
    is labeled toxic, all scores are 0.
    """
    texts = select_id_and_text(documents)
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    with materialize(
        labels_by_doc.agg(expr("bool_or(boolean(toxic)) AS toxic"))
    ) as resolved_labels:
        profile = train_dictionaries(
            texts, resolved_labels.rows, settings
        ).gain_profile(col("text"))
        profiles = materialize(
            texts.select("doc_id", _text_hash(), profile.alias("profile"))
        ).rows
        calibration = calibrate(profiles.join(resolved_labels.rows, "doc_id"))
    return profiles.select(
        "doc_id",
        "text_hash",
        "profile.n_windows",
        col("profile.hits")[calibration.choice].alias("n_hits"),
        calibration.score(col("profile")).alias("score"),
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    settings: DictionarySettings = DictionarySettings(),
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, keeping all columns."""
    toxic = score_toxicity(documents, labels, settings).where(col("score") >= threshold)
    rejected = toxic.selectExpr(
        "doc_id AS rejected_id", "text_hash AS rejected_hash"
    ).distinct()
    keyed_docs = documents.select(struct("*").alias("row"), "doc_id", _text_hash())
    join_condition = expr("doc_id <=> rejected_id AND text_hash = rejected_hash")
    return keyed_docs.join(rejected, join_condition, "left_anti").select("row.*")


def calibrate(labeled_profiles: DataFrame) -> Calibration:
    """Select the threshold and weights that best predict `toxic` from `profile` over all rows.

    Features are log-scaled and rounded to one decimal, so the distinct feature rows and counts
    collected to the driver stay small regardless of the number of documents.
    """
    features = _build_features(col("profile"), col("choice"))
    choices = list(range(len(THRESHOLDS)))
    histogram = (
        labeled_profiles.withColumn("choice", explode(lit(choices)))
        .groupBy(
            "choice",
            "toxic",
            *(value.alias(f"x{n}") for n, value in enumerate(features)),
        )
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    row_choices, toxic, *columns, counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not toxic.any():
        return Calibration(0, (-np.inf,))
    fits = []
    for choice in choices:
        mask = row_choices == choice
        loss, weights = _fit_logistic_regression(
            np.column_stack(columns)[mask], toxic[mask], counts[mask]
        )
        fits.append((loss, choice, tuple(weights.tolist())))
    return Calibration(*min(fits)[1:])


def _build_features(profile: Column, choice: Column) -> list[Column]:
    """Build model features. Length applies only if there are hits, as long texts get more by chance."""
    measures = [get(profile[name], choice) for name in MEASURES]
    has_hits = signum(measures[0])
    measures.append(has_hits * profile["n_windows"])
    return [
        lit(INTERCEPT),
        has_hits,
        *(rint(10 * log1p(measure)) / 10 for measure in measures),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit ridge logistic regression by Newton's method with line search. Returns (loss, weights)."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_losses = np.logaddexp(0, log_odds) - labels * log_odds
        return counts @ log_losses + RIDGE_PENALTY * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (counts * (probs - labels)) + 2 * RIDGE_PENALTY * weights
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + 2 * RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=compute_loss
        )
        if compute_loss(best_weights) >= (1 - 1e-9) * compute_loss(weights):
            return compute_loss(weights), weights
        weights = best_weights


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")
