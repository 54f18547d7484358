"""Train a span classifier from labeling function votes, without labeled spans (weak supervision).

Both the label model and the classifier are fitted on a pattern's candidate counts per combination of votes and shape
features. The labeling functions bound the number of combinations, so memory use does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from headrace.llm.pii.labelers import PRIOR_ACCURACY, SHAPE_FEATURES

# Clip the estimates so that votes still matter when nearly all candidates in the corpus belong to one class.
CLASS_PRIOR_BOUNDS = (0.3, 0.7)
ACCURACY_BOUNDS = (0.55, 0.99)

# Strength of the priors, as a pseudo-count of candidates.
PRIOR_WEIGHT = 20.0

# Probability that a candidate is PII when all labeling functions abstain.
NO_VOTE_PROBABILITY = 0.1

MAX_ITERATIONS = 200
TOLERANCE = 1e-8
L2_PENALTY = 1e-3

# Feature layout: intercept, all-abstained flag, votes (1, -1 or 0), shape features.
FEATURE_COUNT = 2 + len(PRIOR_ACCURACY) + len(SHAPE_FEATURES)
_VOTE_FEATURES = slice(2, 2 + len(PRIOR_ACCURACY))


@dataclass(frozen=True)
class FeatureCounts:
    """Candidate counts for one pattern, with one entry per combination of `features`."""

    features: np.ndarray
    is_base: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) model: the PII class prior (`share`) and each labeling function's `accuracy` when it votes."""

    share: float
    accuracy: np.ndarray

    @classmethod
    def estimate(cls, counts: FeatureCounts) -> LabelModel:
        """Fit the model by expectation-maximization, starting from the prior accuracies."""
        votes = counts.features[:, _VOTE_FEATURES]
        prior_accuracy = np.array(list(PRIOR_ACCURACY.values()))
        unlabeled_counts = counts.count * (votes.any(axis=1) & ~counts.is_base)
        model = cls(0.5, prior_accuracy)
        for _ in range(MAX_ITERATIONS):
            probs = model.chance(counts)
            correct = (counts.count * probs) @ (votes > 0) + (
                counts.count * (1 - probs)
            ) @ (votes < 0)
            class_prior = _smoothed_rate(
                unlabeled_counts @ probs, unlabeled_counts.sum(), 0.5
            ).clip(*CLASS_PRIOR_BOUNDS)
            model = cls(
                class_prior,
                _smoothed_rate(
                    correct, counts.count @ (votes != 0), prior_accuracy
                ).clip(*ACCURACY_BOUNDS),
            )
            if np.allclose(model.chance(counts), probs, rtol=0, atol=TOLERANCE):
                break
        return model

    def chance(self, counts: FeatureCounts) -> np.ndarray:
        """Return the probability that each entry is PII. Base spans are known positives."""
        return np.where(counts.is_base, 1.0, _sigmoid(counts.features @ self.weights()))

    def weights(self) -> np.ndarray:
        """Return the weighted vote as the coefficients of a linear classifier."""
        intercept = _logit(self.share)
        return np.array(
            [
                intercept,
                _logit(NO_VOTE_PROBABILITY) - intercept,
                *_logit(self.accuracy),
                *np.zeros(len(SHAPE_FEATURES)),
            ]
        )


def train_classifier(counts: FeatureCounts, label_model: LabelModel) -> np.ndarray:
    """Fit logistic regression weights to the soft labels, using Newton steps with a fixed upper bound on the Hessian.

    The weights are regularized toward the label model's, so its weighted vote decides cases not seen in the corpus.
    """
    features = counts.features
    soft_labels = label_model.chance(counts)
    weighted = features.T * (counts.count / max(counts.count.sum(), 1))
    inv_hessian = np.linalg.inv(
        weighted @ features / 4 + L2_PENALTY * np.eye(FEATURE_COUNT)
    )
    weights = prior_weights = label_model.weights()
    for _ in range(MAX_ITERATIONS):
        weights = weights - inv_hessian @ (
            weighted @ (_sigmoid(features @ weights) - soft_labels)
            + L2_PENALTY * (weights - prior_weights)
        )
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
