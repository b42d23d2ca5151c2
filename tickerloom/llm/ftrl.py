"""Sparse multinomial logistic regression via follow-the-regularised-leader, with calibration."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tickerloom.llm import arrays
from tickerloom.llm.term_counts import TermCounts


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class FtrlTrainer:
    """Mini-batch FTRL-Proximal with elastic-net penalties (McMahan et al., KDD 2013).

    Each weight has its own learning rate and stays exactly zero until its accumulated gradient
    exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 4
    batch_size: int = 16

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights for adjusted gradient sums z and squared gradient sums n."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self,
        features: TermCounts,
        labels: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit one weight per term and class on the rows in ``train_indices``."""
        z, n = np.zeros((2, *shape), np.float32)
        offsets = arrays.lengths_to_offsets(features.lengths)
        rng = np.random.default_rng(0)
        sample_order = np.concatenate(
            [rng.permutation(train_indices) for _ in range(self.epochs)]
        )
        for batch_start in range(0, len(sample_order), self.batch_size):
            batch = sample_order[batch_start : batch_start + self.batch_size]
            lengths = features.lengths[batch]
            entry_indices = np.repeat(
                offsets[batch], lengths
            ) + arrays.segment_positions(lengths)
            col_indices, terms = pd.factorize(features.terms[entry_indices])
            inputs = np.zeros((len(batch), len(terms)), np.float32)
            inputs[arrays.segment_ids(lengths), col_indices] = features.values[
                entry_indices
            ]

            n_old = n[terms]
            weights = self.weights(z[terms], n_old)
            errors = np.exp(log_softmax(inputs @ weights))
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = inputs.T @ errors
            n[terms] = n_new = n_old + gradient**2
            z[terms] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return self.weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that maximises held-out likelihood (Guo et al., ICML 2017).

    Labels are smoothed with one pseudo-observation, so that a perfectly classified sample does not
    drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_rows + 1 / n_classes) / (n_rows + 1)
    temperatures = np.geomspace(0.02, 50, 200)
    return float(
        max(temperatures, key=lambda t: np.sum(targets * log_softmax(logits / t)))
    )
