"""Hidden Markov model forward-backward algorithm, vectorized over sequences within a task.

Emissions are stored as lifts: P(symbol | state) / P(symbol). The probability of a sequence is its
probability under the unigram distribution multiplied by its lift.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripstrata.llm.arrays import Ragged

TRANSITION_PRIOR = 0.01
EMISSION_PRIOR = 2.0
# Prevents underflow in single-precision products.
MIN_PROBABILITY = 1e-9
FACTORIZATION_STEPS = 200


class Counts(NamedTuple):
    """Expected counts (sufficient statistics) for Baum-Welch, additive across sequences."""

    log10_lift: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def size(n_symbols: int, n_states: int) -> int:
        return 1 + n_states * (1 + n_states + n_symbols)

    @classmethod
    def view(cls, vector: np.ndarray, n_states: int) -> "Counts":
        """Split a flat vector into count arrays that share its memory."""
        rows = vector[1:].reshape(-1, n_states)
        return cls(vector[:1], rows[0], rows[1 : 1 + n_states], rows[1 + n_states :])


@dataclass(frozen=True)
class HiddenMarkovModel:
    starts: np.ndarray
    transitions: np.ndarray
    lifts: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: Counts, symbol_probs: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, smoothing rare symbols towards the marginal state distribution."""
        state_prior = _normalize(counts.emissions.sum(axis=0) + TRANSITION_PRIOR)
        state_posteriors = _normalize(counts.emissions + EMISSION_PRIOR * state_prior)
        return cls(
            _normalize(counts.starts + TRANSITION_PRIOR),
            _normalize(counts.transitions + TRANSITION_PRIOR),
            state_posteriors / (symbol_probs @ state_posteriors),
        )

    @classmethod
    def from_pairs(
        cls,
        bigram_counts: np.ndarray,
        symbol_probs: np.ndarray,
        n_states: int,
        seed: int,
    ) -> "HiddenMarkovModel":
        """Initialize a model from the bigram counts of the first symbols in the vocabulary.

        From a random initialization, Baum-Welch needs dozens of passes over the corpus to make
        progress. Factorizing the small bigram matrix avoids those passes.
        """
        emission_counts = np.random.default_rng(seed).gamma(
            1, size=(len(bigram_counts), n_states)
        )
        emission_counts *= (bigram_counts.sum(axis=0) + 1)[:, None]
        joint = np.eye(n_states) + 1 / n_states
        for _ in range(FACTORIZATION_STEPS):
            emissions = emission_counts / emission_counts.sum(axis=0)
            ratios = bigram_counts / (emissions @ joint @ emissions.T)
            next_weights = ratios @ emissions
            prev_weights = ratios.T @ emissions
            emission_counts = (
                emissions * (next_weights @ joint.T + prev_weights @ joint) / 2
                + TRANSITION_PRIOR
            )
            joint = joint * (emissions.T @ next_weights) + TRANSITION_PRIOR
        padded = np.pad(
            emission_counts, ((0, len(symbol_probs) - len(bigram_counts)), (0, 0))
        )
        return cls.from_counts(
            Counts(np.zeros(1), joint.sum(axis=1), joint, padded), symbol_probs
        )

    def in_single_precision(self) -> "HiddenMarkovModel":
        params = (self.starts, self.transitions, self.lifts)
        return HiddenMarkovModel(*(param.astype(np.float32) for param in params))

    def log10_lifts(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 lift of each sequence, marginalized over all state paths."""
        order = np.argsort(-sequences.lengths, kind="stable")
        totals = np.zeros(len(sequences))
        for _, _, scales in self._forward(sequences, order):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def add_expected_counts(self, sequences: Ragged, counts: Counts) -> None:
        """Run the E-step (forward-backward) and accumulate the results into `counts` in place."""
        order = np.argsort(-sequences.lengths, kind="stable")
        symbols, state_probs, scales = zip(*self._forward(sequences, order))
        beta = np.ones((len(sequences), len(self.starts)), self.lifts.dtype)
        transition_weights = np.zeros(self.transitions.shape)
        for step in reversed(range(len(symbols))):
            active = slice(len(symbols[step]))
            state_probs[step][:] *= beta[active]
            if step:
                weights = self.lifts.take(symbols[step], axis=0) * beta[active]
                weights /= scales[step][:, None]
                transition_weights += state_probs[step - 1][active].T @ weights
                beta[active] = weights @ self.transitions.T
        counts.log10_lift[:] += np.log10(np.concatenate(scales)).sum(dtype=float)
        counts.starts[:] += state_probs[0].sum(axis=0)
        counts.transitions[:] += transition_weights * self.transitions
        observations = np.concatenate(symbols, dtype=np.intp)
        posteriors = np.empty((len(self.starts), len(observations)), self.lifts.dtype)
        np.concatenate([probs.T for probs in state_probs], axis=1, out=posteriors)
        for state, weights in enumerate(posteriors):
            counts.emissions[:, state] += np.bincount(
                observations, weights, len(self.lifts)
            )

    def _forward(
        self, sequences: Ragged, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the symbols, scaled forward probabilities and scaling factors for each time step.

        `order` sorts the sequences by descending length, so the active ones always form a prefix.
        """
        offsets = sequences.bounds[order]
        ones = np.ones_like(self.starts)
        active_counts = len(sequences) - np.cumsum(np.bincount(sequences.lengths))[:-1]
        predicted = self.starts[None]
        for step, n_active in enumerate(active_counts.tolist()):
            symbols = sequences.values.take(offsets[:n_active] + step)
            alpha = self.lifts.take(symbols, axis=0)
            alpha *= predicted[:n_active]
            scales = alpha @ ones
            alpha /= scales[:, None]
            predicted = alpha @ self.transitions
            yield symbols, alpha, scales


def _normalize(weights: np.ndarray) -> np.ndarray:
    probs = weights / weights.sum(axis=-1, keepdims=True) + MIN_PROBABILITY
    return probs / probs.sum(axis=-1, keepdims=True)
