"""A linear-chain conditional random field (Lafferty et al., 2001) that tags tokens as in or out of a span.

The score of a tag sequence is the sum of the feature weights of its tagged tokens, plus a transition weight
for each pair of adjacent tagged tokens. With two tags, all other transition weights can be absorbed into
these. Sequences are concatenated into a batch, with `opens` set to true at the first token of each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Clip scores here: beyond this, probabilities are indistinguishable from 0 or 1 in double precision.
_MAX_SCORE = 40.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated token sequences: one row of feature indices per template, and a sequence start mask."""

    features: np.ndarray
    opens: np.ndarray


@dataclass
class ChainCrf:
    weights: np.ndarray
    bias: float = 0.0
    transition: float = 0.0

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        return self._forward_backward(batch)[0]

    def _forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities that each token, and each adjacent pair, is tagged."""
        scores = self.bias + sum(self.weights[row] for row in batch.features).astype(
            np.float64
        )
        odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        # A transition factor of 1 makes tokens independent across sequence boundaries.
        transitions = np.where(batch.opens, 1.0, np.exp(self.transition))
        forward = _forward_odds(odds, transitions)
        backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
        token_odds = forward * backward / odds
        pair_odds = transitions[1:] * forward[:-1] * backward[1:]
        return token_odds / (1 + token_odds), pair_odds / (
            1 + forward[:-1] + backward[1:] + pair_odds
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SequenceBatch, np.ndarray]],
        n_features: int,
        *,
        steps: int = 150,
        learning_rate: float = 0.5,
    ) -> "ChainCrf":
        """Fit a model by maximum likelihood, running at least `steps` AdaGrad updates."""
        n_tagged = sum(tags.sum() for _, tags in batches)
        n_tokens = sum(len(tags) for _, tags in batches)
        model = cls(
            np.zeros(n_features, np.float32),
            bias=np.log((n_tagged + 0.01) / (n_tokens - n_tagged + 1)),
        )
        grad_squares = np.ones(n_features, np.float32)
        shared_grad_squares = np.ones(2)
        for batch, tags in list(batches) * -(-steps // max(len(batches), 1)):
            token_probs, pair_probs = model._forward_backward(batch)
            residuals = tags - token_probs
            grad = np.bincount(
                batch.features.ravel(),
                np.tile(residuals, len(batch.features)),
                n_features,
            )
            grad_squares += grad**2
            model.weights += learning_rate * grad / np.sqrt(grad_squares)
            shared_grad = np.array(
                [
                    residuals.sum(),
                    ((tags[:-1] & tags[1:]) - pair_probs)[~batch.opens[1:]].sum(),
                ]
            )
            shared_grad_squares += shared_grad**2
            bias_step, transition_step = (
                learning_rate * shared_grad / np.sqrt(shared_grad_squares)
            )
            model.bias += bias_step
            model.transition += transition_step
        return model


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward recursion in odds: ``x[t] = odds[t] (transitions[t] x[t-1] + 1) / (x[t-1] + 1)``."""
    return _solve_mobius_recurrence(odds * transitions, odds, np.ones(len(odds)))


def _solve_mobius_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` from 0, exactly and without a loop over t.

    Two steps compose into one of the same form, so the odd indices form a subproblem of half the size.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - len(a) % 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[odd] = _solve_mobius_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
