"""A small neural network that predicts the masked symbol in the middle of a window from its surrounding context.

The context embeddings feed a single ReLU hidden layer. A two-level hierarchical softmax predicts a symbol group and
then a member of that group, so each prediction computes 2 * sqrt(vocabulary size) logits.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from partledger.llm.arrays import offsets_to_segment_ids
from partledger.llm.learning import (
    WeightLayout,
    named_views,
    scatter_add_rows,
    init_zero_weights,
)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``reach`` context symbols per side, and ``groups`` groups of ``groups`` symbols each."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    groups: int = 32

    @property
    def symbols(self) -> int:
        return self.groups**2

    @property
    def layout(self) -> WeightLayout:
        """The shape of each parameter array. The last column of both output layers is the bias."""
        return {
            "embeddings": (self.symbols + 1, self.embedding),
            "to_hidden": (self.hidden, 2 * self.reach * self.embedding),
            "hidden_bias": (self.hidden, 1),
            "to_group": (self.groups, self.hidden + 1),
            "to_member": (self.groups, self.groups, self.hidden + 1),
        }

    def pad(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both sides of each text, and return the padded array and the new positions of the symbols."""
        positions = (
            np.arange(len(symbols)) + (offsets_to_segment_ids(offsets) + 1) * self.reach
        )
        padded = np.full(len(symbols) + len(offsets) * self.reach, self.symbols)
        padded[positions] = symbols
        return padded, positions


def initialize_weights(shape: NetworkShape, symbol_counts: np.ndarray) -> np.ndarray:
    """Initialize weights to predict the unigram distribution, so that training only has to learn the context."""
    weights = init_zero_weights(shape.layout)
    rng = np.random.default_rng(0)
    params = named_views(weights, shape.layout)
    params.embeddings[:] = rng.normal(0, 0.3, params.embeddings.shape)
    params.to_hidden[:] = rng.normal(
        0, params.to_hidden.shape[1] ** -0.5, params.to_hidden.shape
    )
    counts = symbol_counts.reshape(shape.groups, shape.groups) + 0.1
    params.to_member[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    params.to_group[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    return weights


class ForwardPass:
    """A forward pass over the windows around ``positions``. Arrays hold one column per window, sorted by group."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        padded: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        self._shape = shape
        self._parts = named_views(weights, shape.layout)
        self._order = np.argsort(
            (padded[positions] // shape.groups).astype(np.uint16), kind="stable"
        )
        positions, params, batch_size = (
            positions[self._order],
            self._parts,
            len(positions),
        )
        groups, members = np.divmod(padded[positions], shape.groups)
        self._spans = [
            slice(*bounds)
            for bounds in pairwise(
                groups.searchsorted(np.arange(shape.groups + 1)).tolist()
            )
        ]
        self._right_answers = np.array(
            [groups, shape.groups + members]
        ) * batch_size + np.arange(batch_size)

        self._neighbours = padded.take(
            np.r_[-shape.reach : 0, 1 : shape.reach + 1][:, None] + positions
        )
        self._inputs = params.embeddings.take(self._neighbours.T, axis=0).reshape(
            batch_size, -1
        )
        self._hidden = np.ones((shape.hidden + 1, batch_size), weights.dtype)
        activations = np.matmul(params.to_hidden, self._inputs.T, out=self._hidden[:-1])
        activations += params.hidden_bias
        np.maximum(activations, 0, out=activations)

        # Index 0 is for the softmax over groups, index 1 for the softmax over the members of the target group.
        self._odds = logits = np.empty((2, shape.groups, batch_size), weights.dtype)
        np.matmul(params.to_group, self._hidden, out=logits[0])
        for member_weights, span in zip(params.to_member, self._spans):
            np.matmul(member_weights, self._hidden[:, span], out=logits[1, :, span])
        logits -= logits.max(axis=1, keepdims=True)
        self._totals = np.exp(logits, out=logits).sum(axis=1)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each masked symbol, in the order of the input positions."""
        log_probs = np.empty(len(self._order))
        probs = self._odds.take(self._right_answers) / self._totals
        log_probs[self._order] = np.log(
            np.maximum(probs, np.finfo(np.float32).tiny)
        ).sum(axis=0)
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as the weights."""
        gradient = init_zero_weights(self._shape.layout)
        shape = self._shape
        grads = named_views(gradient, shape.layout)
        params = self._parts
        logit_grads = self._odds * (1 / self._totals[:, None])
        logit_grads.ravel()[self._right_answers] -= 1

        grads.to_group[:] = logit_grads[0] @ self._hidden.T
        hidden_grads = np.empty_like(self._hidden[:-1])
        for member_weights, member_grads, span in zip(
            params.to_member, grads.to_member, self._spans
        ):
            member_grads[:] = logit_grads[1, :, span] @ self._hidden[:, span].T
            np.matmul(
                member_weights[:, :-1].T,
                logit_grads[1, :, span],
                out=hidden_grads[:, span],
            )
        hidden_grads += params.to_group[:, :-1].T @ logit_grads[0]
        hidden_grads *= self._hidden[:-1] > 0

        grads.to_hidden[:] = hidden_grads @ self._inputs
        grads.hidden_bias[:, 0] = hidden_grads.sum(axis=1)
        weights_by_dim = params.to_hidden.reshape(
            shape.hidden, -1, shape.embedding
        ).T.reshape(-1, shape.hidden)
        input_grads = (weights_by_dim @ hidden_grads).reshape(shape.embedding, -1)
        grads.embeddings[:] = scatter_add_rows(
            self._neighbours.ravel(), input_grads.T, len(params.embeddings)
        )
        return gradient / len(self._order)
