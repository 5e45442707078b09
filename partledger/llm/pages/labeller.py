"""A bidirectional LSTM that classifies each block of a page as main content or boilerplate."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from partledger.llm.arrays import offsets_to_segment_ids
from partledger.llm.learning import (
    Adam,
    WeightLayout,
    named_views,
    sigmoid,
    scatter_add_rows,
    init_zero_weights,
)
from partledger.llm.pages.encoding import WORD_BUCKETS, EncodedPages

_PATH_SIZE, _WORD_SIZE, _STATE_SIZE = 20, 4, 16
_INPUT_SIZE = _PATH_SIZE + _WORD_SIZE
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.05
_DIRECTIONS = np.array([[0], [1]])


@dataclass(frozen=True)
class BlockLabeller:
    """The path feature vocabulary and model weights. Out-of-vocabulary features are ignored."""

    features: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(
        cls, pages: EncodedPages, labels: np.ndarray, steps: int
    ) -> "BlockLabeller":
        """Train on ``steps`` random mini-batches of pages, using full backpropagation through time."""
        features = pd.Index(np.unique(pages.paths))
        rng = np.random.default_rng(0)
        model = cls(features, init_zero_weights(_layout(features)))
        params = named_views(model.weights, _layout(features))
        for matrix in (params.from_input, params.from_state, params.to_label):
            matrix[:] = rng.normal(0, 0.2, matrix.shape)
        params.gate_bias[..., _STATE_SIZE : 2 * _STATE_SIZE] = 1
        optimizer = Adam(model.weights)
        for step in range(steps):
            batch, block_indices = pages.select(
                rng.integers(len(pages.page_bounds) - 1, size=_PAGES_PER_STEP)
            )
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            optimizer.step(
                ForwardPass(model, batch, keep_steps=True).gradient(
                    labels[block_indices]
                ),
                learning_rate,
            )
            model.weights[:] *= 1 - learning_rate * _WEIGHT_DECAY
        return model

    def is_main(self, pages: EncodedPages) -> np.ndarray:
        """Return a boolean mask of the blocks whose main-content probability exceeds 0.5."""
        return ForwardPass(self, pages).log_odds > 0


class ForwardPass:
    """A single forward pass. Timestep t processes the t-th block from each end of every page that is long enough."""

    def __init__(
        self, model: BlockLabeller, pages: EncodedPages, keep_steps: bool = False
    ) -> None:
        self._layout = _layout(model.features)
        self._parts = params = named_views(model.weights, self._layout)
        self._paths = _EmbeddingBags(
            model.features.get_indexer(pages.paths) + 1, pages.path_bounds
        )
        self._words = _EmbeddingBags(pages.words, pages.word_bounds)
        self._word_shares = 1 / (np.diff(pages.word_bounds)[:, None] + 4)
        embeddings = [
            self._paths.sums(params.paths),
            self._words.sums(params.words) * self._word_shares,
        ]
        self._inputs = np.tanh(np.hstack(embeddings)).astype(model.weights.dtype)

        projections = self._inputs @ params.from_input + params.gate_bias
        outputs = np.zeros((2, len(self._inputs), _STATE_SIZE), projections.dtype)
        hidden = cell = np.zeros(
            (2, len(pages.page_bounds), _STATE_SIZE), projections.dtype
        )
        self._steps = []
        for block_indices in _iter_timestep_indices(pages.page_bounds):
            prev_hidden = hidden[:, : block_indices.shape[1]]
            prev_cell = cell[:, : block_indices.shape[1]]
            gates = sigmoid(
                projections[_DIRECTIONS, block_indices]
                + prev_hidden @ params.from_state
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            outputs[_DIRECTIONS, block_indices] = hidden = output_gate * tanh_cell
            if keep_steps:
                self._steps.append(
                    (block_indices, prev_hidden, prev_cell, gates, tanh_cell)
                )
        self._summaries = np.hstack([*outputs, self._inputs])
        self.log_odds = self._summaries @ params.to_label + params.label_bias

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss over all blocks, in the same layout as the weights."""
        gradient = init_zero_weights(self._layout)
        params = self._parts
        grads = named_views(gradient, self._layout)
        logit_grads = (sigmoid(self.log_odds) - labels) / len(labels)
        grads.to_label[:], grads.label_bias[:] = (
            logit_grads @ self._summaries,
            logit_grads.sum(),
        )
        *output_grads, input_grads = np.hsplit(
            np.outer(logit_grads, params.to_label), [_STATE_SIZE, 2 * _STATE_SIZE]
        )
        output_grads = np.array(output_grads)

        preact_grads = np.zeros((2, len(labels), 4 * _STATE_SIZE), logit_grads.dtype)
        hidden_grads, cell_grads = np.zeros(
            (2, *self._steps[0][1].shape), logit_grads.dtype
        )
        for block_indices, prev_hidden, prev_cell, gates, tanh_cell in reversed(
            self._steps
        ):
            active = slice(block_indices.shape[1])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            hidden_grad = (
                hidden_grads[:, active] + output_grads[_DIRECTIONS, block_indices]
            )
            cell_grad = cell_grads[:, active] + hidden_grad * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                cell_grad * (2 * candidate - 1),
                cell_grad * prev_cell,
                hidden_grad * tanh_cell,
                cell_grad * 2 * input_gate,
            ]
            preact_grads[_DIRECTIONS, block_indices] = preact_grad = (
                np.concatenate(gate_grads, axis=2) * gates * (1 - gates)
            )
            grads.from_state += prev_hidden.mT @ preact_grad
            hidden_grads[:, active], cell_grads[:, active] = (
                preact_grad @ params.from_state.mT,
                cell_grad * forget_gate,
            )

        grads.from_input[:], grads.gate_bias[:, 0] = (
            self._inputs.T @ preact_grads,
            preact_grads.sum(axis=1),
        )
        input_grads = (
            input_grads + (preact_grads @ params.from_input.mT).sum(axis=0)
        ) * (1 - self._inputs**2)
        grads.paths[:] = self._paths.gradient(
            input_grads[:, :_PATH_SIZE], len(params.paths)
        )
        grads.words[:] = self._words.gradient(
            input_grads[:, _PATH_SIZE:] * self._word_shares, WORD_BUCKETS
        )
        return gradient


class _EmbeddingBags:
    """A sum-pooled embedding lookup with one bag of indices per block."""

    def __init__(self, indices: np.ndarray, offsets: np.ndarray) -> None:
        self._rows = indices
        self._owners = offsets_to_segment_ids(offsets)
        self._count = len(offsets) - 1

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        return scatter_add_rows(
            self._owners, embeddings.T.take(self._rows, axis=1).T, self._count
        )

    def gradient(self, output_grads: np.ndarray, num_embeddings: int) -> np.ndarray:
        return scatter_add_rows(
            self._rows, output_grads.T.take(self._owners, axis=1).T, num_embeddings
        )


def _layout(features: pd.Index) -> WeightLayout:
    """Return the weight shapes by name.

    Row 0 of ``paths`` is reserved for unknown features and stays zero. A leading axis of size 2 indexes the direction.
    """
    return {
        "paths": (len(features) + 1, _PATH_SIZE),
        "words": (WORD_BUCKETS, _WORD_SIZE),
        "from_input": (2, _INPUT_SIZE, 4 * _STATE_SIZE),
        "from_state": (2, _STATE_SIZE, 4 * _STATE_SIZE),
        "gate_bias": (2, 1, 4 * _STATE_SIZE),
        "to_label": (2 * _STATE_SIZE + _INPUT_SIZE,),
        "label_bias": (1,),
    }


def _iter_timestep_indices(page_bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward block indices per timestep. Pages are sorted longest first to avoid padding."""
    lengths = np.diff(page_bounds)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.array([page_bounds[order], page_bounds[order + 1] - 1])
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, batch_size in enumerate(batch_sizes):
        yield endpoints[:, :batch_size] + step * (1 - 2 * _DIRECTIONS)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split the activations into input, forget and output gates and the candidate cell state, scaled to [0, 1]."""
    return [
        gates[..., start : start + _STATE_SIZE]
        for start in range(0, 4 * _STATE_SIZE, _STATE_SIZE)
    ]
