"""NumPy implementation of a bidirectional LSTM that scores each element of a sequence.

Variable-length sequences are concatenated on input. Both directions are computed together along an axis of size 2.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgercast.llm.arrays import slice_by_size, run_starts

MAX_BATCH_STEPS = 2**14


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _StepState(NamedTuple):
    """The gates (input, forget, output), candidate cell state, cell state and hidden state of one time step."""

    gates: np.ndarray
    proposal: np.ndarray
    cell: np.ndarray
    state: np.ndarray


class BiLstm(NamedTuple):
    """Model weights: an embedding layer, an LSTM per direction, and an output layer over the outputs of all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    read_states: np.ndarray
    read_embedding: np.ndarray
    read_bias: np.ndarray

    @classmethod
    def random(
        cls,
        input_dim: int,
        embedding_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> "BiLstm":
        gate_bias = np.zeros((2, 1, 4 * hidden_dim))
        gate_bias[..., hidden_dim : 2 * hidden_dim] = 1
        weights = (
            rng.normal(0, 0.1, (input_dim, embedding_dim)),
            np.zeros(embedding_dim),
            rng.normal(0, embedding_dim**-0.5, (2, embedding_dim, 4 * hidden_dim)),
            rng.normal(0, hidden_dim**-0.5, (2, hidden_dim, 4 * hidden_dim)),
            gate_bias,
            rng.normal(0, hidden_dim**-0.5, (2, 1, hidden_dim)),
            rng.normal(0, embedding_dim**-0.5, embedding_dim),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.embedding + self.embedding_bias, 0)

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of each element. Sequences are batched by similar length and never truncated."""
        scores = np.append(embedded @ self.read_embedding + self.read_bias, 0)
        length_buckets = np.frexp(lengths)[1]
        for bucket in np.unique(length_buckets[lengths > 0]):
            starts = run_starts(lengths)[length_buckets == bucket]
            sizes = lengths[length_buckets == bucket]
            for batch in slice_by_size(sizes, MAX_BATCH_STEPS):
                indices = _bidirectional_indices(starts[batch], sizes[batch])
                for rows, step in zip(indices, self._run(embedded, indices)):
                    np.add.at(
                        scores, rows, (step.state * self.read_states).sum(axis=-1)
                    )
        return scores[:-1]

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the mean log loss by backpropagation through time. NaN labels contribute no loss."""
        embedded = self.embed(vectors)
        indices = _bidirectional_indices(run_starts(lengths), lengths)
        gates, candidates, cells, states = map(
            np.stack, zip(*self._run(embedded, indices))
        )
        scores = np.append(embedded @ self.read_embedding + self.read_bias, 0)
        np.add.at(scores, indices, (states * self.read_states).sum(axis=-1))
        d_scores = (
            np.nan_to_num(_sigmoid(scores) - np.append(labels, np.nan)) / len(labels)
        ).astype(vectors.dtype)

        in_gate, forget_gate, out_gate = np.split(gates, 3, axis=-1)
        prev_cells, prev_states = (
            np.concatenate([0 * steps[:1], steps[:-1]]) for steps in (cells, states)
        )
        tanh_cells = np.tanh(cells)
        derivs = np.concatenate([gates * (1 - gates), 1 - candidates**2], axis=-1)
        d_states = d_scores[indices][..., None] * self.read_states
        d_preact = np.empty_like(derivs)
        d_cell = 0
        d_next = 0
        for t in reversed(range(len(indices))):
            d_state = d_states[t] + d_next
            d_cell = d_cell + d_state * out_gate[t] * (1 - tanh_cells[t] ** 2)
            d_gates = [
                d_cell * candidates[t],
                d_cell * prev_cells[t],
                d_state * tanh_cells[t],
                d_cell * in_gate[t],
            ]
            d_preact[t] = np.concatenate(d_gates, axis=-1) * derivs[t]
            d_cell = d_cell * forget_gate[t]
            d_next = d_preact[t] @ self.from_state.mT

        d_embedded = d_scores[:, None] * self.read_embedding
        for direction, d_inputs in enumerate(
            (d_preact @ self.from_input.mT).swapaxes(0, 1)
        ):
            d_embedded[indices[:, direction]] += d_inputs
        d_embedded = d_embedded[:-1] * (embedded > 0)
        return BiLstm(
            vectors.T @ d_embedded,
            d_embedded.sum(axis=0),
            _reshape_by_direction(embedded[indices]).mT
            @ _reshape_by_direction(d_preact),
            _reshape_by_direction(prev_states).mT @ _reshape_by_direction(d_preact),
            _reshape_by_direction(d_preact).sum(axis=1, keepdims=True),
            _reshape_by_direction(d_scores[indices][..., None] * states).sum(
                axis=1, keepdims=True
            ),
            d_scores[:-1] @ embedded,
            d_scores.sum(keepdims=True),
        )

    def _run(self, embedded: np.ndarray, indices: np.ndarray) -> Iterator[_StepState]:
        hidden_dim = self.from_state.shape[1]
        cell = state = np.zeros((*indices.shape[1:], hidden_dim), embedded.dtype)
        for rows in indices:
            preact = (
                embedded[rows] @ self.from_input
                + state @ self.from_state
                + self.gate_bias
            )
            gates = _sigmoid(preact[..., :-hidden_dim])
            candidate = np.tanh(preact[..., -hidden_dim:])
            cell = (
                gates[..., :hidden_dim] * candidate
                + gates[..., hidden_dim:-hidden_dim] * cell
            )
            state = gates[..., -hidden_dim:] * np.tanh(cell)
            yield _StepState(gates, candidate, cell, state)


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    seed: int,
    embedding_dim: int = 32,
    hidden_dim: int = 24,
    batch_size: int = 16,
    learning_rate: float = 0.01,
    weight_decay: float = 0.05,
) -> BiLstm:
    """Train on labelled vector sequences using AdamW, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    model = BiLstm.random(examples[0][0].shape[1], embedding_dim, hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    lengths = np.array([len(labels) for _, labels in examples])
    batches = []
    for _ in range(epochs):
        order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
        batches += [
            order[start : start + batch_size]
            for start in rng.permutation(range(0, len(order), batch_size))
        ]
    for step, batch in enumerate(batches, 1):
        vectors, labels = map(
            np.concatenate, zip(*(examples[index] for index in batch))
        )
        gradients = model.gradients(vectors, lengths[batch], labels)
        current_lr = learning_rate * (1 - (step - 1) / len(batches))
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= current_lr * (update + weight_decay * weights)
    return model


def _bidirectional_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return element indices of shape (steps, directions, sequences), padded with -1 after each sequence ends."""
    step = np.arange(lengths.max())[:, None]
    return np.where(
        (step < lengths)[:, None],
        np.stack([starts + step, starts + lengths - 1 - step], axis=1),
        -1,
    )


def _reshape_by_direction(steps: np.ndarray) -> np.ndarray:
    return steps.swapaxes(0, 1).reshape(2, -1, steps.shape[-1])
