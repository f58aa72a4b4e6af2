"""A bidirectional GRU with attention pooling that outputs one logit per word window.

Arrays are laid out as (gate, direction, window, unit), so both directions advance in one step.
"""

from typing import NamedTuple, Self

import numpy as np


class AttentiveGru(NamedTuple):
    """Model weights, with gates ordered as update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    biases: np.ndarray
    heads: (
        np.ndarray
    )  # project a hidden state to an attention score and a per-word logit
    offset: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_units: int, rng: np.random.Generator) -> Self:
        """Create a network with randomly initialized weights."""
        weights = (
            rng.normal(0, n_inputs**-0.5, (3, 2, n_inputs, n_units)),
            rng.normal(0, 0.5 * n_units**-0.5, (3, 2, n_units, n_units)),
            np.zeros((3, 2, 1, n_units)),
            rng.normal(0, n_units**-0.5, (2, n_units, 2)),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def logits(
        self, embeddings: np.ndarray, windows: np.ndarray, batch_size: int = 512
    ) -> np.ndarray:
        """Compute one logit per row of ``windows``, whose values index into ``embeddings``."""
        projected = embeddings @ self.inputs + self.biases
        batches = np.split(windows, range(batch_size, len(windows), batch_size))
        return np.concatenate([self._forward(projected, batch)[0] for batch in batches])

    def gradients(
        self, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Compute the mean cross-entropy gradients for the weights and ``embeddings``."""
        projected = embeddings @ self.inputs + self.biases
        tape = []
        logits, attention, word_logits = self._forward(projected, windows, tape)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_word_logits = attention * d_logits
        d_heads = np.stack(
            [d_word_logits * (word_logits - (logits - self.offset)), d_word_logits],
            axis=-1,
        )
        d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)

        grads = type(self)(*map(np.zeros_like, self))
        d_projected, d_state = np.zeros_like(projected), 0
        for (
            word_ids,
            prev_state,
            update,
            reset,
            candidate,
            recurrent_term,
            state,
        ), d_head in zip(reversed(tape), d_heads[::-1]):
            grads.heads[:] += state.mT @ d_head
            d_state = d_state + d_head @ self.heads.mT
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_gates = np.stack(
                [
                    d_update,
                    d_candidate * recurrent_term * reset * (1 - reset),
                    d_candidate,
                ]
            )
            np.add.at(d_projected, (slice(None), [[0], [1]], word_ids), d_gates)
            d_gates[2] *= reset
            grads.recurrent[:] += prev_state.mT @ d_gates
            d_state = d_state * (1 - update) + (d_gates @ self.recurrent.mT).sum(axis=0)
        grads.inputs[:] = embeddings.T @ d_projected
        grads.biases[:] = d_projected.sum(axis=2, keepdims=True)
        grads.offset[:] = d_logits.sum()
        return grads, (d_projected @ self.inputs.mT).sum(axis=(0, 1))

    def _forward(
        self, projected: np.ndarray, windows: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        *_, n_words, n_units = projected.shape
        both_directions = projected.reshape(3, 2 * n_words, n_units)
        state = np.zeros((2, len(windows), n_units), projected.dtype)
        head_outputs = []
        for word_ids in np.stack([windows.T, windows.T[::-1]], axis=1):
            input_terms = both_directions.take(word_ids + [[0], [n_words]], axis=1)
            recurrent_terms = state @ self.recurrent
            update, reset = sigmoid(input_terms[:2] + recurrent_terms[:2])
            candidate = np.tanh(input_terms[2] + reset * recurrent_terms[2])
            prev_state = state
            state = state + update * (candidate - state)
            head_outputs.append(state @ self.heads)
            if tape is not None:
                tape.append(
                    (
                        word_ids,
                        prev_state,
                        update,
                        reset,
                        candidate,
                        recurrent_terms[2],
                        state,
                    )
                )
        forward, backward = np.stack(head_outputs, axis=1)
        scores, word_logits = np.moveaxis(forward + backward[::-1], -1, 0)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * word_logits).sum(axis=0) + self.offset,
            attention,
            word_logits,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
