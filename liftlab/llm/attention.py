"""Multiple-instance learning with gated attention (Ilse et al., 2018).

A *bag* has one label and any number of instances. Instances are the rows of one matrix, ordered by
bag, and ``bag_sizes`` holds the number of instances in each bag. Bags must not be empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from liftlab.llm.adam import adam_optimize
from liftlab.llm.arrays import lengths_to_offsets, concat_ranges

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 400
_BAGS_PER_STEP = 128
_RATE = 0.02
_WEIGHT_DECAY = 3.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """An instance encoder, attention pooling over each bag, and a logistic output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> GatedAttention:
        """Minimize the log loss on binary ``labels``. With no training data, every bag scores 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        initial_weights = cls(
            encoder=init_weights(instances.shape[1], _ENCODING_SIZE),
            encoder_bias=np.zeros(_ENCODING_SIZE),
            content=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            gate=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            attention=init_weights(_ATTENTION_SIZE),
            output=np.zeros(_ENCODING_SIZE),
            output_bias=np.zeros(1),
        )
        offsets = lengths_to_offsets(bag_sizes)

        def compute_batch_gradients(weights: list[np.ndarray]) -> GatedAttention:
            model = cls(*weights)
            decay = _WEIGHT_DECAY / max(len(bag_sizes), _BAGS_PER_STEP)
            bag_indices = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
            batch = instances[
                concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])
            ]
            grads = model.gradients(batch, bag_sizes[bag_indices], labels[bag_indices])
            return grads._replace(
                encoder=grads.encoder + decay * model.encoder,
                output=grads.output + decay * model.output,
            )

        return cls(
            *adam_optimize(
                initial_weights,
                compute_batch_gradients,
                _STEPS if len(bag_sizes) else 0,
                _RATE,
            )
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        encodings = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gate = _sigmoid(encodings @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encodings, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the bags' mean log loss with respect to each weight."""
        encodings, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        errors = (scores - labels) / len(bag_sizes)
        weighted_errors = np.repeat(errors, bag_sizes) * attention
        grad_logits = weighted_errors * (
            encodings @ self.output - np.repeat(pooled @ self.output, bag_sizes)
        )
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_preactivation = (1 - encodings**2) * (
            np.outer(weighted_errors, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encodings.T @ grad_content,
            gate=encodings.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )
