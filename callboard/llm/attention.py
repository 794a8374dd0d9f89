"""Gated-attention pooling for multiple-instance learning (Ilse et al., 2018).

A *bag* is a non-empty, contiguous range of rows (instances) in a feature matrix, delimited by offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from callboard.llm.batches import counts_to_offsets, expand_list_indices

_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.005, 0.1
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class _Activations(NamedTuple):
    encoded: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Parameters of a network that encodes each instance and scores each bag's attention-weighted mean."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    salience: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialise random weights with a zeroed output layer, so that every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        encoder = init_weights(input_dim, hidden_dim)
        content = init_weights(hidden_dim, hidden_dim)
        gate = init_weights(hidden_dim, hidden_dim)
        zeros = np.zeros(hidden_dim, np.float32)
        return cls(
            encoder,
            zeros,
            content,
            gate,
            salience=zeros,
            classifier=zeros,
            bias=zeros[:1],
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _Activations:
        """Run the forward pass and return all activations, including instance ``attention`` and bag ``scores``."""
        bag_starts = offsets[:-1]
        bag_sizes = np.diff(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        contents = np.tanh(encoded @ self.content)
        gates = _sigmoid(encoded @ self.gate)
        attention_logits = (contents * gates) @ self.salience
        exp_logits = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, bag_starts), bag_sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_starts), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return _Activations(
            encoded,
            contents,
            gates,
            attention,
            pooled,
            _sigmoid(pooled @ self.classifier + self.bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each parameter."""
        encoded, contents, gates, attention, pooled, scores = self.forward(
            features, offsets
        )
        bag_indices, _ = expand_list_indices(np.diff(offsets))
        grad_bag_logits = (scores - labels) / len(labels)
        grad_instance_logits = grad_bag_logits[bag_indices] * attention
        grad_attention_logits = grad_instance_logits * (
            (encoded - pooled[bag_indices]) @ self.classifier
        )
        grad_gated = np.outer(grad_attention_logits, self.salience)
        grad_content = grad_gated * gates * (1 - contents**2)
        grad_gate = grad_gated * contents * gates * (1 - gates)
        grad_encoded = (
            np.outer(grad_instance_logits, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            salience=grad_attention_logits @ (contents * gates),
            classifier=grad_bag_logits @ pooled,
            bias=grad_bag_logits.sum(keepdims=True),
        )


def fit_attention(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int,
    num_steps: int,
) -> GatedAttention:
    """Train on bag-level labels using Adam with weight decay and linear learning rate decay."""
    rng = np.random.default_rng(0)
    model = GatedAttention.initial(features.shape[1], hidden_dim, rng)
    first_moments, second_moments, bag_sizes = (
        [0.0] * len(model),
        [0.0] * len(model),
        np.diff(offsets),
    )
    for step in range(1, num_steps + 1 if len(labels) else 0):
        batch_bags = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        parent_indices, positions = expand_list_indices(bag_sizes[batch_bags])
        grads = model.gradient(
            features[offsets[batch_bags][parent_indices] + positions],
            counts_to_offsets(bag_sizes[batch_bags]),
            labels[batch_bags],
        )
        first_moments = [
            _MOMENTUM * m + (1 - _MOMENTUM) * grad
            for m, grad in zip(first_moments, grads)
        ]
        second_moments = [
            _SCALE_MOMENTUM * v + (1 - _SCALE_MOMENTUM) * grad**2
            for v, grad in zip(second_moments, grads)
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / num_steps)
            * (1 - _SCALE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        model = GatedAttention._make(
            weights - step_size * (m / (np.sqrt(v) + 1e-6) + _WEIGHT_DECAY * weights)
            for weights, m, v in zip(model, first_moments, second_moments)
        )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
