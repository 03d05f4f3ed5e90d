"""Multiple instance learning classifier with gated attention pooling.

    h_i = tanh(x_i E + e)                                  instance embedding
    a   = softmax_i((tanh(h_i V) * sigmoid(h_i U)) . w)    attention weights within a bag
    p   = sigmoid((sum_i a_i h_i) . c + b)                 bag probability from the pooled embedding

Only bags have labels. See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning" (2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kerbstone.llm.batches import sizes_to_offsets, parent_indices
from kerbstone.llm.passages import PassageBags

_ADAM_BETAS = (0.9, 0.999)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance; the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class AttentionNetwork(NamedTuple):
    """Model parameters, corresponding to E, e, V, U, w, c and b in the module docstring."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    salience: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, n_features: int, rng: np.random.Generator, hidden_dim: int = 32
    ) -> AttentionNetwork:
        """Randomly initialise a network with a zeroed output layer, so every bag has probability 0.5."""

        def init(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attn_dim = hidden_dim // 2
        encoder = init(n_features, hidden_dim)
        content = init(hidden_dim, attn_dim)
        gate = init(hidden_dim, attn_dim)
        return cls(
            encoder,
            np.zeros(hidden_dim),
            content,
            gate,
            init(attn_dim),
            np.zeros(hidden_dim),
            np.zeros(1),
        )

    def forward(self, bags: PassageBags) -> Activations:
        """Run the forward pass. Every bag must contain at least one instance."""
        starts = sizes_to_offsets(bags.sizes)[:-1]
        bag_indices = parent_indices(bags.sizes)
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.salience
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_indices])
        attention = exp_scores / np.add.reduceat(exp_scores, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        encoded, content, gate, attention, pooled, probability = self.forward(bags)
        bag_indices = parent_indices(bags.sizes)
        d_logit = (probability - labels) / len(labels)
        d_pooled = (d_logit[:, None] * self.output)[bag_indices]
        d_scores = attention * (d_pooled * (encoded - pooled[bag_indices])).sum(axis=1)
        d_gated = d_scores[:, None] * self.salience
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_linear = d_encoded * (1 - encoded**2)
        return AttentionNetwork(
            encoder=bags.features.T @ d_linear,
            encoder_bias=d_linear.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            salience=(content * gate).T @ d_scores,
            output=pooled.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )


def train_network(
    bags: PassageBags,
    labels: np.ndarray,
    seed: int = 0,
    n_steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-4,
) -> AttentionNetwork:
    """Train a network using Adam with linear learning rate decay. Deterministic for the same inputs and seed."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.initial(bags.features.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, n_steps + 1 if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(batch_size, len(labels)), replace=False
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        grads = network.gradient(
            bags.of_documents(batch_indices), labels[batch_indices]
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad = grad + weight_decay * param
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
