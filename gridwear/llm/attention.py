"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Bags are labelled, but their instances are not. Each instance x is encoded as h = tanh(Wx + b) and
weighted by a softmax, within its bag, of w . (tanh(Vh) * sigmoid(Uh)). The bag's probability is a
logistic function of the weighted mean of h.
"""

from typing import NamedTuple

import numpy as np

from gridwear.llm import ragged

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
BAGS_PER_BATCH = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Layer outputs of a forward pass. The first four are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Network weights. Bags are passed as an instance matrix plus offsets and must be non-empty."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize a network that predicts a probability of 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        return cls(
            encoder=init_weights(n_features, HIDDEN_UNITS),
            encoder_bias=np.zeros(HIDDEN_UNITS),
            content=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            gate=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            attention=init_weights(ATTENTION_UNITS),
            output=np.zeros(HIDDEN_UNITS),
            output_bias=np.zeros(1),
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Run the forward pass: encode instances, apply attention pooling and score the bags."""
        starts = offsets[:-1]
        bag_index = ragged.owners(np.diff(offsets))
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_index])
        attention /= np.add.reduceat(attention, starts)[bag_index]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the bags' mean log loss with respect to every weight."""
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, offsets
        )
        bag_index = ragged.owners(np.diff(offsets))
        error = (probability - labels) / len(labels)
        weighted_error = attention * error[bag_index]
        grad_logit = weighted_error * ((encoded - pooled[bag_index]) @ self.output)
        grad_gated = np.outer(grad_logit, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (1 - encoded**2) * (
            np.outer(weighted_error, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=instances.T @ grad_encoded,
            encoder_bias=grad_encoded.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logit @ (content * gate),
            output=error @ pooled,
            output_bias=error.sum(keepdims=True),
        )


def fit_attention(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> GatedAttention:
    """Train with Adam on random mini-batches. Return an untrained network if there are no bags."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(instances.shape[1], rng)
    if not len(labels):
        return network
    # Adding 0.1 stops standardization from amplifying features with near-zero sample variance.
    mean = instances.mean(axis=0)
    scale = instances.std(axis=0) + 0.1
    bag_sizes = np.diff(offsets)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        bags = rng.choice(len(labels), min(len(labels), BAGS_PER_BATCH), replace=False)
        batch = (
            instances[ragged.concat_ranges(offsets[bags], bag_sizes[bags])] - mean
        ) / scale
        gradients = network.gradient(
            batch, ragged.offsets_from_lengths(bag_sizes[bags]), labels[bags]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            grad = grad + WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    encoder = network.encoder / scale[:, None]
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - mean @ encoder
    )
