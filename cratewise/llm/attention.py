"""Multiple-instance learning with gated attention, following Ilse, Tomczak and Welling (2018).

Only bags have labels. Instances are embedded, attention-pooled per bag, and classified by a logistic output layer.
Bags are passed as a single instance matrix plus bag offsets, and must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cratewise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class Activations(NamedTuple):
    """Forward-pass outputs. ``chance`` is each bag's predicted probability; ``attention`` sums to 1 per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    chance: np.ndarray


def _affine(inputs: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _affine_gradient(inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [inputs.T @ grad_output, grad_output.sum(axis=0, keepdims=True)]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network weights. The last row of each layer is its bias; ``focus`` has no bias."""

    embed: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    judge: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, width: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialise a network with random weights scaled by fan-in."""
        shapes = [
            (num_features + 1, width),
            (width + 1, width),
            (width + 1, width),
            (width,),
            (width + 1,),
        ]
        return cls(
            *(rng.normal(scale=shape[0] ** -0.5, size=shape) for shape in shapes)
        )

    def forward(self, instances: np.ndarray, bag_offsets: np.ndarray) -> Activations:
        """Run the forward pass and return the activations and bag probabilities."""
        bag_indices = offsets_to_row_indices(bag_offsets)
        bag_starts = bag_offsets[:-1]
        embedded = np.tanh(_affine(instances, self.embed))
        content = np.tanh(_affine(embedded, self.content))
        gate = sigmoid(_affine(embedded, self.gate))
        scores = (content * gate) @ self.focus
        attention = np.exp(
            scores - np.maximum.reduceat(scores, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * embedded, bag_starts)
        return Activations(
            embedded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(_affine(pooled, self.judge)),
        )

    def gradient(
        self, instances: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean cross-entropy loss, with the same structure as the weights."""
        bag_indices = offsets_to_row_indices(bag_offsets)
        embedded, content, gate, attention, pooled, probabilities = self.forward(
            instances, bag_offsets
        )
        grad_logits = (probabilities - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, self.judge[:-1])[bag_indices]
        grad_scores = attention * ((embedded - pooled[bag_indices]) * grad_pooled).sum(
            axis=1
        )
        grad_gated = np.outer(grad_scores, self.focus)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_embedded = (
            attention[:, None] * grad_pooled
            + grad_content @ self.content[:-1].T
            + grad_gate @ self.gate[:-1].T
        )
        return GatedAttention(
            embed=_affine_gradient(instances, grad_embedded * (1 - embedded**2)),
            content=_affine_gradient(embedded, grad_content),
            gate=_affine_gradient(embedded, grad_gate),
            focus=grad_scores @ (content * gate),
            judge=_affine_gradient(pooled, grad_logits),
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Adam settings: ``steps`` seeded mini-batches of ``batch_bags`` bags, with linear learning rate decay to zero."""

    width: int = 24
    steps: int = 800
    batch_bags: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 42

    def fit(
        self, instances: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Train the network end to end on bag-level labels."""
        rng = np.random.default_rng(self.seed)
        network = GatedAttention.untrained(instances.shape[1], self.width, rng)
        moments = {
            name: np.zeros((2, *weights.shape))
            for name, weights in vars(network).items()
        }
        bag_sizes = np.diff(bag_offsets)
        for step in range(1, self.steps + 1):
            sampled_bags = rng.integers(len(labels), size=self.batch_bags)
            batch = instances[
                concat_ranges(bag_offsets[sampled_bags], bag_sizes[sampled_bags])
            ].astype(np.float64)
            gradients = vars(
                network.gradient(
                    batch,
                    lengths_to_offsets(bag_sizes[sampled_bags]),
                    labels[sampled_bags],
                )
            )
            learning_rate = self.learning_rate * (1 - (step - 1) / self.steps)
            for name, weights in vars(network).items():
                grad, (exp_avg, exp_avg_sq) = (
                    gradients[name] + self.weight_decay * weights,
                    moments[name],
                )
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                weights -= (
                    learning_rate
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
        return network
