"""A small byte-level convolutional neural network, implemented in NumPy.

Bytes are embedded, convolved with filters of several widths and max-pooled over the window, and a
softmax layer turns the pooled features into class probabilities. All filters share one weight matrix,
in which narrower filters are zero-masked beyond their width.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. Hundreds of languages need more filters and steps."""

    window_bytes: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 500
    batch_windows: int = 64
    learning_rate: float = 0.02


class ByteNetwork:
    """Network weights, with forward and backward passes over a batch that holds one window per row."""

    def __init__(
        self, class_count: int, design: NetworkConfig, rng: np.random.Generator
    ):
        self.design = design
        fan_in = np.repeat(design.widths, design.filters_per_width) * design.embedding
        self._sight = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": rng.normal(size=(256, design.embedding)) / 2,
            "filters": rng.normal(size=self._sight.shape)
            * self._sight
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), class_count)) / len(fan_in),
            "output_bias": np.zeros(class_count),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each weight's gradient of the mean cross-entropy loss against the ``targets`` probabilities."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        pooled, probs = self._classify(feature_maps.max(axis=0))
        logit_grads = (probs - targets) / len(windows)
        pooled_grads = logit_grads @ self.weights["output"].T * (pooled > 0)
        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        input_grads = pooled_grads[:, :, None] * self.weights["filters"].T
        grads_by_dim = input_grads.reshape(-1, self.design.embedding).T
        return {
            "embedding": np.stack(
                [
                    np.bincount(ngrams[max_indices].ravel(), dim_grads, 256)
                    for dim_grads in grads_by_dim
                ],
                axis=1,
            ),
            "filters": np.einsum("wfi,wf->if", inputs[max_indices], pooled_grads)
            * self._sight,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": pooled.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, each indexed by position and window."""
        ngrams = sliding_window_view(windows.T, max(self.design.widths), axis=0)
        inputs = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        feature_maps = inputs.reshape(-1, inputs.shape[2]) @ self.weights["filters"]
        return ngrams, inputs, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.weights["filter_bias"], 0)
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _generate_noise_text(size: int, rng: np.random.Generator) -> np.ndarray:
    """Generate ``size`` bytes of random words from a random range of non-Latin code points."""
    first_code_point = int(np.exp(rng.uniform(np.log(0x370), np.log(0xD000))))
    is_space = rng.random(size) < rng.random() / 4
    code_points = np.where(
        is_space, ord(" "), first_code_point + rng.integers(64, size=size)
    )
    return np.frombuffer("".join(map(chr, code_points)).encode(), np.uint8, size)


def train(
    data: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    design: NetworkConfig,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam on random windows sampled from the texts concatenated in ``data``.

    About half of the windows are truncated, so that the network also learns to classify short inputs. A few
    are replaced by noise with uniform targets, so that its confidence stays low on unseen scripts.
    """
    rng = np.random.default_rng(seed)
    class_count = labels.max() + 1
    network = ByteNetwork(class_count, design, rng)
    text_starts = np.cumsum(lengths) - lengths
    window_size = design.window_bytes
    batch_size = design.batch_windows
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in network.weights.items()}
        for _ in range(2)
    )
    for step in range(1, design.steps + 1):
        text_indices = rng.integers(len(lengths), size=batch_size)
        sample_lengths = np.minimum(
            rng.integers(window_size // 16, 2 * window_size, size=batch_size),
            np.minimum(lengths[text_indices], window_size),
        )
        window_starts = text_starts[text_indices] + rng.integers(
            lengths[text_indices] - sample_lengths + 1
        )
        windows = data.take(
            window_starts[:, None] + np.arange(window_size), mode="clip"
        )
        targets = np.float32(labels[text_indices, None] == np.arange(class_count))
        for row in range(batch_size // 16):
            windows[row], targets[row] = (
                _generate_noise_text(window_size, rng),
                1 / class_count,
            )
        windows[np.arange(window_size) >= sample_lengths[:, None]] = PADDING_BYTE
        learning_rate = design.learning_rate * min(1, 2 * (1 - step / design.steps))
        for name, gradient in network.gradients(windows, targets).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            gradient_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            network.weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / gradient_rms
            )
    return network
