"""NumPy forward and backward passes for a small sequence network, one mini-batch at a time.

A gated recurrent unit (Cho et al., 2014) encodes the input sequence, and a linear head maps its final hidden state to
all target steps at once. As in Lai et al. (2018), a linear autoregressive term per feature is added to the output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GruForecaster:
    """The network architecture. Weights are passed in as one flat vector, which is easy to average and store."""

    window: int
    horizon: int
    n_features: int
    hidden: int

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        gate_dim = 3 * self.hidden
        output_dim = self.horizon * self.n_features
        return {
            "from_input": (2 * self.n_features + 1, gate_dim),
            "from_state": (self.hidden, gate_dim),
            "head": (self.hidden, output_dim),
            "bias": (output_dim,),
            "linear": (self.n_features, self.window, self.horizon),
        }

    def unpack(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into reshaped views, keyed by parameter name."""
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        parts = np.split(flat_weights, end_offsets[:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialise the GRU randomly, and the autoregressive term halfway between the repeated window and its mean."""
        flat_weights = np.zeros(
            sum(math.prod(shape) for shape in self.shapes.values()), np.float32
        )
        weights = self.unpack(flat_weights)
        rng = np.random.default_rng(seed)
        for name in ("from_input", "from_state"):
            weights[name][:] = rng.uniform(-1, 1, weights[name].shape) / math.sqrt(
                self.hidden
            )
        seasonal_naive = (
            np.arange(self.window)[:, None] == np.arange(self.horizon) % self.window
        )
        weights["linear"][:] = (seasonal_naive + 1 / self.window) / 2
        return flat_weights

    def predict(self, flat_weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Forecast from inputs of shape (samples, steps, features), where NaN marks a missing value."""
        return self._forward(self.unpack(flat_weights), self._encode(inputs))[0]

    def loss_and_gradient(
        self, flat_weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the smoothed mean absolute error and its gradient. NaN targets contribute zero error."""
        weights = self.unpack(flat_weights)
        encoded = self._encode(inputs)
        forecast, last_state, activations = self._forward(weights, encoded)
        errors = np.nan_to_num(forecast - targets)
        smoothed = np.sqrt(errors**2 + 0.01)
        d_forecast = errors / smoothed / errors.size

        gradient = np.zeros_like(flat_weights)
        d_weights = self.unpack(gradient)
        d_output = d_forecast.reshape(len(inputs), -1)
        d_weights["bias"][:] = d_output.sum(axis=0)
        d_weights["head"][:] = last_state.T @ d_output
        d_weights["linear"][:] = self._by_feature(encoded).transpose(
            0, 2, 1
        ) @ self._by_feature(d_forecast)

        d_state = d_output @ weights["head"].T
        for step in reversed(range(self.window)):
            state, reset, update, state_proj, candidate = activations[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_from_state = np.hstack([d_reset, d_update, d_candidate * reset])
            d_weights["from_input"] += encoded[:, step].T @ np.hstack(
                [d_reset, d_update, d_candidate]
            )
            d_weights["from_state"] += state.T @ d_from_state
            d_state = d_state * update + d_from_state @ weights["from_state"].T
        return float(smoothed.mean() - 0.1), gradient

    def _forward(
        self, weights: dict[str, np.ndarray], encoded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        n_hidden = self.hidden
        state = np.zeros((len(encoded), n_hidden), encoded.dtype)
        activations = []
        for step in range(self.window):
            from_input = encoded[:, step] @ weights["from_input"]
            from_state = state @ weights["from_state"]
            gates = 0.5 + 0.5 * np.tanh(
                (from_input[:, : 2 * n_hidden] + from_state[:, : 2 * n_hidden]) / 2
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            state_proj = from_state[:, 2 * n_hidden :]
            candidate = np.tanh(from_input[:, 2 * n_hidden :] + reset * state_proj)
            activations.append((state, reset, update, state_proj, candidate))
            state = candidate + update * (state - candidate)
        head_output = (state @ weights["head"] + weights["bias"]).reshape(
            len(encoded), self.horizon, self.n_features
        )
        return (
            head_output
            + (self._by_feature(encoded) @ weights["linear"]).transpose(1, 2, 0),
            state,
            activations,
        )

    def _encode(self, inputs: np.ndarray) -> np.ndarray:
        """Concatenate each step's zero-filled values, a missing-value mask and a constant bias input."""
        missing = np.isnan(inputs)
        return np.concatenate(
            [np.where(missing, 0, inputs), missing, np.ones_like(inputs[:, :, :1])],
            axis=2,
        )

    def _by_feature(self, sequences: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            sequences[:, :, : self.n_features].transpose(2, 0, 1)
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.n_steps = 0
        self.mean = np.zeros_like(weights)
        self.mean_square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.n_steps += 1
        self.mean += (1 - self.MEAN_DECAY) * (gradient - self.mean)
        self.mean_square += (1 - self.SQUARE_DECAY) * (gradient**2 - self.mean_square)
        corrected_mean = self.mean / (1 - self.MEAN_DECAY**self.n_steps)
        corrected_rms = np.sqrt(
            self.mean_square / (1 - self.SQUARE_DECAY**self.n_steps)
        )
        self.weights -= self.rate * corrected_mean / (corrected_rms + 1e-8)
