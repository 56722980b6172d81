"""Recurrent layers in numpy: forward passes, gradients and the optimizer.

Sequences are arrays (time, batch, features). Masked steps, where ``mask`` is 0,
leave a state as it is, so padding at either end has no effect.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)


class Gru:
    """Gated recurrent units in one direction. Gates: update, reset, candidate."""

    def __init__(self, n_in: int, width: int, rng: np.random.Generator):
        self.width = width
        self.params = {"w": _weights(rng, n_in, 3 * width), "u": _weights(rng, width, 3 * width), "b": np.zeros(3 * width, np.float32)}

    def project(self, x: np.ndarray) -> np.ndarray:
        return x @ self.params["w"] + self.params["b"]

    def forward(self, projected: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        n, u = self.width, self.params["u"]
        state = np.zeros((projected.shape[1], n), np.float32)
        out = np.empty((*projected.shape[:2], n), np.float32)
        for t in range(len(projected)):
            recurrent = state @ u
            gates = sigmoid(projected[t, :, : 2 * n] + recurrent[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(projected[t, :, 2 * n :] + reset * recurrent[:, 2 * n :])
            if trace is not None:
                trace.append((state, update, reset, fresh, recurrent[:, 2 * n :]))
            state = state + mask[t] * (1 - update) * (fresh - state)
            out[t] = state
        return out

    def backward(self, d_out: np.ndarray, mask: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the projected inputs and of ``u``."""
        n, u = self.width, self.params["u"]
        d_projected, d_u = np.empty((*d_out.shape[:2], 3 * n), np.float32), np.zeros_like(u)
        d_state = np.zeros_like(d_out[0])
        for t in range(len(d_out) - 1, -1, -1):
            state, update, reset, fresh, recurrent = trace[t]
            d_state = d_state + d_out[t]
            d_new = d_state * mask[t]
            d_fresh = d_new * (1 - update) * (1 - fresh**2)
            d_update = d_new * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * recurrent * reset * (1 - reset)
            d_projected[t] = np.concatenate([d_update, d_reset, d_fresh], 1)
            d_recurrent = np.concatenate([d_update, d_reset, d_fresh * reset], 1)
            d_u += state.T @ d_recurrent
            d_state = d_state - d_new * (1 - update) + d_recurrent @ u.T
        return d_projected, d_u


class Lstm:
    """Long short-term memory in one direction. Gates: input, forget, output, candidate."""

    def __init__(self, n_in: int, width: int, rng: np.random.Generator):
        self.width = width
        self.params = {"w": _weights(rng, n_in, 4 * width), "u": _weights(rng, width, 4 * width), "b": np.zeros(4 * width, np.float32)}
        self.params["b"][width : 2 * width] = 1

    def project(self, x: np.ndarray) -> np.ndarray:
        return x @ self.params["w"] + self.params["b"]

    def forward(self, projected: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        n, u = self.width, self.params["u"]
        state = np.zeros((projected.shape[1], n), np.float32)
        cell = state
        out = np.empty((*projected.shape[:2], n), np.float32)
        for t in range(len(projected)):
            total = projected[t] + state @ u
            gates, fresh = sigmoid(total[:, : 3 * n]), np.tanh(total[:, 3 * n :])
            new_cell = gates[:, n : 2 * n] * cell + gates[:, :n] * fresh
            shown = np.tanh(new_cell)
            if trace is not None:
                trace.append((state, cell, gates, fresh, shown))
            state = state + mask[t] * (gates[:, 2 * n :] * shown - state)
            cell = cell + mask[t] * (new_cell - cell)
            out[t] = state
        return out

    def backward(self, d_out: np.ndarray, mask: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the projected inputs and of ``u``."""
        n, u = self.width, self.params["u"]
        d_projected, d_u = np.empty((*d_out.shape[:2], 4 * n), np.float32), np.zeros_like(u)
        d_state = d_cell = np.zeros_like(d_out[0])
        for t in range(len(d_out) - 1, -1, -1):
            state, cell, gates, fresh, shown = trace[t]
            enter, forget, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            d_state = d_state + d_out[t]
            d_new = d_state * mask[t]
            d_new_cell = d_cell * mask[t] + d_new * show * (1 - shown**2)
            d_gates = np.concatenate([d_new_cell * fresh, d_new_cell * cell, d_new * shown], 1) * gates * (1 - gates)
            d_projected[t] = np.concatenate([d_gates, d_new_cell * enter * (1 - fresh**2)], 1)
            d_u += state.T @ d_projected[t]
            d_cell = d_cell * (1 - mask[t]) + d_new_cell * forget
            d_state = d_state * (1 - mask[t]) + d_projected[t] @ u.T
        return d_projected, d_u


class Both:
    """Two layers of one kind, the second of which reads each sequence backwards."""

    def __init__(self, kind: type, n_in: int, width: int, rng: np.random.Generator):
        self.layers = kind(n_in, width, rng), kind(n_in, width, rng)

    @property
    def params(self) -> dict[str, np.ndarray]:
        return {f"{name}{i}": value for i, layer in enumerate(self.layers) for name, value in layer.params.items()}

    def forward(self, x: np.ndarray, places: np.ndarray, mask: np.ndarray, traces: tuple[list, list] | None = None) -> np.ndarray:
        """``places`` (time, batch) says which row of ``x`` stands where, so that repeated inputs are projected once."""
        traces = traces or (None, None)
        ahead, back = self.layers
        return np.concatenate(
            [ahead.forward(ahead.project(x)[places], mask, traces[0]), back.forward(back.project(x)[places[::-1]], mask[::-1], traces[1])[::-1]], 2
        )

    def backward(self, d_out, x, places, mask, traces) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients of ``x`` and of the parameters."""
        width, d_x, grads = self.layers[0].width, 0, {}
        for i, layer in enumerate(self.layers):
            step = 1 - 2 * i
            d_projected, grads[f"u{i}"] = layer.backward(d_out[::step, :, i * width : (i + 1) * width], mask[::step], traces[i])
            d_rows = np.zeros((len(x), d_projected.shape[2]), np.float32)
            np.add.at(d_rows, places[::step].ravel(), d_projected.reshape(-1, d_projected.shape[2]))
            grads[f"w{i}"], grads[f"b{i}"] = x.T @ d_rows, d_rows.sum(0)
            d_x = d_x + d_rows @ layer.params["w"].T
        return d_x, grads


class Adam:
    """Updates parameter arrays in place.

    Arrays named in ``tables`` hold a row per word or the like. Their step
    sizes lean on the table's largest gradient, so that rare words, which are
    easily learned by heart, move less than those that keep recurring.
    """

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.01, tables: tuple[str, ...] = ()):
        self.params, self.rate, self.steps, self.tables = params, rate, 0, tables
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (grad - mean)
            squared = grad * grad
            if name in self.tables:
                squared = np.sqrt(squared * squared.max())
            square += 0.001 * (squared - square)
            self.params[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
