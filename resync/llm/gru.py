"""A small bidirectional gated recurrent network over bytes, in numpy.

Each direction keeps a hidden state h and, for a byte with input row x, computes
``z, r = sigmoid(x + h U)``, ``n = tanh(x + r * (h U))`` and ``h = n + z (h - n)``.  Both
states together label every position.  Arrays are (position, sequence, unit).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

HIDDEN = 8
LENGTH = 64

Weights = dict[str, np.ndarray]


def new_weights(labels: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    made = {"bias": np.zeros(labels), "out": rng.normal(0, 0.3, (2 * HIDDEN, labels))}
    for side in ("ahead", "back"):
        made[f"{side}_in"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
        made[f"{side}_u"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN))
    return {k: v.astype(np.float32) for k, v in made.items()}


def _run(x: np.ndarray, table: np.ndarray, u: np.ndarray, steps: range,
         note: Callable | None = None) -> np.ndarray:
    """Hidden states at every position of the byte sequences ``x``, taken in order of ``steps``.

    Gates are kept as ``2 sigmoid(a) - 1 = tanh(a / 2)``, with the halves moved into the weights.
    """
    x, halves = x.astype(np.intp), (0.5, 0.5, 1.0)
    in_z, in_r, in_n = (np.ascontiguousarray(w * f) for w, f in zip(np.split(table, 3, 1), halves))
    u_z, u_r, u_n = (np.ascontiguousarray(w * 0.5) for w in np.split(u, 3, 1))
    states = np.empty((*x.shape, HIDDEN), table.dtype)
    h = np.zeros((x.shape[1], HIDDEN), table.dtype)
    for t in steps:
        z, r, new = (np.take(w, x[t], 0, mode="clip") for w in (in_z, in_r, in_n))
        z += h @ u_z
        np.tanh(z, out=z)
        r += h @ u_r
        np.tanh(r, out=r)
        recurrent = h @ u_n
        r += 1
        new += r * recurrent
        np.tanh(new, out=new)
        if note:
            note(t, h, (z + 1) * 0.5, r * 0.5, new, recurrent * 2)
        after = np.subtract(h, new, out=states[t])
        after *= z
        after += h
        after += new
        after *= 0.5
        h = after
    return states


def probabilities(w: Weights, x: np.ndarray) -> np.ndarray:
    """The probability of each label at every position."""
    order = range(len(x))
    logits = _run(x, w["ahead_in"], w["ahead_u"], order).reshape(-1, HIDDEN) @ w["out"][:HIDDEN]
    logits += _run(x, w["back_in"], w["back_u"], order[::-1]).reshape(-1, HIDDEN) @ w["out"][HIDDEN:]
    logits += w["bias"]
    np.exp(logits, out=logits)  # states lie within (-1, 1), so this can't overflow
    logits /= logits @ np.ones((logits.shape[1], 1), logits.dtype)
    return logits.reshape(*x.shape, -1)


def gradients(w: Weights, x: np.ndarray, label: np.ndarray, real: np.ndarray) -> Weights:
    """Gradient of the mean cross-entropy over all real positions, by backpropagation through time."""
    order, found = range(len(x)), {}
    sides = {"ahead": (order, slice(0, HIDDEN)), "back": (order[::-1], slice(HIDDEN, None))}
    notes: dict[str, dict[int, tuple]] = {side: {} for side in sides}
    states = {side: _run(x, w[f"{side}_in"], w[f"{side}_u"], steps,
                         lambda t, *rest, kept=notes[side]: kept.__setitem__(t, rest))
              for side, (steps, _) in sides.items()}
    both = np.concatenate([states["ahead"], states["back"]], 2)
    error = both @ w["out"] + w["bias"]
    np.exp(error - error.max(2, keepdims=True), out=error)
    error /= error.sum(2, keepdims=True)
    error[:, np.arange(len(label)), label] -= 1
    error *= real[:, :, None] / real.sum()
    found["bias"] = error.sum((0, 1))
    found["out"] = np.einsum("tbh,tbl->hl", both, error)
    for side, (steps, units) in sides.items():
        from_output = error @ w["out"][units].T
        table, u = np.zeros_like(w[f"{side}_in"]), np.zeros_like(w[f"{side}_u"])
        carried = np.zeros_like(from_output[0])
        for t in steps[::-1]:
            h, z, r, new, recurrent = notes[side][t]
            d_h = carried + from_output[t]
            d_new = d_h * (1 - z) * (1 - new ** 2)
            d_gates = np.concatenate([d_h * (h - new) * z * (1 - z),
                                      d_new * recurrent * r * (1 - r)], 1)
            d_recurrent = np.concatenate([d_gates, d_new * r], 1)
            np.add.at(table, x[t], np.concatenate([d_gates, d_new], 1))
            u += h.T @ d_recurrent
            carried = d_h * z + d_recurrent @ w[f"{side}_u"].T
        found[f"{side}_in"], found[f"{side}_u"] = table, u
    return found


def fit(x: np.ndarray, label: np.ndarray, real: np.ndarray, labels: int, steps: int = 300,
        batch: int = 256, rate: float = 0.02, seed: int = 7) -> Weights:
    """Train on byte sequences (position, sequence) with one label each, by Adam."""
    rng, w = np.random.default_rng(seed), new_weights(labels, seed)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, x.shape[1], batch)
        for k, g in gradients(w, x[:, chosen], label[chosen], real[:, chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return w
