"""A small character tagger: an LSTM in each direction, and a CRF over the tags.

Written in numpy for windows of equal length. Arrays are (place, window, ...).
"""

from __future__ import annotations

import numpy as np

HIDDEN, STEPS, BATCH, RATE = 20, 150, 48, 0.02


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _run(symbols: np.ndarray, inputs: np.ndarray, loop: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs of one LSTM, and what its gradient needs."""
    size = len(loop)
    h = c = np.zeros((symbols.shape[1], size), dtype=np.float32)
    outputs, kept = [], []
    for at in symbols:
        z = inputs[at] + h @ loop
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        take, keep, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, last = c, h
        c = keep * c + take * new
        shown = np.tanh(c)
        h = show * shown
        outputs.append(h)
        kept.append((last, before, take, keep, show, new, shown))
    return np.stack(outputs), kept


def _run_gradient(symbols: np.ndarray, inputs: np.ndarray, loop: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = []
    d_h = d_c = np.zeros_like(d_out[0])
    for t in range(len(symbols) - 1, -1, -1):
        _, before, take, keep, show, new, shown = kept[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * show * (1 - shown**2)
        d_z = np.hstack([
            d_c * new * take * (1 - take), d_c * before * keep * (1 - keep),
            d_h * shown * show * (1 - show), d_c * take * (1 - new**2),
        ])
        steps.append(d_z)
        d_h, d_c = d_z @ loop.T, d_c * keep
    d_z = np.concatenate(steps[::-1])
    # A product with indicators is faster than adding row by row.
    which = (symbols.reshape(-1, 1) == np.arange(len(inputs))).astype(inputs.dtype)
    return which.T @ d_z, np.concatenate([k[0] for k in kept]).T @ d_z


class Tagger:
    """Tags for windows of symbols. ``weights`` are the arrays of an earlier fit."""

    def __init__(self, symbols: int, tags: int, weights: dict[str, np.ndarray] | None = None, seed: int = 1):
        if weights:
            self.weights = weights
            return
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {
            "inputs": draw(symbols, 4 * HIDDEN), "loop": draw(HIDDEN, 4 * HIDDEN),
            "back_inputs": draw(symbols, 4 * HIDDEN), "back_loop": draw(HIDDEN, 4 * HIDDEN),
            "out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags, dtype=np.float32), "moves": draw(tags, tags),
        }
        for name in ("inputs", "back_inputs"):
            self.weights[name][:, HIDDEN : 2 * HIDDEN] += 1

    def _scores(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        w = self.weights
        ahead, kept = _run(symbols, w["inputs"], w["loop"])
        back, back_kept = _run(symbols[::-1], w["back_inputs"], w["back_loop"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ w["out"] + w["bias"], both, kept, back_kept

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of a window's tags, and its gradient."""
        w, (places, n) = self.weights, symbols.shape
        scores, both, kept, back_kept = self._scores(symbols)
        moves = w["moves"]
        upto, after = np.empty_like(scores), np.zeros_like(scores)
        upto[0] = scores[0]
        for t in range(1, places):
            upto[t] = _log_sum(upto[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(places - 2, -1, -1):
            after[t] = _log_sum(moves + (scores[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(upto[-1], 1)
        d_scores = np.exp(upto + after - total[:, None])
        pairs = upto[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]
        d_moves = np.exp(pairs).sum(axis=(0, 1))
        t, b = np.indices(tags.shape)
        right = scores[t, b, tags].sum() + moves[tags[:-1], tags[1:]].sum()
        d_scores[t, b, tags] -= 1
        made = np.bincount((tags[:-1] * len(moves) + tags[1:]).ravel(), minlength=moves.size)
        d_moves -= made.reshape(moves.shape)
        d_scores, d_moves = d_scores / n, d_moves / n
        d_both = d_scores @ w["out"].T
        d = {"moves": d_moves, "bias": d_scores.sum(axis=(0, 1)), "out": np.tensordot(both, d_scores, axes=([0, 1], [0, 1]))}
        d["inputs"], d["loop"] = _run_gradient(symbols, w["inputs"], w["loop"], kept, d_both[:, :, :HIDDEN])
        d["back_inputs"], d["back_loop"] = _run_gradient(
            symbols[::-1], w["back_inputs"], w["back_loop"], back_kept, d_both[::-1, :, HIDDEN:]
        )
        return float(total.sum() - right) / n, d

    def fit(self, symbols: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 1) -> Tagger:
        """Adam on random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            batch = rng.integers(0, symbols.shape[1], BATCH)
            _, d = self.gradient(symbols[:, batch], tags[:, batch])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in d.values()))) / 5)
            for k, g in d.items():
                g = g / norm
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - RATE * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window."""
        scores, moves = self._scores(symbols)[0], self.weights["moves"]
        best, came = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        everyone = np.arange(symbols.shape[1])
        for back in reversed(came):
            tags.append(back[everyone, tags[-1]])
        return np.stack(tags[::-1])
