"""A character-level bidirectional LSTM with CRF transitions, trained in numpy."""

from __future__ import annotations

import numpy as np

# Characters by class: what a letter or digit is matters, which one it is doesn't.
_SIGNS = " \n@.-_+():/,\"'=#"
CLASSES = 5 + len(_SIGNS)
_CLASS = np.zeros(128, np.int64)
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = 1, 2, 3
_CLASS[[ord(c) for c in _SIGNS]] = np.arange(5, CLASSES)


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], 4)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags every character of equally long windows (rows of character classes)."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 3):
        random = np.random.default_rng(seed)
        self.hidden = hidden

        def draw(*shape):
            return random.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
                        "move": np.zeros((tags, tags), np.float32)}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = draw(CLASSES, 4 * hidden)
            self.weights[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[f"{side}_back"] = draw(hidden, 4 * hidden)

    def _run(self, x: np.ndarray, side: str) -> list[tuple]:
        """States of one direction; x is (steps, windows)."""
        w_in, w_back, n = self.weights[f"{side}_in"], self.weights[f"{side}_back"], self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        states = []
        for classes in x:
            gates = w_in[classes] + h @ w_back
            open_ = _logistic(gates[:, :3 * n])
            new = np.tanh(gates[:, 3 * n:])
            before, c_before = h, c
            c = open_[:, n:2 * n] * c + open_[:, :n] * new
            shown = np.tanh(c)
            h = open_[:, 2 * n:] * shown
            states.append((h, before, c_before, open_, new, shown))
        return states

    def _scores(self, x: np.ndarray):
        left, right = self._run(x, "left"), self._run(x[::-1], "right")
        both = np.concatenate([np.stack([s[0] for s in left]), np.stack([s[0] for s in right[::-1]])], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, left, right

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores, move = self._scores(windows.T)[0], self.weights["move"]
        total, back = scores[0], []
        for step in scores[1:]:
            ways = total[:, :, None] + move
            back.append(ways.argmax(axis=1))
            total = ways.max(axis=1) + step
        path = [total.argmax(axis=1)]
        for way in back[::-1]:
            path.append(np.take_along_axis(way, path[-1][:, None], 1)[:, 0])
        return np.stack(path[::-1], axis=1)

    def _gradients(self, x: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log likelihood of the gold tags; both are (steps, windows)."""
        w, n, count = self.weights, self.hidden, x.shape[1]
        scores, both, left, right = self._scores(x)
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for step in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + w["move"], 1) + step)
        for step in scores[:0:-1]:
            behind.append(_log_sum(w["move"] + (step + behind[-1])[:, None, :], 2))
        behind = behind[::-1]
        whole = _log_sum(ahead[-1], 1)
        error = np.exp(np.stack(ahead) + np.stack(behind) - whole[:, None])
        np.put_along_axis(error, gold[:, :, None],
                          np.take_along_axis(error, gold[:, :, None], 2) - 1, 2)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        for t in range(1, len(x)):
            pair = ahead[t - 1][:, :, None] + w["move"] + (scores[t] + behind[t])[:, None, :]
            grad["move"] += np.exp(pair - whole[:, None, None]).sum(axis=0)
            np.add.at(grad["move"], (gold[t - 1], gold[t]), -1)
        grad["out"] = np.einsum("tnh,tnk->hk", both, error)
        grad["bias"] = error.sum(axis=(0, 1))
        into = error @ w["out"].T
        for side, states, given, seen in (("left", left, into[:, :, :n], x),
                                          ("right", right, into[::-1, :, n:], x[::-1])):
            dh = dc = np.zeros((count, n), np.float32)
            for t in range(len(x) - 1, -1, -1):
                _, before, c_before, open_, new, shown = states[t]
                take, keep, show = open_[:, :n], open_[:, n:2 * n], open_[:, 2 * n:]
                dh = dh + given[t]
                dc = dc + dh * show * (1 - shown * shown)
                gates = np.concatenate([dc * new, dc * c_before, dh * shown], axis=1) * open_ * (1 - open_)
                gates = np.concatenate([gates, dc * take * (1 - new * new)], axis=1)
                np.add.at(grad[f"{side}_in"], seen[t], gates)
                grad[f"{side}_back"] += before.T @ gates
                dh, dc = gates @ w[f"{side}_back"].T, dc * keep
        return {k: g / count for k, g in grad.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, passes: int = 6, batch: int = 64,
              rate: float = 0.02, seed: int = 5) -> None:
        """Fit to labelled windows with Adam; equal input gives equal weights."""
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = passes * -(-len(windows) // batch)
        for _ in range(passes):
            order = random.permutation(len(windows))
            for i in range(0, len(order), batch):
                chosen, step = order[i:i + batch], step + 1
                for k, g in self._gradients(windows[chosen].T, tags[chosen].T).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    pace = rate * (1 - step / (total + 1))
                    self.weights[k] -= (pace * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
