"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

It reads fixed windows of characters and scores a tag for each. Transition
scores between neighbouring tags are learned with it, so a span is decided as a
whole. Windows of a longer text overlap by half; their scores are blended, most
weight where a window sees context on both sides, and one best path is taken
over the whole stretch."""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 24
EMBEDDED = 12
_PRINTABLE = 95
CODES = _PRINTABLE + 4  # and: padding, line break or other blank, letter, anything else


def codes(text: str) -> np.ndarray:
    """One small number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.where((points >= 32) & (points < 127), points.astype("int64") - 31, 0)
    for i in np.flatnonzero(out == 0):
        c = text[i]
        out[i] = _PRINTABLE + (1 if c.isspace() else 2 if c.isalpha() else 3)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    def __init__(self, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.tags = tags
        self.p = {"chars": draw.normal(0, 0.3, (CODES, EMBEDDED)), "moves": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = draw.normal(0, 0.3, (EMBEDDED, 4 * HIDDEN))
            self.p[f"{way}_hold"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.p[f"{way}_bias"] = np.concatenate([np.zeros(HIDDEN), np.ones(HIDDEN), np.zeros(2 * HIDDEN)])
        self.p["out"] = draw.normal(0, 0.2, (2 * HIDDEN, tags))
        self.p["out_bias"] = np.zeros(tags)

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for embedded windows (time first)."""
        steps, n = x.shape[:2]
        given = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        h, c = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
        states, trace = np.empty((steps, n, HIDDEN)), []
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            z = given[t] + h @ self.p[f"{way}_hold"]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            new = np.tanh(z[:, 3 * HIDDEN :])
            take, keep, show = np.split(gates, 3, axis=1)
            before, held = h, c
            c = keep * c + take * new
            seen = np.tanh(c)
            h = states[t] = show * seen
            trace.append((t, before, held, take, keep, show, new, seen))
        return states, trace

    def _unrun(self, way: str, x: np.ndarray, trace: list, error: np.ndarray, grad: dict) -> np.ndarray:
        """Adds the gradients of one direction; returns those of its input."""
        back = np.zeros_like(x)
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t, before, held, take, keep, show, new, seen in reversed(trace):
            dh = dh + error[t]
            dc = dc + dh * show * (1 - seen**2)
            dz = np.concatenate(
                [dc * new * take * (1 - take), dc * held * keep * (1 - keep), dh * seen * show * (1 - show), dc * take * (1 - new**2)],
                axis=1,
            )
            grad[f"{way}_in"] += x[t].T @ dz
            grad[f"{way}_hold"] += before.T @ dz
            grad[f"{way}_bias"] += dz.sum(axis=0)
            back[t] = dz @ self.p[f"{way}_in"].T
            dh, dc = dz @ self.p[f"{way}_hold"].T, dc * keep
        return back

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (window, place, tag) of coded windows."""
        x = self.p["chars"][windows.T]
        both = np.concatenate([self._run("ahead", x)[0], self._run("back", x)[0]], axis=2)
        return (both @ self.p["out"] + self.p["out_bias"]).transpose(1, 0, 2)

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log likelihood of the tag paths."""
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        x = self.p["chars"][windows.T]
        ahead, there = self._run("ahead", x)
        behind, back = self._run("back", x)
        both = np.concatenate([ahead, behind], axis=2)
        scores, moves, paths = both @ self.p["out"] + self.p["out_bias"], self.p["moves"], tags.T
        steps, n = paths.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[None, :, None])
        error[np.arange(steps)[:, None], np.arange(n), paths] -= 1
        for t in range(1, steps):
            pair = alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
            grad["moves"] += np.exp(pair).sum(axis=0)
            np.add.at(grad["moves"], (paths[t - 1], paths[t]), -1)
        grad["out"] += np.tensordot(both, error, ((0, 1), (0, 1)))
        grad["out_bias"] += error.sum(axis=(0, 1))
        down = error @ self.p["out"].T
        dx = self._unrun("ahead", x, there, down[:, :, :HIDDEN], grad) + self._unrun("back", x, back, down[:, :, HIDDEN:], grad)
        np.add.at(grad["chars"], windows.T, dx)
        return {k: g / n for k, g in grad.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01) -> "Tagger":
        """Fits coded windows and their tags with Adam steps."""
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        order, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            shuffled = order.permutation(len(windows))
            for at in range(0, len(windows), batch):
                chosen, step = shuffled[at : at + batch], step + 1
                for k, g in self._gradients(windows[chosen], tags[chosen]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of one stretch, given its scores (place, tag)."""
        came = np.zeros(scores.shape, "int64")
        best = scores[0]
        for t in range(1, len(scores)):
            ways = best[:, None] + self.p["moves"]
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        path = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(came[t][path[-1]]))
        return np.array(path[::-1])

    def tag(self, stretches: list[str], batch: int = 512) -> list[np.ndarray]:
        """Tags of every character of each stretch, however long."""
        half = WINDOW // 2
        weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(float)
        windows, owners = [], []
        for i, text in enumerate(stretches):
            coded = codes(text)
            for start in range(0, max(1, len(coded) - half), half):
                window = np.zeros(WINDOW, "int64")
                part = coded[start : start + WINDOW]
                window[: len(part)] = part
                windows.append(window)
                owners.append((i, start))
        blended = [np.zeros((len(t), self.tags)) for t in stretches]
        weights = [np.zeros((len(t), 1)) for t in stretches]
        for at in range(0, len(windows), batch):
            for (i, start), s in zip(owners[at : at + batch], self.scores(np.array(windows[at : at + batch]))):
                size = min(WINDOW, len(blended[i]) - start)
                blended[i][start : start + size] += s[:size] * weight[:size, None]
                weights[i][start : start + size, 0] += weight[:size]
        return [self.best_path(b / w) if len(b) else np.empty(0, "int64") for b, w in zip(blended, weights)]
