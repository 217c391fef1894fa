"""A gated recurrent network over symbols with a class-factored output softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 24
STREAMS = 128
# Fewer streams where texts are short of these many updates.
UPDATES = 600
TINY = 1e-20
ROWS = 1 << 15


@dataclass(frozen=True)
class Shape:
    """Symbols 0 .. groups*size-1 are words in groups of `size`; each of the `singles` after them is a class alone."""

    groups: int
    size: int
    singles: int
    hidden: int = 32

    @property
    def words(self) -> int:
        return self.groups * self.size

    @property
    def symbols(self) -> int:
        return self.words + self.singles

    @property
    def classes(self) -> int:
        return self.groups + self.singles

    def parts(self) -> dict[str, tuple[int, ...]]:
        h = self.hidden
        return {
            "inputs": (self.symbols, 3 * h),
            "state": (h, 3 * h),
            "to_class": (h, self.classes),
            "class_bias": (self.classes,),
            "to_word": (self.groups, h, self.size),
            "word_bias": (self.groups, self.size),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _chosen(x: np.ndarray, at: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The log softmax of each row at one column, and on demand its slopes."""
    if x.size and np.abs(x).max() > 60:  # else exponentials can't overflow
        x = x - x.max(axis=1, keepdims=True)
    rows, parts = np.arange(len(x)), np.exp(x)
    total = parts.sum(axis=1)
    out = x[rows, at] - np.log(total)
    if not slopes:
        return out, None
    parts /= -total[:, None]
    parts[rows, at] += 1
    return out, parts


class Network:
    """The network's weights, as views into one flat vector."""

    def __init__(self, shape: Shape, flat: np.ndarray) -> None:
        self.shape, self.flat, at = shape, flat.astype(np.float32), 0
        for name, size in shape.parts().items():
            setattr(self, name, self.flat[at : (at := at + int(np.prod(size)))].reshape(size))

    @classmethod
    def start(cls, shape: Shape, counts: np.ndarray, seed: int = 5) -> Network:
        """Small random weights; the biases give every symbol its share of `counts`."""
        size = sum(int(np.prod(s)) for s in shape.parts().values())
        new = cls(shape, np.random.default_rng(seed).standard_normal(size) * 0.1)
        known = np.log(counts + 0.5)
        words = known[: shape.words].reshape(shape.groups, shape.size)
        new.word_bias[:] = words - np.log(np.exp(words).sum(axis=1, keepdims=True))
        sums = np.concatenate([np.exp(words).sum(axis=1), np.exp(known[shape.words :])])
        new.class_bias[:] = np.log(sums / sums.sum())
        return new

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        n = self.shape.hidden
        x, s = self.inputs[symbols], h @ self.state
        gates = _sigmoid(x[:, : 2 * n] + s[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * s[:, 2 * n :])
        return new + keep * (h - new), (symbols, h, s[:, 2 * n :], keep, reset, new)

    def log_chance(self, h: np.ndarray, symbols: np.ndarray, learn: Network | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each symbol after its state: its class's, plus its
        own within the class. With `learn`, adds gradients there and returns that of `h`."""
        shape = self.shape
        words = symbols < shape.words
        group = np.where(words, symbols // shape.size, symbols - shape.words + shape.groups)
        out, d = _chosen(h @ self.to_class + self.class_bias, group, learn is not None)
        back = np.zeros(0)
        if learn:
            learn.to_class += h.T @ d
            learn.class_bias += d.sum(axis=0)
            back = d @ self.to_class.T
        order = np.flatnonzero(words)
        order = order[np.argsort(group[order], kind="stable")]
        cuts = np.searchsorted(group[order], np.arange(shape.groups + 1))
        for g in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[g] : cuts[g + 1]]
            mine, own = h[at], symbols[at] - g * shape.size
            within, d = _chosen(mine @ self.to_word[g] + self.word_bias[g], own, learn is not None)
            out[at] += within
            if learn:
                learn.to_word[g] += mine.T @ d
                learn.word_bias[g] += d.sum(axis=0)
                back[at] += d @ self.to_word[g].T
        return out, back

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole symbol sequence, none of them empty.

        All texts advance together, longest first; the state runs through a text
        from its first symbol to its last, across windows."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        total = np.zeros(len(texts))
        h = np.zeros((len(texts), self.shape.hidden), np.float32)
        at = 0
        while len(order) and at < sizes[0]:
            live = int(np.searchsorted(-sizes, -at))  # texts longer than `at`
            steps = int(min(max(1, ROWS // live), sizes[0] - at))
            block = np.zeros((live, steps), np.int64)
            for row in range(live):
                part = texts[order[row]][at : at + steps]
                block[row, : len(part)] = part
            states, seen, rows = [], [], []
            for t in range(steps):
                n = int(np.searchsorted(-sizes[:live], -(at + t)))
                states.append(h[:n])
                seen.append(block[:n, t])
                rows.append(np.arange(n))
                h = self.step(block[:n, t], h[:n])[0]
            logs, _ = self.log_chance(np.concatenate(states), np.concatenate(seen))
            total += np.bincount(np.concatenate(rows), logs, len(texts))
            at += steps
        out = np.empty(len(texts))
        out[order] = total
        return out

    def train(self, texts: list[np.ndarray], rate: float = 0.01, passes: int = 1, seed: int = 3) -> None:
        """Truncated backpropagation through time with Adam over all texts.

        Texts follow each other in parallel streams, with a fresh state at each start."""
        rng, n = np.random.default_rng(seed), self.shape.hidden
        mean, square, step = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        total = passes * sum(map(len, texts))
        streams = max(1, min(STREAMS, total // (UPDATES * WINDOW)))
        for _ in range(passes):
            lanes: list[list[np.ndarray]] = [[] for _ in range(streams)]
            filled = np.zeros(streams, int)
            for i in rng.permutation(len(texts)):
                lane = int(filled.argmin())
                lanes[lane].append(texts[i])
                filled[lane] += len(texts[i])
            width = int(filled.max()) if len(texts) else 0
            symbols, fresh = np.full((streams, width), -1), np.zeros((streams, width), bool)
            for lane, parts in enumerate(lanes):
                at = 0
                for part in parts:
                    symbols[lane, at : at + len(part)] = part
                    fresh[lane, at] = True
                    at += len(part)
            h = np.zeros((streams, n), np.float32)
            for at in range(0, width, WINDOW):
                step += 1
                part, new = symbols[:, at : at + WINDOW], fresh[:, at : at + WINDOW]
                grads = Network(self.shape, np.zeros_like(self.flat))
                h = self._window(part, new, h, grads)
                g = grads.flat / max(1, (part >= 0).sum())
                g *= min(1, 1 / (np.linalg.norm(g) + 1e-9))
                g += TINY  # keeps the averages of unseen symbols out of the slow range next to zero
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g + TINY - square)
                done = step * WINDOW * streams / max(total, 1)
                speed = rate * max(0.05, 1 - done)
                self.flat += speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def _window(self, symbols: np.ndarray, fresh: np.ndarray, h: np.ndarray, grads: Network) -> np.ndarray:
        """Adds the gradients of one window to `grads` and returns the state after it."""
        n, steps, states, kept = self.shape.hidden, symbols.shape[1], [], []
        for t in range(steps):
            h = np.where(fresh[:, t, None], np.float32(0), h)
            states.append(h)
            h, seen = self.step(np.maximum(symbols[:, t], 0), h)
            kept.append(seen)
        real = symbols.T.ravel() >= 0
        flat = np.concatenate(states)
        back = np.zeros_like(flat)
        back[real] = self.log_chance(flat[real], symbols.T.ravel()[real], grads)[1]
        back = back.reshape(steps, len(symbols), n)
        d = np.zeros_like(h)
        slopes, inner_slopes = np.empty((2, steps, len(symbols), 3 * n), np.float32)
        for t in reversed(range(steps)):
            seen, before, inner, keep, reset, new = kept[t]
            d_new = d * (1 - keep) * (1 - new * new)
            slopes[t, :, :n] = d * (before - new) * keep * (1 - keep)
            slopes[t, :, n : 2 * n] = d_new * inner * reset * (1 - reset)
            slopes[t, :, 2 * n :] = d_new
            inner_slopes[t, :, : 2 * n] = slopes[t, :, : 2 * n]
            inner_slopes[t, :, 2 * n :] = d_new * reset
            d = d * keep + inner_slopes[t] @ self.state.T + back[t]
            d[fresh[:, t]] = 0
        grads.state += flat.T @ inner_slopes.reshape(-1, 3 * n)
        # Slopes of equal symbols lie side by side, so each symbol's row is added up once.
        seen = np.concatenate([k[0] for k in kept])
        order = np.argsort(seen, kind="stable")
        seen = seen[order]
        first = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
        grads.inputs[seen[first]] += np.add.reduceat(slopes.reshape(-1, 3 * n)[order], first)
        return h
