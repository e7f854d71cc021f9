"""A small causal self-attention model over token ids, in numpy.

Its output is a softmax in two levels: the commonest ids have outputs of their
own, the others share one output for each group, and a second softmax tells
the ids of a group apart. Groups of rare ids are larger. So every id has its own
probability in every context, at the cost of some hundred outputs a token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CONTEXT = 8
SCORED = 24
WIDTH = 32
ALONE = 64
LARGEST_GROUP = 1024
LIMIT = 60  # of an output before its exponential, so that no sum overflows or vanishes


def group_borders(size: int) -> np.ndarray:
    """Where the groups of rarer ids begin and end, by rank: an eighth of their rank each."""
    borders = [min(ALONE, size)]
    while borders[-1] < size:
        step = min(max(borders[-1] // 8, ALONE), LARGEST_GROUP)
        borders.append(min(borders[-1] + step, size))
    return np.array(borders)


def windows(ids: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
    """Overlapping windows that score every place of every sequence once.

    Gives for each window the ids before each place, the places
    themselves, and which of them it scores: all but the ones repeated from
    the window before and those after the end. ``start`` stands before a sequence.
    """
    sizes = np.diff(offsets)
    count = -(-sizes // SCORED)
    row = np.repeat(np.arange(len(sizes)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = within[:, None] * SCORED - CONTEXT + np.arange(CONTEXT + SCORED)
    at = offsets[row][:, None] + place
    before = np.where(place > 0, ids[np.clip(at - 1, 0, max(len(ids) - 1, 0))], start)
    scored = (place < sizes[row][:, None]) & (np.arange(CONTEXT + SCORED) >= CONTEXT)
    return before, np.clip(at, 0, max(len(ids) - 1, 0)), scored


def bound(z: np.ndarray) -> np.ndarray:
    """Keep outputs within the limit, in place; two passes are far quicker than ``np.clip``."""
    return np.maximum(np.minimum(z, np.float32(LIMIT), out=z), np.float32(-LIMIT), out=z)


def softmax(z: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis; overwrites its argument."""
    np.exp(bound(z), out=z)
    z /= z.sum(-1, keepdims=True)
    return z


def log_chosen(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log probability of one place in each row of a softmax; overwrites ``z``."""
    bound(z)
    own = z[np.arange(len(z)), chosen]
    return own - np.log(np.exp(z, out=z) @ np.ones(z.shape[1], np.float32))


def product(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` in blocks of 32 rows, which numpy does not share out among threads.

    Several tasks run on a machine at a time, and threads that wait for each other take their cores.
    """
    out = np.empty((len(x), weights.shape[1]), np.float32)
    whole = len(x) // 32 * 32
    np.matmul(x[:whole].reshape(-1, 32, x.shape[1]), weights, out=out[:whole].reshape(-1, 32, weights.shape[1]))
    np.matmul(x[whole:], weights, out=out[whole:])
    return out


class Attention:
    """One attention layer with a residual path; id 0 also stands for the start.

    ``counts`` says how often each id occurs. It deals the ids to outputs, and
    the untrained model gives each id its share of the counts.
    """

    def __init__(self, counts: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        size, length, shape = len(counts), CONTEXT + SCORED, (WIDTH, WIDTH)
        draw = lambda *s: (rng.standard_normal(s) * 0.1).astype(np.float32)
        self.borders = group_borders(size)
        self.rank = np.empty(size, np.int64)
        self.rank[np.argsort(-counts, kind="stable")] = np.arange(size)
        group = np.searchsorted(self.borders, self.rank, "right") - 1
        self.output = np.where(group < 0, self.rank, ALONE + group)
        usual = counts + 0.1
        total = np.bincount(self.output, usual)
        tail = group >= 0
        inner_bias = np.zeros(size - self.borders[0], np.float32)
        inner_bias[self.rank[tail] - ALONE] = np.log(usual[tail] / total[self.output[tail]])
        self.parts = {"embed": draw(size, WIDTH), "place": draw(length, WIDTH), "query": draw(*shape),
                      "key": draw(*shape), "value": draw(*shape), "out": draw(WIDTH, len(total)),
                      "bias": np.log(total / usual.sum()).astype(np.float32),
                      "inner": np.zeros((len(inner_bias), WIDTH), np.float32), "inner_bias": inner_bias}
        self.seen = np.tri(length, dtype=np.float32)

    def forward(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the model knows at each place, and what training needs."""
        p = self.parts
        x = p["embed"][before] + p["place"]
        q, k, v = x @ p["query"], x @ p["key"], x @ p["value"]
        a = (q / np.float32(np.sqrt(WIDTH))) @ k.transpose(0, 2, 1)
        np.exp(bound(a), out=a)
        a *= self.seen
        a /= (a @ np.ones(a.shape[-1], np.float32))[..., None]
        return x + a @ v, x, q, k, v, a

    def _grouped(self, target: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Each group among the target ids: its inner outputs, the places, and the output chosen at each."""
        rank = self.rank[target]
        tail = np.flatnonzero(rank >= ALONE)
        tail = tail[np.argsort(rank[tail], kind="stable")]
        cuts = np.searchsorted(rank[tail], self.borders)
        for group in np.flatnonzero(np.diff(cuts)):
            first, end = self.borders[group:group + 2]
            at = tail[cuts[group]:cuts[group + 1]]
            yield slice(first - ALONE, end - ALONE), at, rank[at] - first

    def gradients(self, before: np.ndarray, target: np.ndarray, scored: np.ndarray) -> Iterator[tuple]:
        """Gradients of the mean loss over the scored places: part, its rows concerned, and their values."""
        p = self.parts
        h, x, q, k, v, a = self.forward(before)
        own, target = h[scored], target[scored]
        share = np.float32(1 / max(len(target), 1))
        dz = softmax(own @ p["out"] + p["bias"])
        dz[np.arange(len(dz)), self.output[target]] -= 1
        dz *= share
        down = dz @ p["out"].T
        inner = []
        for group, at, chosen in self._grouped(target):
            d = softmax(own[at] @ p["inner"][group].T + p["inner_bias"][group])
            d[np.arange(len(at)), chosen] -= 1
            d *= share
            down[at] += d @ p["inner"][group]
            inner += [("inner", group, d.T @ own[at]), ("inner_bias", group, d.sum(0))]
        dh = np.zeros_like(h)
        dh[scored] = down
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(-1, keepdims=True)) / np.float32(np.sqrt(WIDTH))
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dx = dh + dq @ p["query"].T + dk @ p["key"].T + dv @ p["value"].T
        flat = lambda m: m.reshape(-1, m.shape[-1])
        order = np.argsort(before, axis=None, kind="stable")
        met, first = np.unique(before.ravel()[order], return_index=True)
        embed = np.add.reduceat(flat(dx)[order], first, axis=0)
        every = slice(None)
        yield from inner
        yield from [("embed", met, embed), ("place", every, dx.sum(0)), ("query", every, flat(x).T @ flat(dq)),
                    ("key", every, flat(x).T @ flat(dk)), ("value", every, flat(x).T @ flat(dv)),
                    ("out", every, own.T @ dz), ("bias", every, dz.sum(0))]

    def fit(self, ids: np.ndarray, offsets: np.ndarray, steps: int, rate: float = 0.01, batch: int = 64) -> Attention:
        """Train on random windows of the sequences, with steps that get smaller."""
        before, at, scored = windows(ids, offsets, 0)
        if len(before):
            rng, descent = np.random.default_rng(1), Descent(self)
            for step in range(1, steps + 1):
                use = rng.integers(0, len(before), batch)
                descent.step(before[use], ids[at[use]], scored[use], rate * (1 - step / (steps + 1)))
        return self

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray, batch: int = 48, turn: int = 256) -> np.ndarray:
        """The natural log probability of every id after those before it.

        Small batches stay in the processor's cache; groups are looked at once in a ``turn`` of them.
        """
        p = self.parts
        before, at, scored = windows(ids, offsets, 0)
        out = np.zeros(len(ids))
        for first in range(0, len(before), batch * turn):
            known = []
            for i in range(first, min(first + batch * turn, len(before)), batch):
                use = scored[i:i + batch]
                own, places = self.forward(before[i:i + batch])[0][use], at[i:i + batch][use]
                z = product(own, p["out"])
                z += p["bias"]
                out[places] = log_chosen(z, self.output[ids[places]])
                known.append((own, places))
            own, places = (np.concatenate(x) for x in zip(*known))
            target = ids[places]
            for group, rows, chosen in self._grouped(target):
                z = product(own[rows], np.ascontiguousarray(p["inner"][group].T))
                z += p["inner_bias"][group]
                out[places[rows]] += log_chosen(z, chosen)
        return out


class Descent:
    """Training of a model by Adam; a step moves only what its windows concern."""

    def __init__(self, model: Attention):
        self.model, self.steps = model, 0
        self.mean = {k: np.zeros_like(x) for k, x in model.parts.items()}
        self.square = {k: np.zeros_like(x) for k, x in model.parts.items()}

    def step(self, before: np.ndarray, target: np.ndarray, scored: np.ndarray, rate: float) -> None:
        self.steps += 1
        pace = np.float32(rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps))
        for name, rows, g in list(self.model.gradients(before, target, scored)):
            m = self.mean[name][rows] * np.float32(0.9) + np.float32(0.1) * g
            v = self.square[name][rows] * np.float32(0.99) + np.float32(0.01) * g * g
            self.mean[name][rows], self.square[name][rows] = m, v
            self.model.parts[name][rows] -= pace * m / (np.sqrt(v) + np.float32(1e-7))

    def see_all(self, ids: np.ndarray, offsets: np.ndarray, rate: float, batch: int) -> int:
        """Train once on every window of the sequences, in random order; gives their number."""
        before, at, scored = windows(ids, offsets, 0)
        order = np.random.default_rng(self.steps).permutation(len(before))
        for first in range(0, len(order), batch):
            use = order[first:first + batch]
            self.step(before[use], ids[at[use]], scored[use], rate / np.sqrt(1 + self.steps / 1000))
        return len(order)
