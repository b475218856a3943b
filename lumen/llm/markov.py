"""A hidden Markov model over small integers, with all sequences of a batch worked on side by side."""

from __future__ import annotations

import numpy as np


class HiddenMarkov:
    """``start`` (for sequences and for later segments of one), ``move`` from state to state, ``emit`` of symbols."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def drawn(cls, frequencies: np.ndarray, states: int, seed: int = 3) -> HiddenMarkov:
        """A model near the symbols' frequencies, whose states differ at random and seldom change."""
        random = np.random.default_rng(seed)
        near = lambda x: x / x.sum(-1, keepdims=True)
        return cls(
            near(random.uniform(0.5, 1.5, (2, states))),
            near(random.uniform(0.5, 1.5, (states, states)) + 20 * states * np.eye(states)),
            near(random.gamma(1.0, size=(states, len(frequencies))) * frequencies),
        )

    @classmethod
    def counted(cls, counts: np.ndarray, states: int, pseudo: float = 0.01) -> HiddenMarkov:
        """The next model from expected counts, as :meth:`expect` gives them."""
        near = lambda x: (x + pseudo) / (x + pseudo).sum(-1, keepdims=True)
        start, move, emit = np.split(counts, [2 * states, (2 + states) * states])
        return cls(near(start.reshape(2, -1)), near(move.reshape(states, -1)), near(emit.reshape(states, -1)))

    def log_likelihoods(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each whole run ``symbols[first[i]:first[i + 1]]``, by the scaled forward recursion."""
        order = np.argsort(first[:-1] - first[1:], kind="stable")
        begin, size = first[:-1][order], np.diff(first)[order]
        total, emit = np.zeros(len(order)), np.ascontiguousarray(self.emit.T)
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        state = None
        for t, live in enumerate(active):
            ahead = self.start[0] if t == 0 else state[:live] @ self.move
            state = ahead * emit[symbols[begin[:live] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:live] += np.log(scale)
        result = np.empty_like(total)
        result[order] = total
        return result

    def expect(self, symbols: np.ndarray, first: np.ndarray, segment: int = 128, lanes: int = 4096) -> np.ndarray:
        """Baum-Welch counts of all runs: starts, moves and emissions in one array.

        Runs are cut into segments, so that long ones don't hold up the rest; segments within a run have a start
        of their own.
        """
        many = -(-np.diff(first) // segment)
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        begin = np.repeat(first[:-1], many) + inner * segment
        size = np.minimum(segment, np.repeat(first[1:], many) - begin)
        order = np.argsort(-size, kind="stable")
        counts = np.zeros(self.start.size + self.move.size + self.emit.size)
        for k in range(0, len(order), lanes):
            own = order[k : k + lanes]
            counts += self._expect(symbols, begin[own], size[own], (inner[own] > 0).astype(int))
        return counts

    def _expect(self, symbols: np.ndarray, begin: np.ndarray, size: np.ndarray, later: np.ndarray) -> np.ndarray:
        emit, states = np.ascontiguousarray(self.emit.T), len(self.move)
        active = np.searchsorted(-size, -np.arange(size[0]), "left")
        seen, forward, scales = [], [], []
        for t, live in enumerate(active):
            seen.append(symbols[begin[:live] + t])
            state = (self.start[later] if t == 0 else forward[-1][:live] @ self.move) * emit[seen[-1]]
            scales.append(state.sum(1, keepdims=True))
            forward.append(state / scales[-1])
        move, shares = np.zeros_like(self.move), [None] * len(active)
        back = np.ones((active[-1], states))
        for t in range(len(active) - 1, -1, -1):
            if len(back) < active[t]:
                back = np.concatenate((back, np.ones((active[t] - len(back), states))))
            shares[t] = forward[t] * back
            if t:
                ahead = emit[seen[t]] * back / scales[t]
                move += forward[t - 1][: active[t]].T @ ahead
                back = ahead @ self.move.T
        move *= self.move
        start = np.stack([shares[0][later == k].sum(0) for k in (0, 1)])
        every, share = np.concatenate(seen), np.concatenate(shares)
        emitted = [np.bincount(every, share[:, k], self.emit.shape[1]) for k in range(states)]
        return np.concatenate((start.ravel(), move.ravel(), np.ravel(emitted)))
