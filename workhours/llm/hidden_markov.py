"""A hidden Markov language model in numpy: Baum-Welch expectations and exact likelihoods.

Sequences are arrays of symbols. Many of them advance side by side, sorted by length, so one numpy operation takes
a step in all; probabilities are rescaled at every step, and the scales' logarithms add up to the likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class HiddenMarkov:
    """``start[k]``, ``move[k, l]`` and ``emit[symbol, k]`` are probabilities of the latent states k."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def resting(self) -> np.ndarray:
        """The states' shares far from any start."""
        return np.linalg.matrix_power(self.move, 1 << 12)[0]

    def with_symbols(self, emit: np.ndarray) -> HiddenMarkov:
        """The model with further symbols, numbered after its own."""
        return HiddenMarkov(self.start, self.move, np.concatenate((self.emit, emit)))


@dataclass
class Expectations:
    """Expected counts over some sequences, and their log likelihood."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    likelihood: float = 0.0

    @classmethod
    def none(cls, symbols: int, states: int) -> Expectations:
        return cls(np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)))

    def model(self, shares: np.ndarray, prior: float = 5.0) -> HiddenMarkov:
        """The most likely model, pulled towards ``shares``, the symbols' overall frequencies."""
        start = self.start + 1
        move = self.move + 1
        emit = self.emit + prior * shares[:, None]
        return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def batches(sequences: list[np.ndarray], symbols_at_once: int = 400_000) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The places and steps of sequences in groups of limited size, the longest sequences first.

    Step t has the symbol at t of every sequence of the group that is longer than t.
    """
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    groups = np.cumsum(lengths[order]) // symbols_at_once
    for g in np.unique(groups):
        members = order[groups == g]
        own = lengths[members]
        flat = np.concatenate([sequences[m] for m in members])
        firsts = np.cumsum(own) - own
        active = len(own) - np.searchsorted(own[::-1], np.arange(own[0]), side="right")
        yield members, [flat[firsts[:n] + t] for t, n in enumerate(active)]


def likelihoods(model: HiddenMarkov, sequences: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of each sequence's probability, by the scaled forward recursion."""
    total = np.zeros(len(sequences))
    for members, steps in batches(sequences):
        state = np.tile(model.start, (len(members), 1))
        for t, symbols in enumerate(steps):
            state = (state[: len(symbols)] @ model.move if t else state) * model.emit[symbols]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[members[: len(symbols)]] += np.log(scale)
    return total


def expect(model: HiddenMarkov, sequences: list[np.ndarray], begins: np.ndarray | None = None) -> Expectations:
    """One expectation step: forward and backward over all sequences.

    ``begins`` tells which sequences are the beginning of a text (all, if not given). The others continue one, so
    their first state follows the states' general shares and says nothing about starts.
    """
    found = Expectations.none(*model.emit.shape)
    begins = np.ones(len(sequences), bool) if begins is None else begins
    resting = model.resting()
    for members, steps in batches(sequences):
        forward, scaled = [], []
        begin = begins[members]
        for t, symbols in enumerate(steps):
            before = forward[-1][: len(symbols)] @ model.move if t else np.where(begin[:, None], model.start, resting)
            emitted = model.emit[symbols]
            state = before * emitted
            scale = state.sum(axis=1, keepdims=True)
            forward.append(state / scale)
            scaled.append(emitted / scale)
            found.likelihood += float(np.log(scale).sum())
        backward = np.ones_like(forward[-1])
        for t in range(len(steps) - 1, -1, -1):
            after = scaled[t] * backward
            shares = forward[t] * backward
            forward[t] = shares
            if t:
                earlier = np.ones((len(steps[t - 1]), len(model.start)))
                earlier[: len(after)] = after @ model.move.T
                # forward[t - 1] still holds the forward states: it is replaced in the next turn
                found.move += model.move * (forward[t - 1][: len(after)].T @ after)
                backward = earlier
            else:
                found.start += shares[begin].sum(axis=0)
        symbols, shares = np.concatenate(steps), np.concatenate(forward)
        for k in range(len(model.start)):
            found.emit[:, k] += np.bincount(symbols, shares[:, k], len(model.emit))
    return found


def first_model(
    sequences: list[np.ndarray], begins: np.ndarray, shares: np.ndarray, states: int, rounds: int = 15, seed: int = 0
) -> HiddenMarkov:
    """A model to start from, found on a few sequences. States begin lasting and slightly different."""
    random = np.random.default_rng(seed)
    emit = shares[:, None] * random.uniform(0.5, 1.5, (len(shares), states))
    move = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(move, 0.95)
    model = HiddenMarkov(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    for _ in range(rounds if sequences else 0):
        model = expect(model, sequences, begins).model(shares)
    return model
