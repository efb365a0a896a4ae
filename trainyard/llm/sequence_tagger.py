"""A character tagger: a bidirectional LSTM whose scores a linear-chain CRF decodes.

Gates are piecewise linear, so a step costs one small matrix product and a few clips. All arrays
have windows in their last axis. Tag 0 means outside of any span.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Characters told apart: ASCII, other letters and digits, all else, and what lies beyond a text's ends.
SYMBOLS = 131
BEYOND = 130

HIDDEN = 8
EMBEDDED = 8


class Tagger(NamedTuple):
    letters: np.ndarray    # (EMBEDDED, SYMBOLS)
    ahead: np.ndarray      # (4 * HIDDEN, HIDDEN + EMBEDDED + 1): gates in, keep, out, and the news
    back: np.ndarray       # the same for reading from the end
    out: np.ndarray        # (tags, 2 * HIDDEN + 1)
    moves: np.ndarray      # (tags, tags): scores from one tag to the next


def symbols(text: str) -> np.ndarray:
    """The characters of a text as symbols, one for each code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = codes.astype(np.uint8)
    other = np.flatnonzero(codes > 127)
    if len(other):
        kinds, place = np.unique(codes[other], return_inverse=True)
        found[other] = np.array([128 if chr(c).isalnum() else 129 for c in kinds], np.uint8)[place]
    return found


def _read(weights: np.ndarray, letters: np.ndarray, codes: np.ndarray, order: range, steps: list | None = None) -> np.ndarray:
    """The state (steps, HIDDEN, windows) after each character, read in the given order."""
    n = codes.shape[1]
    out = np.empty((len(codes), HIDDEN, n), np.float32)
    given = np.ones((HIDDEN + EMBEDDED + 1, n), np.float32)
    state, memory = np.zeros((HIDDEN, n), np.float32), np.zeros((HIDDEN, n), np.float32)
    for t in order:
        given[:HIDDEN] = state
        np.take(letters, codes[t], axis=1, out=given[HIDDEN:-1], mode="clip")
        z = weights @ given
        gates = np.clip(z[:3 * HIDDEN], 0, 1)
        news = np.clip(z[3 * HIDDEN:], -1, 1)
        before = memory
        memory = gates[HIDDEN:2 * HIDDEN] * before + gates[:HIDDEN] * news
        shown = np.clip(memory, -1, 1)
        state = np.multiply(gates[2 * HIDDEN:], shown, out=out[t])
        if steps is not None:
            steps.append((t, given.copy(), z, gates, news, before, memory, shown))
    return out


def emissions(model: Tagger, codes: np.ndarray, steps: tuple[list, list] | None = None) -> np.ndarray:
    """(steps, tags, windows): how well each tag fits each character; ``codes`` is (steps, windows)."""
    n = len(codes)
    ahead = _read(model.ahead, model.letters, codes, range(n), steps and steps[0])
    back = _read(model.back, model.letters, codes, range(n - 1, -1, -1), steps and steps[1])
    return model.out[:, :HIDDEN] @ ahead + model.out[:, HIDDEN:-1] @ back + model.out[:, -1:]


def best_tags(model: Tagger, scores: np.ndarray) -> np.ndarray:
    """(steps, windows): the best sequence of tags of every window."""
    steps, tags, n = scores.shape
    out = np.zeros((steps, n), np.int8)
    # Where being outside leads by more than any two moves can make good, all is outside.
    gain = max(0.0, float((model.moves - model.moves[0, 0]).max()))
    live = np.flatnonzero((scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0) <= 2 * gain + 1e-4)
    if not len(live):
        return out
    scores = scores[:, :, live]
    total, came = scores[0], np.zeros((steps, tags, len(live)), np.int8)
    for t in range(1, steps):
        ways = total[:, None, :] + model.moves[:, :, None]
        came[t] = ways.argmax(axis=0)
        total = ways.max(axis=0) + scores[t]
    at, every = total.argmax(axis=0), np.arange(len(live))
    for t in range(steps - 1, -1, -1):
        out[t, live] = at
        at = came[t][at, every]
    return out


def _chain_gradient(model: Tagger, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss of the right tags, and its gradient by scores and by moves."""
    steps, kinds, n = scores.shape
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(model.moves)
    ahead, size = np.empty_like(weight), np.empty((steps, n), np.float32)
    now = weight[0]
    for t in range(steps):
        if t:
            now = (moves.T @ ahead[t - 1]) * weight[t]
        size[t] = now.sum(axis=0)
        ahead[t] = now / size[t]
    behind = np.ones_like(ahead[0])
    by_score, by_move = np.empty_like(scores), np.zeros_like(model.moves)
    for t in range(steps - 1, -1, -1):
        by_score[t] = ahead[t] * behind
        if t:
            coming = weight[t] * behind / size[t]
            by_move += moves * (ahead[t - 1] @ coming.T)
            behind = moves @ coming
    right = np.arange(kinds)[None, :, None] == tags[:, None, :]
    loss = np.log(size).sum() + scores.max(axis=1).sum() - scores[right.nonzero()].sum()
    first, second = tags[:-1].ravel(), tags[1:].ravel()
    loss -= model.moves[first, second].sum()
    np.subtract.at(by_move, (first, second), 1)
    return float(loss) / n, (by_score - right) / n, by_move / n


def _unread(weights: np.ndarray, codes: np.ndarray, steps: list, by_state: np.ndarray, by_letters: np.ndarray) -> np.ndarray:
    """Gradient by the weights of one direction; adds to that by the letters."""
    by_weights = np.zeros_like(weights)
    next_state = next_memory = np.zeros_like(by_state[0])
    h = HIDDEN
    for t, given, z, gates, news, before, memory, shown in reversed(steps):
        state = by_state[t] + next_state
        change = next_memory + state * gates[2 * h:] * (np.abs(memory) < 1)
        by_z = np.concatenate([change * news, change * before, state * shown, change * gates[:h]])
        # Outside of its range a gate still learns a little, or it could stay shut for good.
        by_z[:3 * h] *= np.where((z[:3 * h] > 0) & (z[:3 * h] < 1), 1, 0.05)
        by_z[3 * h:] *= np.where(np.abs(z[3 * h:]) < 1, 1, 0.05)
        by_weights += by_z @ given.T
        by_given = weights.T @ by_z
        next_state, next_memory = by_given[:h], change * gates[h:2 * h]
        for k in range(EMBEDDED):
            by_letters[k] += np.bincount(codes[t], by_given[h + k], SYMBOLS)
    return by_weights


def _gradient(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
    steps: tuple[list, list] = ([], [])
    scores = emissions(model, codes, steps)
    loss, by_score, by_move = _chain_gradient(model, scores, tags)
    states = np.ones((len(codes), 2 * HIDDEN + 1, codes.shape[1]), np.float32)
    for half, side in enumerate(steps):
        for t, *_, gates, _, _, _, shown in side:
            states[t, half * HIDDEN:(half + 1) * HIDDEN] = gates[2 * HIDDEN:] * shown
    by_out = np.einsum("tkn,thn->kh", by_score, states, optimize=True)
    by_letters = np.zeros_like(model.letters)
    by_side = [_unread(weights, codes, side, model.out[:, half * HIDDEN:(half + 1) * HIDDEN].T @ by_score, by_letters)
               for half, (weights, side) in enumerate(zip((model.ahead, model.back), steps, strict=True))]
    return loss, Tagger(by_letters, *by_side, by_out, by_move)


def train(codes: np.ndarray, tags: np.ndarray, n_tags: int, rounds: int = 12, batch: int = 128, seed: int = 1) -> Tagger:
    """Fit a tagger to windows: ``codes`` and ``tags`` are (windows, steps)."""
    rng = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    model = Tagger(start(EMBEDDED, SYMBOLS), start(4 * HIDDEN, HIDDEN + EMBEDDED + 1), start(4 * HIDDEN, HIDDEN + EMBEDDED + 1),
                   start(n_tags, 2 * HIDDEN + 1), np.zeros((n_tags, n_tags), np.float32))
    for weights in (model.ahead, model.back):
        weights[:3 * HIDDEN, -1] += 0.5
    mean, spread, step = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model], 0
    total = rounds * -(-len(codes) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(codes))
        for i in range(0, len(order), batch):
            some = order[i:i + batch]
            _, gradient = _gradient(model, np.ascontiguousarray(codes[some].T), tags[some].T.astype(np.int64))
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradient))
            step += 1
            rate = 0.02 * (1 - step / (total + 1))
            for p, g, m, v in zip(model, gradient, mean, spread, strict=True):
                g = g / max(1.0, norm / 5)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model
