"""A hashed maximum-entropy model of the next item, factored by classes.

With ``width`` classes of ``width`` items each, a prediction is two choices among
``width``: the class, then the item within it. Each choice adds three rows of
weights to its bias:

- class: by the last item, by the one before it, and by both, hashed;
- item within the class: by the class of the last item, by that of the one
  before, and by the last item, hashed.

Items are numbered so that ``item // width`` is the class. There are
``8 * width ** 2`` rows; their last column holds the squared gradients seen,
which set the pace of learning."""

from __future__ import annotations

import numpy as np

#: Tokens in a gradient step, and tokens scored at a time.
BATCH = 4096
PACE = 1.0


def item_order(contexts: np.ndarray, width: int) -> np.ndarray:
    """The items in an order in which each ``width`` neighbours make a class.

    ``contexts`` has a row for each item: how often it follows each of some
    frequent items. Halving the items again and again along the main direction
    of their rows puts those of like contexts together."""
    share = np.sqrt(contexts / np.maximum(contexts.sum(axis=1, keepdims=True), 1))
    parts, done = [np.arange(len(contexts))], []
    while parts:
        part = parts.pop()
        if len(part) <= width:
            done.append(part)
            continue
        rows = share[part] - share[part].mean(axis=0)
        main = np.linalg.eigh(rows.T @ rows)[1][:, -1]
        part = part[np.argsort(rows @ main, kind="stable")]
        half = (len(part) // width + 1) // 2 * width
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


def new_weights(width: int) -> np.ndarray:
    return np.zeros((8 * width ** 2, width + 1), np.float32)


def biases(times: np.ndarray, width: int) -> np.ndarray:
    """Natural logs of the frequencies: of the classes, then of each class's items.

    An item that never occurs takes next to no probability."""
    by_class = times.reshape(width, width).astype(float)
    return np.log(np.vstack([by_class.sum(axis=1), by_class]) + 1e-9).astype(np.float32)


def contexts(items: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The item two before, the last one and the item itself, for texts that each
    close with ``end``. Ends also stand for what would precede a text."""
    before, last = np.append([end, end], items[:-2])[:len(items)], np.append(end, items[:-1])
    before[starts] = end
    return np.stack([before, last, items])


def _choices(context: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bias row, weight rows and outcome of both choices for each item."""
    before, last, item = context
    size, group = width ** 2, item // width
    hashed = np.concatenate([last * size + before, -1 - (group * size + last)])
    hashed = (hashed * 0x9E3779B97F4A7C1 >> 29) % (4 * size) + 4 * size
    rows = np.stack([np.concatenate([last, 2 * size + group * width + last // width]),
                     np.concatenate([size + before, 3 * size + group * width + before // width]),
                     hashed])
    return (np.concatenate([np.zeros_like(group), group + 1]), rows,
            np.concatenate([group, item % width]))


def _log_chances(weights: np.ndarray, bias: np.ndarray, node: np.ndarray,
                 rows: np.ndarray) -> np.ndarray:
    # take() copies whole rows, much faster than an index in brackets
    x = weights.take(rows[0], axis=0)
    x += weights.take(rows[1], axis=0)
    x += weights.take(rows[2], axis=0)
    x = x[:, :-1] + bias.take(node, axis=0)
    # the largest values of a few long rows are found faster than those of many short ones
    x -= np.ascontiguousarray(x.T).max(axis=0)[:, None]
    x -= np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))
    return x


def log10_chances(weights: np.ndarray, bias: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log10 probability of each item in its context."""
    found = np.zeros(context.shape[1])
    for at in range(0, len(found), BATCH):
        node, rows, outcome = _choices(context[:, at:at + BATCH], weights.shape[1] - 1)
        chance = _log_chances(weights, bias, node, rows)[np.arange(len(node)), outcome]
        found[at:at + BATCH] = chance.reshape(2, -1).sum(axis=0, dtype=float) / np.log(10)
    return found


def learn(weights: np.ndarray, bias: np.ndarray, context: np.ndarray) -> None:
    """Change ``weights`` by gradient steps over items in their contexts."""
    width = weights.shape[1] - 1
    gradient = np.empty((len(weights), width), np.float32)
    for at in range(0, context.shape[1], BATCH):
        node, rows, outcome = _choices(context[:, at:at + BATCH], width)
        missing = -np.exp(_log_chances(weights, bias, node, rows))
        missing[np.arange(len(node)), outcome] += 1
        # column by column, counting is faster than sorting the rows
        for k, own in enumerate(missing.T.astype(float, order="C")):
            gradient[:, k] = np.bincount(rows.ravel(), np.tile(own, len(rows)), len(weights))
        weights[:, -1] += np.einsum("ij,ij->i", gradient, gradient)
        weights[:, :-1] += gradient * (PACE / np.sqrt(weights[:, -1:] + 1))
