"""Binary logistic regression with few weights, over rows that each have some of
many features.

A pass over the rows sums up, task by task, the log loss, its gradient for all
features, and its second derivatives for those at work: the ones that have a weight
and the ones that the error asks for most. The driver solves for the next weights
from these sums. Most features never get a weight, so a fit needs little memory
there, whatever their number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A fit that hasn't ended after so many passes returns what it has.
MAX_PASSES = 100
#: Features that start to work after a pass, at most.
MOST_NEW = 100
#: A fit ends when the next step would lower the penalised loss by less than this share,
#: and no gradient is further than this share above the penalty.
LEAST_SHARE, LEAST_EXCESS = 1e-6, 1e-2
#: The step is solved for until no weight would change the loss by more, in so many turns at most.
LEAST_CHANGE, MAX_SWEEPS = 1e-7, 200
#: How far a weight may move in the first step; later ones reach further or less far, as they
#: turn out.
FIRST_REACH = 2.0


def _sums(rows: DataFrame, weights: np.ndarray, active: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, gradient, and second derivatives of the intercept and the ``active``
    features. The intercept is the first of the ``weights``."""
    width, size = len(weights), len(active) + 1
    used = np.flatnonzero(weights)
    own = weights[used]

    def add(batches):
        w, column = np.zeros(width), np.full(width, -1)
        w[used], column[active] = own, np.arange(1, size)
        loss, gradient, second = 0.0, np.zeros(width), np.zeros((size, size))
        for batch in batches:
            features, label, weight = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            feature = features.flatten().to_numpy() + 1
            row = np.repeat(np.arange(len(label)), features.value_lengths().to_numpy())
            margin = w[0] + np.bincount(row, w[feature], len(label))
            chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            loss += weight @ (np.logaddexp(0, margin) - label * margin)
            error = weight * (chance - label)
            gradient += np.bincount(feature, error[row], width)
            gradient[0] += error.sum()
            at = column[feature]
            x = np.zeros((len(label), size))
            x[:, 0] = 1
            x[row[at > 0], at[at > 0]] = 1
            second += (x * (weight * chance * (1 - chance))[:, None]).T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate([[loss], gradient, second.ravel()]).tobytes()], pa.binary())], ["sums"])

    total = sum(np.frombuffer(part.sums) for part in rows.mapInArrow(add, "sums binary").collect())
    return total[0], total[1:width + 1], total[width + 1:].reshape(size, size)


def _step(gradient: np.ndarray, second: np.ndarray, weights: np.ndarray, penalty: np.ndarray,
          reach: float) -> np.ndarray:
    """Change of the weights, each by ``reach`` at most, that minimises the quadratic model of
    the penalised loss, one weight after another. The intercept, which comes first, follows
    the others."""
    slope = second[0, 1:] / second[0, 0]
    curve = second[1:, 1:] - np.outer(second[0, 1:], slope)
    curve[np.diag_indices_from(curve)] += 1e-9 * (1 + np.diag(second)[1:])
    pull = gradient[1:] - gradient[0] * slope
    old, bend = weights[1:].tolist(), np.diag(curve).tolist()
    new, cost = list(old), penalty[1:].tolist()
    every = turn = range(len(new))
    for _ in range(MAX_SWEEPS):
        most = 0.0
        for j in turn:
            aim = bend[j] * new[j] - pull.item(j)
            value = (aim - cost[j] if aim > cost[j] else aim + cost[j] if aim < -cost[j] else 0.0) / bend[j]
            change = min(max(value, old[j] - reach), old[j] + reach) - new[j]
            if change:
                new[j] += change
                pull += change * curve[j]
                most = max(most, bend[j] * change ** 2)
        done = most < LEAST_CHANGE
        if done and turn is every:
            break
        # those at zero are looked at again when the others have settled
        turn = every if done else [j for j in every if new[j]]
    step = np.subtract(new, old)
    return np.append(-gradient[0] / second[0, 0] - slope @ step, step)


def fit_sparse_logistic(rows: DataFrame, penalty: np.ndarray, max_passes: int = MAX_PASSES) -> tuple[float, np.ndarray]:
    """Intercept and weight of each feature that minimise the log loss plus the ``penalty``
    of each feature times its absolute weight.

    ``rows``: ``features``, the different numbers of the row's features, counted from 0;
    ``label``, 0 or 1, of which both occur; ``weight`` of the row. They are read once per pass by
    tasks that each send their sums to the driver, so they should be kept and in few parts."""
    penalty = np.append(0.0, penalty)
    weights = np.zeros(len(penalty))
    _, gradient, second = _sums(rows, weights, np.array([], int))
    # without weights the second derivative is a quarter of all rows
    share = np.clip(0.5 - gradient[0] / (4 * second[0, 0]), 1e-9, 1 - 1e-9)
    weights[0] = np.log(share / (1 - share))
    best, active, reach, expected, step = None, np.array([], int), FIRST_REACH, 0.0, weights
    for _ in range(max_passes):
        loss, gradient, second = _sums(rows, weights, active)
        loss += penalty @ np.abs(weights)
        if best is None or loss <= best[0] * (1 + LEAST_SHARE):
            if best and best[0] - loss > expected / 2:
                reach *= 2
            best = loss, weights, gradient, second, np.append(0, active)
            excess = np.abs(gradient[1:]) / np.maximum(penalty[1:], 1e-300)
            excess[active - 1] = 0
            asked = np.flatnonzero(excess > 1 + LEAST_EXCESS)
            new = asked[np.argsort(-excess[asked], kind="stable")[:MOST_NEW]] + 1
        else:
            # the quadratic model doesn't hold so far away
            reach = np.abs(step[1:]).max(initial=0) / 4
        loss, start, gradient, second, at = best
        step = _step(gradient[at], second, start[at], penalty[at], reach)
        weights = start.copy()
        weights[at] += step
        expected = (penalty @ (np.abs(start) - np.abs(weights)) - gradient[at] @ step - step @ second @ step / 2)
        if expected < LEAST_SHARE * loss and not len(new):
            break
        active = np.union1d(np.flatnonzero(weights[1:]) + 1, new)
    return float(best[1][0]), best[1][1:]
