"""Seating in a hierarchical Pitman-Yor process, for n-grams of bytes.

Every context of earlier bytes is a restaurant that serves the bytes that follow it.  Its
parent is the context without its earliest byte, so contexts with the same ending share one.
Each occurrence of a byte is a customer; every table in a restaurant sends one customer to the
parent.  An n-gram of up to eight bytes is a whole number, with its last byte lowest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS, UNUSED_SWEEPS = 8, 3


def _new_table(tables, customers, others, draw):
    new = (STRENGTH + DISCOUNT * (others + tables)) * draw
    return new / (new + customers - DISCOUNT * tables)


def seat(customers: np.ndarray, draw: np.ndarray, others: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Seat all customers of every dish anew and return the number of its tables.

    ``draw`` is the parent's probability of the dish and ``others`` the number of tables
    with other dishes in the restaurant.  Customers arrive one after another, and beyond
    sixteen in groups of an eighth of those present, as the chance of a new table hardly
    changes within a group and is taken at its middle.  So even a billion customers take few steps.
    """
    tables = np.ones(len(customers))
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        t, around, p = tables[waiting], others[waiting], draw[waiting]
        size = max(1, seated // 8)
        chance = _new_table(t, seated, around, p)
        if size == 1:
            tables[waiting] += random.random(len(waiting)) < chance
        else:
            group = np.minimum(size, customers[waiting] - seated)
            middle = (group - 1) / 2
            chance = _new_table(t + middle * chance, seated + middle, around, p)
            tables[waiting] += random.binomial(group.astype(np.int64), chance)
        seated += size
        waiting = waiting[customers[waiting] > seated]
    return tables


@dataclass
class Level:
    """All restaurants whose contexts have the same length."""

    keys: np.ndarray        # context and dish
    above: np.ndarray       # the same dish in the parent restaurant, as a place in the next level
    contexts: np.ndarray
    context: np.ndarray     # the restaurant of each key, as a place in contexts
    tables: np.ndarray
    mean: np.ndarray        # average predictive probability


def sampled(keys: np.ndarray, counts: np.ndarray, longest: int, shortest: int, base,
            random: np.random.Generator) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Gibbs sampling of the restaurants with ``longest`` to ``shortest`` context bytes.

    ``base`` gives the probability of a key in the restaurant above the shortest contexts.
    Returns the levels, longest contexts first, and the keys and average customers that the
    shortest ones send up.
    """
    levels = []
    for length in range(longest, shortest - 1, -1):
        above, place = np.unique(keys & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
        levels.append(Level(keys, place, contexts, context, np.ones(len(keys)), np.zeros(len(keys))))
        keys = above
    top, sent = base(keys), np.zeros(len(keys))
    predictive = [top[levels[-1].above]]
    for level in levels[-2::-1]:
        predictive.insert(0, predictive[0][level.above])
    for sweep in range(SWEEPS):
        customers = [counts.astype(float)]
        for level, draw in zip(levels, list(predictive), strict=True):
            total = np.bincount(level.context, level.tables)[level.context]
            level.tables = seat(customers[-1], draw, total - level.tables, random)
            customers.append(np.bincount(level.above, level.tables))
        upper = top
        for i in range(len(levels) - 1, -1, -1):
            level, came = levels[i], customers[i]
            predictive[i] = upper[level.above]
            tables = np.bincount(level.context, level.tables)[level.context]
            present = np.bincount(level.context, came)[level.context]
            upper = (came - DISCOUNT * level.tables + (STRENGTH + DISCOUNT * tables) * predictive[i]) / (STRENGTH + present)
            if sweep >= UNUSED_SWEEPS:
                level.mean += upper / (SWEEPS - UNUSED_SWEEPS)
        if sweep >= UNUSED_SWEEPS:
            sent += customers[-1] / (SWEEPS - UNUSED_SWEEPS)
    return levels, keys, sent


def left_over(level: Level, above: np.ndarray) -> np.ndarray:
    """For each context the factor by which its unserved dishes follow the parent.

    ``above`` holds the parent's probability of every key.  With this factor the
    probabilities of each context add up to one.
    """
    own, parent = np.bincount(level.context, level.mean), np.bincount(level.context, above)
    return np.maximum(1 - own, 1e-12) / np.maximum(1 - parent, 1e-12)
