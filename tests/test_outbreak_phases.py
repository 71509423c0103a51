"""Phases of an outbreak against every possible division of short series."""

from __future__ import annotations

import itertools
import os

import numpy as np

from casefeed import jobs
from casefeed.plans.outbreaks import divide_into_phases


def every_division(y: np.ndarray, shortest: int, price: float) -> list[int]:
    """The starts of the best division, by trying all."""
    n, found = len(y), []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) < shortest:
                continue
            cost = 0.0
            for a, b in zip(edges, edges[1:]):
                t = np.arange(a, b)
                line = np.polyfit(t, y[a:b], 1) if b - a > 1 else [0.0, y[a]]
                cost += price + float(((y[a:b] - np.polyval(line, t)) ** 2).sum())
            found.append((cost, edges[:-1]))
    least = min(found)[0]
    return min((len(e), e) for c, e in found if c <= least + 1e-9)[1]


def test_division_is_the_best_of_all():
    rng = np.random.default_rng(4)
    for n in (3, 5, 12, 17):
        for price in (0.05, 0.5):
            y = np.cumsum(rng.choice([-0.5, 0.0, 0.5], n)) + rng.normal(0, 0.05, n)
            assert [p[0] for p in divide_into_phases(y, 3, price)] == every_division(y, 3, price)
    # Equal costs: a level series is one phase.
    assert divide_into_phases(np.zeros(60), 14, 2.0) == [(0, 59, 0.0)]


def test_every_day_lies_in_one_phase(spark, data_dir):
    rows = jobs.outbreak_phases(spark, os.path.join(data_dir, "sf0.001")).collect()
    days: dict = {}
    for r in sorted(rows, key=lambda r: (r.Country or "", r.phase)):
        assert (r.end_date - r.start_date).days >= 13
        days.setdefault(r.Country, []).extend([r.start_date, r.end_date])
    assert days
    for edges in days.values():
        assert (edges[0].isoformat(), edges[-1].isoformat()) == ("2022-02-14", "2023-04-09")
        assert all((b - a).days == 1 for a, b in zip(edges[1:-1:2], edges[2::2]))
