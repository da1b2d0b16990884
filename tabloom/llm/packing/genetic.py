"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

The genes of a packing are its bins. Crossover injects whole, well-filled bins from one parent into the other. Existing
bins that contain the same items are removed, and the displaced items are reinserted using best fit.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

UNASSIGNED_BIN = -1

_MAX_INJECTED_BINS = 4
_MAX_REMOVED_BINS = 4
# Sigma of the log-normal noise applied to lengths when sorting items, to diversify the initial population.
_INITIAL_POPULATION_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given lengths. A packing maps each item to a bin id, contiguous from 0."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, so no result is worse than it, plus noisy variants."""
        unassigned = np.full(len(self.lengths), UNASSIGNED_BIN, np.int32)
        noise_factors = [
            1,
            *self.random.lognormal(
                0, _INITIAL_POPULATION_NOISE, (population_size - 1, len(self.lengths))
            ),
        ]
        return [
            self.best_fit(unassigned, np.argsort(-self.lengths * noise, kind="stable"))
            for noise in noise_factors
        ]

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return up to ``population_size`` of the fittest packings, best first."""
        population, lower_bound = {
            self.cost(packing): packing for packing in packings
        }, self.least_bins()
        for _ in range(n_children):
            costs = sorted(population)[:population_size]
            if costs[0][0] <= lower_bound:
                return [population[costs[0]]]
            population = {cost: population[cost] for cost in costs}
            receiver, donor = (
                costs[self.random.integers(len(costs), size=tournament_size).min()]
                for tournament_size in (2, 1)
            )
            child = self.mutate(self.crossover(population[receiver], population[donor]))
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def least_bins(self) -> int:
        """Return a lower bound on the bin count (Martello and Toth, 1990). Reaching it ends the search."""
        sorted_lengths = np.sort(self.lengths)
        prefix_sums = np.append(0, np.cumsum(sorted_lengths))
        thresholds = np.arange(self.capacity // 2 + 1)
        # Items longer than capacity - threshold each need their own bin; items below the threshold are ignored.
        start, end = np.searchsorted(
            sorted_lengths, [thresholds, self.capacity - thresholds + 1]
        )
        volume_bounds = (
            len(sorted_lengths)
            - end
            + (prefix_sums[end] - prefix_sums[start]) / self.capacity
        )
        return max(
            1,
            math.ceil(volume_bounds.max()),
            np.count_nonzero(2 * sorted_lengths > self.capacity),
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing - UNASSIGNED_BIN, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, which bring a bin closer to being emptied."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a random sample of donor bins that are fuller than the receiver bins holding the same items."""
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        gains = np.bincount(donor, donor_loads[donor] - receiver_loads[receiver])
        candidate_bins = np.flatnonzero(
            (donor_loads >= np.median(donor_loads)) & (gains > 0)
        )
        is_injected = np.isin(donor, self._a_few(candidate_bins, _MAX_INJECTED_BINS))
        child = np.where(
            np.isin(receiver, receiver[is_injected]), UNASSIGNED_BIN, receiver
        )
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._reinsert(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the least-loaded bin and a random sample of non-full bins, then reinsert their items."""
        loads = self.loads(packing)
        removed_bins = [
            loads.argmin(),
            *self._a_few(np.flatnonzero(loads < self.capacity), _MAX_REMOVED_BINS),
        ]
        return self._reinsert(
            np.where(np.isin(packing, removed_bins), UNASSIGNED_BIN, packing)
        )

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin that fits it, opening a new bin if none does."""
        free_space = self.capacity - self.loads(packing)
        candidate_bins = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(
            zip(free_space[candidate_bins].tolist(), candidate_bins.tolist())
        )
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                available, bin_id = open_bins.pop(index)
            else:
                available = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            insort(open_bins, (available - length, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return packing

    def _a_few(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self.random.choice(
            bins, min(len(bins), self.random.integers(max_count) + 1), replace=False
        )

    def _reinsert(self, packing: np.ndarray) -> np.ndarray:
        """Compact the bin ids, swap displaced items for shorter ones, and reinsert the rest by best-fit decreasing."""
        is_used = np.bincount(packing - UNASSIGNED_BIN)[1:] > 0
        packing = np.append(np.cumsum(is_used) - 1, UNASSIGNED_BIN).astype(np.int32)[
            packing
        ]
        self._trade_down(packing)
        displaced = np.flatnonzero(packing == UNASSIGNED_BIN)
        return self.best_fit(
            packing, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def _trade_down(self, packing: np.ndarray) -> None:
        """Swap each displaced item, in place, with the shorter packed item that gives the tightest fit, if any."""
        free_space = np.append(self.capacity - self.loads(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        for item in self.random.permutation(np.flatnonzero(packing == UNASSIGNED_BIN)):
            load_increase = self.lengths[item] - self.lengths[candidates]
            remaining = free_space[bins] - load_increase
            feasible = np.flatnonzero((load_increase > 0) & (remaining >= 0))
            if len(feasible):
                best = feasible[remaining[feasible].argmin()]
                packing[item], packing[candidates[best]] = bins[best], UNASSIGNED_BIN
                candidates[best], free_space[bins[best]] = item, remaining[best]
