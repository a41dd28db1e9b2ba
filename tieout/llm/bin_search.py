"""Bin packing for one group of items: best-fit decreasing, refined by local search."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first into the fullest bin that fits."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins, num_bins = [], 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        idx = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, num_bins)
        )
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item] = bin_id
        insort(open_bins, (free_space - size, bin_id))
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.cumsum(np.r_[0, sorted_sizes])
    thresholds = np.unique(np.r_[0, sorted_sizes[2 * sorted_sizes <= capacity]])
    large_starts = np.searchsorted(sorted_sizes, capacity - thresholds, side="right")
    medium_totals = (
        prefix_sums[large_starts]
        - prefix_sums[np.searchsorted(sorted_sizes, thresholds)]
    )
    bounds = len(sizes) - large_starts + (medium_totals + capacity - 1) // capacity
    return int(max(bounds.max(), (2 * sizes > capacity).sum()))


def improve_packing(
    sizes: np.ndarray, bin_ids: np.ndarray, capacity: int, max_sweeps: int
) -> np.ndarray:
    """Improve a packing with a local search that increases the sum of squared bin loads.

    This objective shifts load from lighter bins to heavier ones until some are empty. Each sweep
    visits the underfull bins, lightest first, and applies each bin's best swaps: one or two of its
    items for at most one item from another bin. The search stops when a sweep changes nothing,
    after ``max_sweeps`` sweeps, or as soon as the bin count reaches the lower bound.
    """
    search = _LocalSearch(sizes, bin_ids, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    for _ in range(max_sweeps):
        changed = False
        for bin_id in search.begin_sweep():
            while np.count_nonzero(search.fills) > lower_bound and search.improve(
                bin_id
            ):
                changed = True
        if not changed:
            break
    return search.bins[: len(sizes)]


class _LocalSearch:
    """Mutable packing state. Each bin has a zero-size dummy item, so a move is just a swap."""

    def __init__(self, sizes: np.ndarray, bin_ids: np.ndarray, capacity: int):
        self.capacity, self.items = capacity, len(sizes)
        self.fills = np.bincount(bin_ids, sizes).astype(np.int64)
        self.sizes = np.r_[sizes, np.zeros_like(self.fills)]
        self.bins = np.r_[bin_ids, np.arange(len(self.fills))]
        self.contents = [[] for _ in self.fills]
        for item, bin_id in enumerate(bin_ids.tolist()):
            self.contents[bin_id].append(item)

    def begin_sweep(self) -> list[int]:
        """Sort the underfull bins' swap candidates by size and return those bins, lightest first."""
        is_underfull = (self.fills > 0) & (self.fills < self.capacity)
        candidates = np.flatnonzero(is_underfull[self.bins])
        self.offers = candidates[np.argsort(self.sizes[candidates], kind="stable")]
        self.offered_sizes = self.sizes[self.offers]
        order = np.argsort(self.fills, kind="stable")
        return order[is_underfull[order]].tolist()

    def improve(self, bin_id: int) -> bool:
        """Apply the bin's best swap. Return False if none increases the sum of squared loads."""
        load = self.fills[bin_id]
        candidate_bins = self.bins[self.offers]
        load_diffs = self.fills[candidate_bins] - load
        best_gain, best_swap = 0, None
        for total_size, outgoing_items in self._bundles(bin_id).items():
            deltas = total_size - self.offered_sizes
            # The other bin grows by delta and this one shrinks by it; neither may exceed capacity.
            fits = np.maximum(deltas + load_diffs, -deltas) <= self.capacity - load
            gains = deltas * (load_diffs + deltas) * (fits & (candidate_bins != bin_id))
            idx = gains.argmax()
            if gains[idx] > best_gain:
                best_gain = gains[idx]
                best_swap = (outgoing_items, self.offers[idx], candidate_bins[idx])
        if best_swap is None:
            return False
        outgoing_items, incoming_item, other_bin = best_swap
        for item in outgoing_items:
            self._move(item, other_bin)
        if incoming_item < self.items:
            self._move(incoming_item, bin_id)
        return True

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total size achievable with one or two of the bin's items to one such subset."""
        items_by_size = {}
        for item in self.contents[bin_id]:
            items_by_size.setdefault(self.sizes[item], []).append(item)
        items = [item for group in items_by_size.values() for item in group[:2]]
        subsets = [*combinations(items, 2), *combinations(items, 1)]
        return {sum(self.sizes[item] for item in subset): subset for subset in subsets}

    def _move(self, item: int, target_bin: int) -> None:
        self.contents[self.bins[item]].remove(item)
        self.fills[self.bins[item]] -= self.sizes[item]
        self.bins[item] = target_bin
        self.contents[target_bin].append(item)
        self.fills[target_bin] += self.sizes[item]
