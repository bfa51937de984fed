"""Per-partition bin packing and lower bounds on the bin count. Runs on executors."""

import numpy as np

# Maximum order of the Fekete-Schepers rounding functions to evaluate.
_ROUNDING_ORDERS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_residual: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has residual capacity r, so the best fit is the lowest set bit >= the item length.
    residual_mask = num_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := residual_mask >> length:
            residual = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_residual[residual].pop())
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            assignments.append(num_bins)
            residual, num_bins = capacity, num_bins + 1
        bins_by_residual[residual - length].append(assignments[-1])
        residual_mask |= 1 << (residual - length)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, using dual-feasible functions.

    A dual-feasible function reweights items so that any set that fits in one bin still does. This
    uses the rounding functions of Fekete and Schepers ("New classes of fast lower bounds for bin
    packing problems", 2001), each combined with every threshold: items below the threshold are
    dropped, and items that leave less residual capacity than the threshold count as full bins.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    weight_tables = [sizes]
    for order in range(1, _ROUNDING_ORDERS + 1):
        quotients, remainders = np.divmod((order + 1) * sizes, capacity)
        weight_tables.append(
            np.where(remainders == 0, order * sizes, quotients * capacity)
        )
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for weights in weight_tables:
        cumulative_weights = np.cumsum(weights * counts)
        medium_item_weights = (
            cumulative_weights[capacity - thresholds]
            - cumulative_weights[thresholds - 1]
        )
        bound = max(
            bound, int((full_bins - (-medium_item_weights // weights[capacity])).max())
        )
    return bound


def repack(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: a full repack, a repack of underfilled bins, or the input packing.

    Input ``bin_ids`` may be arbitrary. Output IDs are consecutive from 0.
    """
    _, bin_ids = np.unique(bin_ids, return_inverse=True)
    in_underfilled_bin = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    repacked_ids = bin_ids.copy()
    repacked_ids[in_underfilled_bin] = len(bin_ids) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    packings = [
        best_fit_decreasing(lengths, capacity),
        np.unique(repacked_ids, return_inverse=True)[1],
        bin_ids,
    ]
    return min(packings, key=np.max)
