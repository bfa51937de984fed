"""The sequential step of scoring, run inside tasks on sorted Arrow batches.

Whether a payment becomes the anchor depends on the previous verdict, which no window function
can express. Spark groups, slices and sorts the rows (see ``scoring``); these helpers scan one
batch at a time and keep only the current anchors as state between batches.

Several rule settings can be evaluated in one pass. Bit ``k`` of ``ELIGIBLE`` is set if a row may
become the anchor under setting ``k``, and ``gaps[k]`` is that setting's gap in microseconds.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

ELIGIBLE = "_eligible"
ROLE = "_role"
# Row roles in sort order: a slice's candidate initial anchor, its actual initial anchor, a payment to score.
CANDIDATE, SEED, PAYMENT = range(3)
NO_LOCATION = -1

_ANCHOR_SOURCES = {
    "anchor_txn_id": "txn_id",
    "anchor_location": "location",
    "anchor_time": "timestamp",
}


def encode_locations(locations: pa.Array) -> np.ndarray:
    """Dictionary-encode locations, using ``NO_LOCATION`` for null and empty values."""
    cleaned = pc.if_else(pc.equal(locations, ""), None, locations)
    return cleaned.dictionary_encode().indices.fill_null(NO_LOCATION).to_numpy()


def mark_trusted(
    group_ids: np.ndarray, locs: np.ndarray, times: np.ndarray, gap: int
) -> np.ndarray:
    """Return a mask of the rows that pass the location rule. All input rows must pass the amount rule.

    A row that does not conflict with a trusted predecessor is trusted, so the loop only visits conflicts.
    """
    conflicts = (
        (np.diff(group_ids) == 0)
        & (locs[:-1] != NO_LOCATION)
        & (np.diff(locs) != 0)
        & (np.diff(times) <= gap)
    )
    trusted = np.ones(len(locs), bool)
    group_ids, locs, times, mask = map(memoryview, (group_ids, locs, times, trusted))
    for anchor in np.flatnonzero(conflicts).tolist():
        if mask[anchor]:
            anchor_group = group_ids[anchor]
            anchor_loc = locs[anchor]
            deadline = times[anchor] + gap
            i = anchor + 1
            while (
                i < len(mask)
                and group_ids[i] == anchor_group
                and locs[i] != anchor_loc
                and times[i] <= deadline
            ):
                mask[i] = False
                i += 1
    return trusted


def _group_numbers(batch: pa.RecordBatch, groups: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(batch.num_rows, bool)
    for name in groups:
        is_group_start[1:] |= np.diff(batch[name].to_numpy()) != 0
    return np.cumsum(is_group_start)


def _micros(batch: pa.RecordBatch) -> np.ndarray:
    return batch["timestamp"].cast(pa.int64()).to_numpy()


def _distinct_payments(batch: pa.RecordBatch, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the payments that are not duplicates of the previous row."""
    roles = batch[ROLE].to_numpy()
    is_distinct = roles == PAYMENT
    is_distinct[1:] &= (
        (np.diff(batch["txn_id"].to_numpy()) != 0)
        | (np.diff(roles) != 0)
        | (np.diff(group_ids) != 0)
    )
    return is_distinct


def _last_before(indices: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """For every row, return the last of ``indices`` that precedes it in its group, or -1."""
    previous = np.full(len(group_ids) + 1, -1)
    previous[indices + 1] = indices
    previous = np.maximum.accumulate(previous)[:-1]
    return np.where(group_ids[previous] == group_ids, previous, -1)


def judge(
    batches: Batches, groups: Sequence[str], gaps: Sequence[int], keep: Sequence[str]
) -> Batches:
    """Apply the location rule and yield the columns named in ``keep`` for each distinct payment.

    These may include ``location_hits``, a bitmask of the settings under which the location rule
    fires, and for a single setting its ``anchor_txn_id``, ``anchor_location`` and ``anchor_time``.
    """
    carryover, carryover_bits = [], []
    for batch in batches:
        block = pa.concat_batches([*carryover, batch])
        eligible = np.concatenate(
            [np.array(carryover_bits, np.int64), batch[ELIGIBLE].to_numpy()]
        )
        group_ids = _group_numbers(block, groups)
        locs = encode_locations(block["location"])
        times = _micros(block)
        is_new = _distinct_payments(block, group_ids)
        is_new[: len(carryover_bits)] = False

        # Carry the current anchors into the next batch, plus the last row to deduplicate across batches.
        hits, to_carry = np.zeros(len(block), np.int64), {len(block) - 1: 0}
        for setting, gap in enumerate(gaps):
            indices = np.flatnonzero(eligible >> setting & 1)
            trusted_idx = indices[
                mark_trusted(group_ids[indices], locs[indices], times[indices], gap)
            ]
            anchor_idx = _last_before(trusted_idx, group_ids)
            location_changed = (
                (anchor_idx >= 0)
                & (locs[anchor_idx] != NO_LOCATION)
                & (locs[anchor_idx] != locs)
            )
            hits |= (location_changed & (times - times[anchor_idx] <= gap)).astype(
                np.int64
            ) << setting
            if len(trusted_idx):
                to_carry[trusted_idx[-1]] = (
                    to_carry.get(trusted_idx[-1], 0) | 1 << setting
                )
        carryover = [block.take(sorted(to_carry))]
        carryover_bits = [to_carry[i] for i in sorted(to_carry)]

        anchors = pa.array(anchor_idx, mask=anchor_idx < 0)
        added = {
            name: block[source].take(anchors)
            for name, source in _ANCHOR_SOURCES.items()
            if name in keep
        }
        added["location_hits"] = pa.array(hits)
        yield pa.record_batch(
            {name: added[name] if name in added else block[name] for name in keep}
        ).filter(is_new)


def _slices(
    batches: Batches, groups: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split batches at slice boundaries, yielding ``(slice key, chunk)`` pairs."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(_group_numbers(batch, groups), prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield {name: batch[name][start].as_py() for name in groups}, batch[
                start:end
            ]


class _AnchorCandidate(NamedTuple):
    """The current anchor state, assuming the slice's initial anchor location is one of ``origins``.

    ``anchor`` is a batch and a row index, or ``None`` while the initial anchor is still in effect.
    Payments from other locations fail the rule up to and including ``deadline``.
    """

    deadline: float
    anchor: tuple[pa.RecordBatch, int] | None
    origins: list[str]


def _advance_candidates(
    candidates: dict[str, _AnchorCandidate], batch: pa.RecordBatch, gap: int
) -> None:
    """Advance all anchor candidates, keyed by location, in place over a batch of eligible rows.

    Candidates that accept the same row behave identically from then on, so they are merged. A run of
    rows with the same location is processed in one step.
    """
    times = _micros(batch)
    locs = batch["location"].fill_null("")
    starts = np.flatnonzero(np.diff(encode_locations(locs), prepend=NO_LOCATION - 1))
    ends = np.append(starts[1:], len(batch)) - 1
    max_times = np.maximum.reduceat(times, starts).tolist()
    min_deadline = -math.inf
    for loc, max_time, end_time, end_idx in zip(
        locs.take(ends).to_numpy(False), max_times, times[ends].tolist(), ends
    ):
        origins = candidates.pop(loc).origins if loc in candidates else []
        if max_time > min_deadline:
            for expired in [
                key
                for key, candidate in candidates.items()
                if candidate.deadline < max_time
            ]:
                smaller, origins = sorted(
                    [origins, candidates.pop(expired).origins], key=len
                )
                origins += smaller
            min_deadline = min(
                (candidate.deadline for candidate in candidates.values()),
                default=math.inf,
            )
        if origins:
            candidates[loc] = _AnchorCandidate(
                end_time + gap if loc else -math.inf, (batch, end_idx), origins
            )
            min_deadline = min(min_deadline, candidates[loc].deadline)


def slice_exits(
    batches: Batches, groups: Sequence[str], gaps: Sequence[int], schema: pa.Schema
) -> Batches:
    """Yield each slice's final anchor for every possible initial anchor location.

    An empty location also represents no anchor. Nothing is emitted if the initial anchor is never replaced.
    """
    for key, chunks in groupby(_slices(batches, groups), key=itemgetter(0)):
        states = [{"": _AnchorCandidate(-math.inf, None, [""])} for _ in gaps]
        for _, chunk in chunks:
            eligible = chunk[ELIGIBLE].to_numpy()
            is_candidate = chunk[ROLE].to_numpy() == CANDIDATE
            chunk = chunk.select(["txn_id", "location", "timestamp"])
            for setting, gap in enumerate(gaps):
                mask = (eligible >> setting & 1).astype(bool)
                candidates = chunk.filter(mask & is_candidate)
                payments = chunk.filter(mask & ~is_candidate)
                for loc, anchor_time in zip(
                    candidates["location"].to_pylist(), _micros(candidates).tolist()
                ):
                    if loc:
                        states[setting][loc] = _AnchorCandidate(
                            anchor_time + gap, None, [loc]
                        )
                if len(payments):
                    _advance_candidates(states[setting], payments, gap)
        exits = [
            key | {"setting": i} | row
            for i, state in enumerate(states)
            for row in _anchor_transitions(state)
        ]
        yield pa.RecordBatch.from_pylist(exits, schema)


def _anchor_transitions(candidates: dict[str, _AnchorCandidate]) -> Iterator[dict]:
    """Yield a record mapping each initial location to its new anchor, skipping unchanged anchors."""
    for _, anchor, origins in candidates.values():
        if anchor:
            batch, row_idx = anchor
            txn_id, location, timestamp = (
                batch[name][row_idx] for name in ("txn_id", "location", "timestamp")
            )
            fields = {
                "txn_id": txn_id.as_py(),
                "location": location.as_py(),
                "micros": timestamp.value,
            }
            yield from (fields | {"entry": origin} for origin in origins)


def slice_entries(
    batches: Batches, groups: Sequence[str], schema: pa.Schema
) -> Batches:
    """Resolve each slice's actual initial anchor by chaining the transitions of consecutive slices."""
    *keys, slice_col, last_slice_col = groups
    chain_key = itemgetter(*keys, "setting")
    for _, chunks in groupby(
        _slices(batches, [*groups, "setting"]), key=lambda chunk: chain_key(chunk[0])
    ):
        anchors, loc, resolved_slice = [], "", -1
        for slice_key, exits in chunks:
            row_idx = exits["entry"].index(loc).as_py()
            if row_idx >= 0 and slice_key[slice_col] > resolved_slice:
                anchors += exits.slice(row_idx, 1).to_pylist()
                loc = anchors[-1]["location"] or ""
                resolved_slice = slice_key[slice_col]
        # Forward-fill each anchor up to and including the next slice that replaces it.
        ends = [successor[slice_col] for successor in anchors[1:]] + [
            last[last_slice_col] for last in anchors[-1:]
        ]
        entries = [
            {**anchor, slice_col: slice_id}
            for anchor, end in zip(anchors, ends)
            for slice_id in range(anchor[slice_col] + 1, end + 1)
        ]
        yield pa.RecordBatch.from_pylist(entries, schema)
