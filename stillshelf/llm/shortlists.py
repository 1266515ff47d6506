"""Vectorized k-NN graph operations: scoring within a shard and merging neighbour lists.

A neighbour list is a row with an ``id``, its ``neighbours`` and their ``scores``, best first. It
holds a node's edges during graph construction and a query's beam during search.
"""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stillshelf.llm.ragged import Ragged

Ids = TypeVar("Ids", np.ndarray, Column)

CANDIDATES_SCHEMA = "id bigint, neighbours array<bigint>, scores array<double>"
EDGES_SCHEMA = (
    "shard bigint, centres array<bigint>, members array<bigint>, claims array<double>, "
    "fresh array<boolean>"
)
MEMBERSHIPS_SCHEMA = (
    "shard bigint, id bigint, centres array<bigint>, fresh array<boolean>"
)

# Lehmer generator constants, used as a hash that gives identical results in Spark and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376
_MAX_FLOATS_PER_BLOCK = 500_000
# Number of candidates generated for each member of a neighbourhood.
_CANDIDATES_PER_LOCAL_JOIN = 3


def to_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return Ragged.from_arrow(codes).values.reshape(len(codes), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products in float64, replacing NaN and inf with finite values."""
    with np.errstate(all="ignore"):
        products = np.asarray(left, np.float64) @ np.asarray(
            right, np.float64
        ).swapaxes(-1, -2)
        is_finite = np.isfinite(products.sum())
    return (
        products if is_finite else np.nan_to_num(products, nan=np.finfo(np.float64).max)
    )


def get_shard_id(centre: Ids, num_shards: int) -> Ids:
    """Hash neighbourhood centre ids to shard ids, given a NumPy array or a Spark column."""
    return (
        (centre % _MODULUS + _MODULUS) % _MODULUS * _MULTIPLIER % _MODULUS % num_shards
    )


def _top_k_indices(
    groups: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct candidates, best first.

    Groups and candidates must be small integers. Duplicates resolve to their first occurrence, and
    ties go to the smaller candidate.
    """
    _, unique_indices = np.unique(
        groups.astype(np.int64) << 32 | candidates, return_index=True
    )
    order = unique_indices[
        np.lexsort((-scores[unique_indices], groups[unique_indices]))
    ]
    grouped = Ragged(order, np.bincount(groups[order]))
    return order[np.arange(len(order)) - grouped.offsets[groups[order]] < k]


def _select_member_indices(
    centres: np.ndarray, members: np.ndarray, priorities: np.ndarray, max_members: int
) -> np.ndarray:
    """Return the indices of each centre's top members; its own list has infinite priority."""
    order = np.argsort(priorities < np.inf, kind="stable")
    groups, candidates = (
        np.unique(ids[order], return_inverse=True)[1] for ids in (centres, members)
    )
    return order[_top_k_indices(groups, candidates, priorities[order], max_members)]


def partition_edges(
    neighbour_lists: pa.RecordBatch, num_shards: int, max_members: int
) -> pa.RecordBatch:
    """Partition forward, reverse and self edges by centre, as one row of arrays per shard.

    Self and forward edges have infinite priority (``claims``), while reverse edges are ranked by
    score. Only the top ``max_members`` edges of a hub node are emitted.
    """
    neighbour_lists = pa.table(neighbour_lists)
    ids = neighbour_lists["id"].to_numpy()
    neighbours = Ragged.from_arrow(neighbour_lists["neighbours"])
    source_ids = np.repeat(ids, neighbours.lengths)
    is_new = Ragged.from_arrow(neighbour_lists["fresh"]).values
    centres = np.concatenate([neighbours.values, source_ids, ids])
    members = np.concatenate([source_ids, neighbours.values, ids])
    scores = Ragged.from_arrow(neighbour_lists["scores"]).values
    priorities = np.append(scores, np.full(len(source_ids) + len(ids), np.inf))
    new_flags = np.concatenate([is_new, is_new, np.zeros(len(ids), np.int8)]).astype(
        bool
    )
    selected = _select_member_indices(centres, members, priorities, max_members)
    selected = selected[
        np.argsort(get_shard_id(centres[selected], num_shards), kind="stable")
    ]
    shard_ids, lengths = np.unique(
        get_shard_id(centres[selected], num_shards), return_counts=True
    )
    arrays = [
        Ragged(values[selected], lengths).to_arrow()
        for values in (centres, members, priorities, new_flags)
    ]
    return pa.record_batch(
        [shard_ids, *arrays], ["shard", "centres", "members", "claims", "fresh"]
    )


def select_members(edges: pa.Table, max_members: int, only_updated: bool) -> pa.Table:
    """Return a shard's members and their ``centres``, optionally only centres with a new member."""
    centres, members, priorities, new_flags = (
        edges[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("centres", "members", "claims", "fresh")
    )
    selected = _select_member_indices(centres, members, priorities, max_members)
    if only_updated:
        selected = selected[
            np.isin(centres[selected], centres[selected[new_flags[selected]]])
        ]
    selected = selected[np.argsort(members[selected], kind="stable")]
    ids, lengths = np.unique(members[selected], return_counts=True)
    arrays = [
        Ragged(values[selected], lengths).to_arrow() for values in (centres, new_flags)
    ]
    shard_ids = np.full(len(ids), edges["shard"][0].as_py())
    return pa.table([shard_ids, ids, *arrays], ["shard", "id", "centres", "fresh"])


class NeighbourhoodShard:
    """A shard of neighbourhoods keyed by ``centre``, storing each member's vector only once."""

    def __init__(self, members: pa.Table):
        members = members.sort_by("id")
        self._ids = members["id"].to_numpy()
        self._floors = members["floor"].to_numpy()
        self._codes = to_matrix(members["code"])
        memberships = Ragged.from_arrow(members["centres"])
        order = np.argsort(memberships.values, kind="stable")
        self._centres, sizes = np.unique(memberships.values[order], return_counts=True)
        # One row of member indices per neighbourhood, padded with -1.
        self._members = np.full((len(sizes), sizes.max()), -1, np.int32)
        self._fresh = np.zeros(self._members.shape, bool)
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        self._members[valid_mask] = memberships.owners()[order]
        if "fresh" in members.column_names:
            new_flags = members["fresh"].combine_chunks().flatten()
            self._fresh[valid_mask] = new_flags.to_numpy(zero_copy_only=False)[order]

    def introduce(self, k: int) -> pa.Table:
        """Run a local join for each member's top candidates, skipping pairs already compared here."""
        candidates = []
        for chunk in self._slices(len(self._members)):
            members = self._members[chunk]
            is_old = ~self._fresh[chunk]
            codes = self._codes[members].astype(np.float64)
            products = inner_products(codes, codes)
            skip_mask = (
                np.eye(members.shape[1], dtype=bool)
                | is_old[:, None, :] & is_old[:, :, None]
            )
            np.copyto(products, -np.inf, where=skip_mask | (members < 0)[:, None, :])
            for _ in range(_CANDIDATES_PER_LOCAL_JOIN):
                best_indices = products.argmax(axis=2, keepdims=True)
                scores = np.take_along_axis(products, best_indices, 2)[..., 0]
                np.put_along_axis(products, best_indices, -np.inf, 2)
                neighbours = np.take_along_axis(members, best_indices[..., 0], 1)
                is_candidate = (members >= 0) & (scores > self._floors[members])
                candidates.append(
                    (
                        members[is_candidate],
                        neighbours[is_candidate],
                        scores[is_candidate],
                    )
                )
        return self._offers(self._ids, *map(np.concatenate, zip(*candidates)), k)

    def expand(self, requests: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` candidates from the neighbourhoods it requests."""
        (query_ids, query_indices), candidates = (
            np.unique(requests["id"].to_numpy(), return_inverse=True),
            [],
        )
        for chunk in self._slices(len(requests)):
            batch = requests[chunk]
            members = self._members[
                np.searchsorted(self._centres, batch["centre"].to_numpy())
            ]
            scores = inner_products(
                self._codes[members], to_matrix(batch["code"])[:, None]
            )[..., 0]
            is_candidate = (members >= 0) & (
                scores >= batch["floor"].to_numpy()[:, None]
            )
            groups = np.repeat(query_indices[chunk], is_candidate.sum(axis=1))
            candidates.append((groups, members[is_candidate], scores[is_candidate]))
        return self._offers(query_ids, *map(np.concatenate, zip(*candidates)), k)

    def _slices(self, num_rows: int) -> Iterator[slice]:
        max_members = self._members.shape[1]
        dimensions = self._codes.shape[1]
        chunk_size = max(
            _MAX_FLOATS_PER_BLOCK // (max_members * max(max_members, dimensions)), 1
        )
        return (
            slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
        )

    def _offers(
        self,
        ids: np.ndarray,
        groups: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> pa.Table:
        top_indices = _top_k_indices(groups, candidates, scores, k)
        unique_groups, lengths = np.unique(groups[top_indices], return_counts=True)
        return pa.table(
            {
                "id": ids[unique_groups],
                "neighbours": Ragged(
                    self._ids[candidates[top_indices]], lengths
                ).to_arrow(),
                "scores": Ragged(scores[top_indices], lengths).to_arrow(),
            }
        )


def merge_candidates(
    neighbour_lists: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Merge candidates into each list and keep the top ``k``; ``fresh`` is 1 for new entries."""
    neighbour_lists = neighbour_lists.sort_by("id")
    ids = neighbour_lists["id"].to_numpy()

    def flatten_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        neighbours = Ragged.from_arrow(table["neighbours"])
        list_indices = np.repeat(
            np.searchsorted(ids, table["id"].to_numpy()), neighbours.lengths
        )
        return (
            list_indices,
            neighbours.values,
            Ragged.from_arrow(table["scores"]).values,
        )

    existing_entries = flatten_entries(neighbour_lists)
    groups, neighbour_ids, scores = map(
        np.append, existing_entries, flatten_entries(candidates)
    )
    top_indices = _top_k_indices(
        groups, np.unique(neighbour_ids, return_inverse=True)[1], scores, k
    )

    lengths = np.bincount(groups[top_indices], minlength=len(ids))
    is_new = (top_indices >= len(existing_entries[0])).astype(np.int8)
    for name, values in [
        ("neighbours", neighbour_ids[top_indices]),
        ("scores", scores[top_indices]),
        ("fresh", is_new),
    ]:
        neighbour_lists = neighbour_lists.drop_columns(name).append_column(
            name, Ragged(values, lengths).to_arrow()
        )
    return neighbour_lists
