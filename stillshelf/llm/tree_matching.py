"""Simple tree matching (Yang, 1991), exact at any width and depth, in linear space.

Two nodes can match if their labels are equal and their parents match. A match has weight 1, or 2 if
the texts are also equal. The alignment preserves sibling order and maximizes the total weight.
Identical subtrees at either end of two forests are matched without scoring. The remainder is split
at an optimal point (Hirschberg, 1975), repeatedly, until single trees remain.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stillshelf.llm.dom import Node

Alignment = dict[Node, Node]

# Each run of siblings is offset by a multiple of this, so one cumulative maximum covers all runs.
_RUN_SPACING = 2**32


class _Level(NamedTuple):
    """The nodes at one depth of a forest, with a sentinel cell before each run of siblings."""

    labels: np.ndarray
    texts: np.ndarray
    last_children: np.ndarray
    floors: np.ndarray


def _assign_subtree_ids(model: Node, page: Node) -> dict[Node, int]:
    """Map each node to an id shared by equal subtrees, ignoring texts found on only one page."""
    model_nodes = list(model.walk())
    page_nodes = list(page.walk())
    shared_texts = {node.text for node in model_nodes}.intersection(
        node.text for node in page_nodes
    ) - {""}
    signature_ids, subtree_ids = {}, {}
    for node in reversed(model_nodes + page_nodes):
        signature = (
            node.label,
            node.text in shared_texts and node.text,
            *map(subtree_ids.get, node.children),
        )
        subtree_ids[node] = signature_ids.setdefault(signature, len(signature_ids))
    return subtree_ids


def _build_levels(forest: Sequence[Node], vocab: dict[str, int]) -> list[_Level]:
    levels, runs = [], [forest]
    while runs:
        cells, child_runs, n_child_cells = [], [], 0
        for run_idx, run in enumerate(runs):
            cells.append((-1, -1, 0, run_idx * _RUN_SPACING))
            for node in run:
                if node.children:
                    child_runs.append(node.children)
                    n_child_cells += 1 + len(node.children)
                label_id = vocab.setdefault(node.label, len(vocab))
                text_id = vocab.setdefault(node.text, len(vocab)) if node.text else -1
                last_child = n_child_cells - 1 if node.children else 0
                cells.append((label_id, text_id, last_child, run_idx * _RUN_SPACING))
        levels.append(_Level(*np.array(cells).T.copy()))
        runs = child_runs
    return levels


def prefix_weights(ours: Sequence[Node], theirs: Sequence[Node]) -> np.ndarray:
    """Return the best match weight of ``ours`` with the first 0, 1, 2, ... trees of ``theirs``.

    Nodes of ``ours`` are visited in post-order. Each is scored against all nodes of ``theirs`` at
    the same depth in one vectorized step.
    """
    vocab = {}
    levels = _build_levels(theirs, vocab)
    path = []
    stack = [iter(ours)]
    dp_rows = [levels[0].floors.copy()]
    while (node := next(stack[-1], None)) or path:
        child_weights = 0
        if node is None:
            stack.pop()
            node = path.pop()
            child_weights = (
                dp_rows.pop()[levels[len(path)].last_children] % _RUN_SPACING
            )
        elif node.label not in vocab:
            continue
        elif node.children and len(dp_rows) < len(levels):
            path.append(node)
            stack.append(iter(node.children))
            dp_rows.append(levels[len(path)].floors.copy())
            continue
        level, row = levels[len(path)], dp_rows[-1]
        same_text = level.texts == vocab[node.text] if node.text in vocab else 0
        weights = (level.labels == vocab[node.label]) * (1 + same_text + child_weights)
        np.maximum(row[1:], row[:-1] + weights[1:], out=row[1:])
        np.maximum.accumulate(row, out=row)
    return dp_rows[0]


def _common_prefix_length(
    ours: Sequence[Node], theirs: Sequence[Node], subtree_ids: dict[Node, int]
) -> int:
    mismatches = (
        i
        for i, (left, right) in enumerate(zip(ours, theirs))
        if subtree_ids[left] != subtree_ids[right]
    )
    return next(mismatches, min(len(ours), len(theirs)))


def align_trees(model: Node, page: Node) -> Alignment:
    """Map each node of ``model`` to its matching node in ``page``, omitting unmatched nodes."""
    if page is model:
        return {node: node for node in model.walk()}
    subtree_ids = _assign_subtree_ids(model, page)
    alignment = {}
    stack = [([model], [page])]
    while stack:
        forests = stack.pop()
        shared_labels = set.intersection(
            *({node.label for node in forest} for forest in forests)
        )
        (ours, theirs), pairs = (
            [n for n in f if n.label in shared_labels] for f in forests
        ), []
        for _ in ("front", "back"):
            prefix_len = _common_prefix_length(ours, theirs, subtree_ids)
            pairs += zip(ours[:prefix_len], theirs)
            ours = ours[prefix_len:][::-1]
            theirs = theirs[prefix_len:][::-1]
        for model_node, page_node in pairs:
            alignment.update(zip(model_node.walk(), page_node.walk()))

        if len(ours) == 1 and theirs:
            (model_node,), best_idx = (
                ours,
                len(theirs) > 1 and prefix_weights(ours, theirs).argmax() - 1,
            )
            if model_node.label == theirs[best_idx].label:
                alignment[model_node] = theirs[best_idx]
                stack.append((model_node.children, theirs[best_idx].children))
        elif ours and theirs:
            front = ours[: len(ours) // 2]
            back = ours[len(ours) // 2 :]
            totals = (
                prefix_weights(front, theirs)
                + prefix_weights(back[::-1], theirs[::-1])[::-1]
            )
            # Break ties by the split closest to the midpoint of ours, to keep both halves small.
            best_splits = np.flatnonzero(totals == totals.max())
            split = best_splits[np.abs(best_splits - len(front)).argmin()]
            stack += [(front, theirs[:split]), (back, theirs[split:])]
    return alignment
