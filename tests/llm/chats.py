"""Test conversations and pure-Python reference implementations of the conversation operators.

All chat turns are synthetic.
"""

import random
import re
from collections import Counter, defaultdict
from functools import cache

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_ROLES = (
    ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
)
_TEXTS = ["Hi.", "Hi", "Why?\n", "Sure! ", "東京.", "Cut of", "So. ", " \t", "", None]


def make_edge_case_turns(seed: int = 0, conversations: int = 150) -> list[tuple]:
    """Generate shuffled turns with nulls in every column, ties, duplicates, gaps and a huge text."""
    rng = random.Random(seed)
    rows = [
        (conv_id, rng.choice([turn] * 6 + [None, turn - 1, 40]), role, text)
        for conv_id in [None, *range(-7, conversations)]
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9]))
        for role in [
            rng.choice(_ROLES if rng.random() < 0.5 else _ROLES[turn % 2 * 4 :][:1])
        ]
        for text in [rng.choice(_TEXTS if rng.random() < 0.5 else [f"Turn {turn}."])]
    ]
    rows += [
        (2**62, n, _ROLES[n % 2 * 4], f"Line {n % 50}" + "." * (n % 7))
        for n in range(70)
    ]
    rows += [
        (9000, 0, "user", "long " * 100_000),
        (9001, None, None, None),
        *rows[::17],
    ]
    rng.shuffle(rows)
    return rows


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation into sorted lists of (turn, role, text)."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn, role or "", text or ""))
    for turns in chats.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return chats


def reference_trie(
    chats: dict[int | None, list[tuple]],
) -> tuple[list[tuple], list[tuple]]:
    """Return the trie's node rows and each conversation's end node by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    paths = {c: tuple(t[1:] for t in ts) for c, ts in chats.items()}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    min_conv_id = {
        node: min(set(ids) - {None}, default=None)
        for node, ids in ids_by_prefix.items()
    }
    text_bytes = {
        node: len(node[-1][1].encode()) if node else 0 for node in ids_by_prefix
    }
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (len(ids) - 1) * text_bytes[node]
    nodes = [
        (
            min_conv_id[n],
            len(n),
            min_conv_id[n[:-1]] if n else None,
            len(ids),
            child_counts[n],
            text_bytes[n],
        )
        + (leaf_counts[n], saved_bytes[n])
        for n, ids in ids_by_prefix.items()
    ]
    return nodes, [
        (conv_id, min_conv_id[path], len(path)) for conv_id, path in paths.items()
    ]


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return a conversation's report and repaired turns, using an exhaustive search over edits."""
    defects = []
    for index, (_, role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        is_duplicate = any(previous[1:] == (role, text) for previous in turns[:index])
        truncation_label = "truncated" * (not stripped.endswith((".", "!", "?")))
        defects.append(
            "blank"
            if not stripped
            else "duplicate" if is_duplicate else truncation_label
        )

    @cache
    def find_min_cost_repair(
        row_index: int, role_sequence: str, consecutive_inserts: int
    ) -> tuple | None:
        if not re.fullmatch("s?(ua)*u?", role_sequence):
            return None
        if row_index == len(turns) and re.fullmatch("(s?(ua)+)?", role_sequence):
            return 0, "", ()
        edits = [
            ("I", 2, role, "")
            for role in ("user", "assistant")
            if consecutive_inserts < 2
        ]
        if row_index < len(turns):
            _, role, text = turns[row_index]
            edits.append(("D", 3, None, None))
            if defects[row_index] not in ("blank", "duplicate"):
                penalty = defects[row_index] == "truncated"
                edits += [
                    ("R", 2 + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                edits += [("K", penalty, role, text)] if role else []
        candidates = []
        for edit, cost, role, text in edits:
            collapsed_roles = re.sub("^s?(ua)+", "ua", role_sequence + (role or "")[:1])
            if rest := find_min_cost_repair(
                row_index + (edit != "I"),
                collapsed_roles,
                (consecutive_inserts + 1) * (edit == "I"),
            ):
                turn = ((edit, role, text),) * (edit != "D")
                candidates.append((cost + rest[0], edit + rest[1], turn + rest[2]))
        return min(candidates, default=None)

    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = [
        (previous[1][:1], current[1][:1]) for previous, current in zip(turns, turns[1:])
    ]
    invalid_transitions = sum(
        "".join(pair) not in ("su", "ua", "au") for pair in transitions
    )
    cost, edit_script, repaired_turns = find_min_cost_repair(0, "", 0)
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (gaps, *defect_counts, invalid_transitions, cost, edit_script), list(
        repaired_turns
    )
