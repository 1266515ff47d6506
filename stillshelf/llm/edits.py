"""Find the edits that turn a conversation into an optional system turn plus user/assistant pairs.

A segment of rows is encoded as a shape string with one character per row: the role's initial
(``s``, ``u``, ``a``, or ``x`` for any other role), in upper case if the text is truncated, or ``-``
for a row that must be deleted. Each lattice node is a pair of the number of rows consumed and the
state of the repaired conversation.
"""

from collections.abc import Iterator

from stillshelf.llm.lattice import Edge, Lattice

UNUSABLE = "-"
ROUTES_SCHEMA = (
    "array<struct<entry: string, exit: string, cost: bigint, audit: string, "
    "turns: array<struct<edit: string, row: int, role: string>>>>"
)
SEGMENT_ROUTES_SCHEMA = (
    "array<struct<route: int, start: bigint, cost: bigint, audit: string>>"
)

# Costs to keep, relabel, delete or insert a turn, and the penalty for retaining a truncated one.
_EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
_TRUNCATED_COST = 1
# The state is the last role emitted. Each maps to its next role and the inserts needed to finish.
_START, _END = "start", "end"
_NEXT_ROLE = {
    _START: "user",
    "system": "user",
    "user": "assistant",
    "assistant": "user",
}
_CLOSING_EDITS = {_START: "", "system": "II", "user": "I", "assistant": ""}


def _generate_edit_edges(shape: str) -> Iterator[Edge]:
    """Yield the lattice edges for a segment.

    Inserts only precede a row or close the conversation, so a segment ends at its last row.
    """
    for row, role_code in enumerate(shape):
        penalty = _TRUNCATED_COST * role_code.isupper()
        for state, role in _NEXT_ROLE.items():
            node = row, state
            yield Edge(node, (row + 1, state), _EDIT_COSTS["D"], "D")
            yield Edge(node, (row, role), _EDIT_COSTS["I"], "I")
            if role_code != UNUSABLE:
                edit = "K" if role_code.lower() == role[0] else "R"
                yield Edge(node, (row + 1, role), _EDIT_COSTS[edit] + penalty, edit)
            if role_code.lower() == "s" and state == _START:
                yield Edge(node, (row + 1, "system"), _EDIT_COSTS["K"] + penalty, "K")
    for state, inserts in _CLOSING_EDITS.items():
        yield Edge(
            (len(shape), state),
            (len(shape), _END),
            _EDIT_COSTS["I"] * len(inserts),
            inserts,
        )


def _path_to_turns(shape: str, path: list[Edge]) -> Iterator[tuple]:
    """Yield (edit, index among the usable rows, new role) for each output turn."""
    usable_index = 0
    for (row, state), (_, role), _, label in path:
        if label in ("K", "R"):
            yield label, usable_index, role if label == "R" else None
        for _ in range(label.count("I")):
            state = _NEXT_ROLE[state]
            yield "I", None, state
        usable_index += label in ("K", "R", "D") and shape[row] != UNUSABLE


def find_min_cost_routes(shape: str, is_first: bool, may_go_on: bool) -> list[tuple]:
    """Return a segment's minimum-cost edits for each feasible pair of entry and exit states."""
    lattice = Lattice(_generate_edit_edges(shape))
    routes = []
    for entry_state in [_START] if is_first else _NEXT_ROLE:
        for exit_state in [_END, *_NEXT_ROLE] if may_go_on else [_END]:
            if path := lattice.least_path((0, entry_state), (len(shape), exit_state)):
                cost = sum(edge.cost for edge in path)
                audit = "".join(edge.label for edge in path)
                routes.append(
                    (
                        entry_state,
                        exit_state,
                        cost,
                        audit,
                        list(_path_to_turns(shape, path)),
                    )
                )
    return routes


def join_segment_routes(stretches: list[list[dict]]) -> list[tuple]:
    """Return each segment's route in the minimum-cost repair, with its output turn offset."""
    route_index_by_edge = {
        Edge(
            (n, route["entry"]), (n + 1, route["exit"]), route["cost"], route["audit"]
        ): route_index
        for n, routes in enumerate(stretches)
        for route_index, route in enumerate(routes)
    }
    selected_routes, turn_offset = [], 0
    for edge in Lattice(route_index_by_edge).least_path(
        (0, _START), (len(stretches), _END)
    ):
        selected_routes.append(
            (route_index_by_edge[edge], turn_offset, edge.cost, edge.label)
        )
        turn_offset += len(edge.label) - edge.label.count("D")
    return selected_routes
