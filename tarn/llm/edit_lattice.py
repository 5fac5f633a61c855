"""Find the minimum-cost edits that turn a sequence of turns into a well-formed dialogue.

A dialogue is well formed if its role initials match ``(s?(ua)+)?``. Each lattice node pairs the
number of turns consumed with a state of that pattern's automaton, and each edge is one edit. A
path's ``audit`` is its edit script, with one initial per edit. The state determines which role an
edit assigns, so the edit script fully determines the repair.

Each turn is encoded as one symbol: its role's initial, or ``o`` for any other role, in upper case
if the turn is truncated. ``VOID`` marks a turn that must be deleted, and ``END`` terminates the
sequence.
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
VOID, END = "-", "$"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}

Node = tuple[int, int]


class EditCosts(NamedTuple):
    """Cost per edit. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Path(NamedTuple):
    """A candidate repair, ordered by cost and then by edit script (``audit``)."""

    cost: int
    audit: str


class _Edge(NamedTuple):
    source: int
    target: int
    turns: int
    cost: int
    edit: str


class Lattice:
    def __init__(self, costs: EditCosts = EditCosts()):
        if costs.insert <= 0 or min(costs) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )
        self._leaving, self._entering = {}, {}
        for symbol in f"suaoSUAO{VOID}{END}":
            edges = list(_generate_edges(symbol, costs))
            for state in STATES:
                self._leaving[symbol, state] = [
                    edge for edge in edges if edge.source == state
                ]
                self._entering[symbol, state] = [
                    edge for edge in edges if edge.target == state
                ]

    def cheapest(
        self, symbols: str, start_state: int = START, end_state: int = START
    ) -> Path | None:
        """Return the minimum-cost path between two states, or None. ``END`` resets to ``START``.

        Runs bidirectional Dijkstra. The search continues while the two frontier costs sum to at
        most the best cost found, so every minimum-cost path has an edge joining the two sides.
        Each side stores only the lexicographically smallest edit script per node. This suffices
        because, of two equal-cost paths to a node, neither script is a prefix of the other.
        """
        forward = _SearchFrontier((0, start_state), 1)
        backward = _SearchFrontier((len(symbols), end_state), -1)
        best = Path(inf, "") if symbols or start_state != end_state else Path(0, "")
        while (
            forward.heap
            and backward.heap
            and forward.reach() + backward.reach() <= best.cost
        ):
            if len(forward.settled) <= len(backward.settled):
                node, (cost, edits) = forward.settle()
                for successor, edge in self._edges_from(symbols, node):
                    path = Path(cost + edge.cost, edits + edge.edit)
                    forward.offer(successor, path)
                    if suffix := backward.settled.get(successor):
                        best = min(best, _concat_paths(path, suffix))
            else:
                node, (cost, edits) = backward.settle()
                for predecessor, edge in self._edges_to(symbols, node):
                    path = Path(edge.cost + cost, edge.edit + edits)
                    backward.offer(predecessor, path)
                    if prefix := forward.settled.get(predecessor):
                        best = min(best, _concat_paths(prefix, path))
        return best if best.cost < inf else None

    def _edges_from(self, symbols: str, node: Node) -> Iterator[tuple[Node, _Edge]]:
        position, state = node
        if position < len(symbols):
            for edge in self._leaving[symbols[position], state]:
                yield (position + edge.turns, edge.target), edge

    def _edges_to(self, symbols: str, node: Node) -> Iterator[tuple[Node, _Edge]]:
        position, state = node
        for prev_position in range(
            max(position - 1, 0), min(position + 1, len(symbols))
        ):
            for edge in self._entering[symbols[prev_position], state]:
                if prev_position + edge.turns == position:
                    yield (prev_position, edge.source), edge


def get_output_roles(symbols: str, edits: str, state: int = START) -> str:
    """Return the role initial of the turn each edit produces, or ``VOID`` for a deletion."""
    turns, roles = iter(symbols), []
    for edit in edits:
        symbol = VOID if edit == INSERT else next(turns)
        if edit == DELETE:
            roles.append(VOID)
        else:
            roles.append(symbol.lower() if edit == KEEP else _next_role(state))
            state = _TRANSITIONS[state][roles[-1]]
    return "".join(roles)


def choose_min_cost_paths(
    segments: Sequence[Sequence[tuple[int, int, int]]],
) -> list[int]:
    """Return one candidate index per segment, minimizing total cost from ``START`` to ``START``.

    Each segment lists its ``(start_state, end_state, cost)`` candidates in edit script order, and
    ties go to the first. An insertion belongs to the following turn, so no edit script is a prefix
    of another.
    """
    suffix_costs, best_by_segment = {START: 0}, []
    for candidates in reversed(segments):
        best = {}
        for index, (start_state, end_state, cost) in enumerate(candidates):
            if (
                end_state in suffix_costs
                and cost + suffix_costs[end_state] < best.get(start_state, (inf,))[0]
            ):
                best[start_state] = cost + suffix_costs[end_state], index
        suffix_costs = {state: cost for state, (cost, _) in best.items()}
        best_by_segment.append(best)
    state, selected = START, []
    for candidates, best in zip(segments, reversed(best_by_segment)):
        selected.append(best[state][1])
        state = candidates[selected[-1]][1]
    return selected


class _SearchFrontier:
    """One side of the bidirectional search. ``direction`` is 1 for forward and -1 for backward.

    Equal-cost nodes are settled in search direction, so a zero-cost edge can never improve the
    edit script of a settled node.
    """

    def __init__(self, origin: Node, direction: int):
        self.heap: list[tuple[int, int, Node]] = []
        self.settled: dict[Node, Path] = {}
        self._open: dict[Node, Path] = {}
        self._direction = direction
        self.offer(origin, Path(0, ""))

    def reach(self) -> int:
        return self.heap[0][0]

    def offer(self, node: Node, path: Path) -> None:
        if node not in self.settled and path < self._open.get(node, (inf,)):
            self._open[node] = path
            heappush(self.heap, (path.cost, self._direction * node[0], node))

    def settle(self) -> tuple[Node, Path]:
        node = self.heap[0][2]
        self.settled[node] = self._open.pop(node)
        while self.heap and self.heap[0][2] in self.settled:
            heappop(self.heap)
        return node, self.settled[node]


def _generate_edges(symbol: str, costs: EditCosts) -> Iterator[_Edge]:
    truncation_penalty = costs.truncated * symbol.isupper()
    for state, transitions in _TRANSITIONS.items():
        next_state = transitions[_next_role(state)]
        yield _Edge(state, next_state, 0, costs.insert, INSERT)
        if symbol == END:
            if state in (START, AFTER_ASSISTANT):
                yield _Edge(state, START, 1, 0, "")
            continue
        yield _Edge(state, state, 1, costs.delete, DELETE)
        if symbol != VOID:
            yield _Edge(state, next_state, 1, costs.rerole + truncation_penalty, REROLE)
        if symbol.lower() in transitions:
            yield _Edge(state, transitions[symbol.lower()], 1, truncation_penalty, KEEP)


def _next_role(state: int) -> str:
    return "a" if state == AFTER_USER else "u"


def _concat_paths(prefix: Path, suffix: Path) -> Path:
    return Path(prefix.cost + suffix.cost, prefix.audit + suffix.audit)
