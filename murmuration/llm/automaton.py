"""Regular expressions compiled to one minimal deterministic automaton over bytes.

The supported syntax is what token formats need: literals, classes, groups,
alternatives and greedy repetition.  Patterns are read by Python's own regex
parser, joined into one nondeterministic automaton, and turned into a transition
array by subset construction and partition refinement.  Bytes that no pattern
tells apart share a column of that array.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as syntax

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """``table[state + columns[byte]]`` is the next state; states are row offsets into the table.

    States from ``accepting`` on accept; ``accepts[state]`` has bit i set for pattern i.
    From the state ``dead`` (-1 if there is none) nothing is ever accepted.
    """

    columns: bytes
    table: list[int]
    start: int
    dead: int
    accepting: int
    accepts: dict[int, int]


class _Graph:
    """A nondeterministic automaton: silent jumps, and steps on a set of bytes."""

    def __init__(self) -> None:
        self.jumps: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.jumps.append([])
        self.steps.append([])
        return len(self.jumps) - 1

    def add(self, items, at: int, backward: bool, fold: bool) -> int:
        """Append a parsed sequence after node ``at``; returns its last node."""
        for kind, value in reversed(items) if backward else items:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN):
                end = self.node()
                self.steps[at].append((_byte_set(kind, value, fold), end))
                at = end
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, backward, fold)
            elif kind is op.BRANCH:
                end = self.node()
                for choice in value[1]:
                    self.jumps[self.add(choice, at, backward, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                low, high, body = value
                for _ in range(low):
                    at = self.add(body, at, backward, fold)
                if high is op.MAXREPEAT:
                    loop = self.node()
                    self.jumps[at].append(loop)
                    self.jumps[self.add(body, loop, backward, fold)].append(loop)
                    at = loop
                else:
                    end = self.node()
                    for _ in range(high - low):
                        self.jumps[at].append(end)
                        at = self.add(body, at, backward, fold)
                    self.jumps[at].append(end)
                    at = end
            else:
                raise ValueError(f"unsupported in a scan rule: {kind}")
        return at

    def closure(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for nxt in self.jumps[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


def _byte_set(kind, value, fold: bool) -> frozenset[int]:
    members: set[int] = set()
    negate = kind is op.NOT_LITERAL
    for what, x in value if kind is op.IN else [(op.LITERAL, value)]:
        if what is op.NEGATE:
            negate = True
        elif what is op.RANGE:
            members.update(range(x[0], x[1] + 1))
        elif what is op.LITERAL:
            members.add(x)
        else:
            raise ValueError(f"unsupported in a scan rule's class: {what}")
    if any(x > 127 for x in members):
        raise ValueError("scan rules are ASCII")
    if fold:
        members |= {ord(c) for x in members if chr(x).isalpha() for c in (chr(x).lower(), chr(x).upper())}
    return frozenset(set(range(256)) - members if negate else members)


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool, backward: bool = False) -> Automaton:
    """One automaton for all ``(pattern, either case)`` pairs.

    ``anywhere`` lets a match begin at every byte, otherwise it begins at the first
    one; ``backward`` reads the text from its end.
    """
    graph = _Graph()
    root = graph.node()
    finals = {}
    for i, (pattern, fold) in enumerate(patterns):
        finals[graph.add(syntax.parse(pattern), root, backward, fold)] = 1 << i

    # bytes with the same memberships share a column
    sets = sorted({s for steps in graph.steps for s, _ in steps}, key=sorted)
    kinds: dict[tuple, int] = {}
    columns = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [columns.index(k) for k in range(len(kinds))]

    first = graph.closure([root])
    number, order, rows = {first: 0}, [first], []
    for nodes in order:  # grows while it is read
        row = []
        for byte in sample:
            reached = [end for n in nodes for members, end in graph.steps[n] if byte in members]
            target = graph.closure(reached + [root] if anywhere else reached)
            if target not in number:
                number[target] = len(order)
                order.append(target)
            row.append(number[target])
        rows.append(row)
    step = np.array(rows)
    accepts = np.array([sum(finals.get(n, 0) for n in nodes) for nodes in order])

    # states are equal while no byte leads them to different groups
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    member = np.unique(group, return_index=True)[1]
    rank = np.empty(len(member), dtype=int)  # accepting states last
    by_accept = np.argsort(accepts[member] > 0, kind="stable")
    rank[by_accept] = np.arange(len(member))
    width = len(kinds)
    table = rank[group[step[member[by_accept]]]] * width
    masks = accepts[member[by_accept]]
    stuck = np.flatnonzero((table == (np.arange(len(member)) * width)[:, None]).all(axis=1) & (masks == 0))
    return Automaton(
        columns=columns, table=table.reshape(-1).tolist(), start=int(rank[group[0]]) * width,
        dead=int(stuck[0]) * width if len(stuck) else -1, accepting=int((masks == 0).sum()) * width,
        accepts={i * width: int(m) for i, m in enumerate(masks)},
    )
