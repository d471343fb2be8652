"""Regular expressions of bytes as minimal deterministic automata.

Supports literals, escapes (``\\xHH``, ``\\t``, ``\\n`` or an escaped sign), classes with ranges,
groups, alternatives and the repeats ``? * + {m} {m,} {m,n}``. Matches are the longest ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Nfa:
    """States with empty moves and moves on sets of bytes."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, tree: tuple, begin: int, reverse: bool) -> int:
        """Adds what ``tree`` matches from state ``begin`` on; returns the state at its end."""
        kind, *parts = tree
        if kind == "set":
            end = self.state()
            self.moves[begin].append((parts[0], end))
            return end
        if kind == "seq":
            for part in reversed(parts) if reverse else parts:
                begin = self.add(part, begin, reverse)
            return begin
        if kind == "any":
            end = self.state()
            for part in parts:
                self.empty[self.add(part, begin, reverse)].append(end)
            return end
        part, low, high = parts
        for _ in range(low):
            begin = self.add(part, begin, reverse)
        if high is None:
            loop = self.state()
            self.empty[begin].append(loop)
            self.empty[self.add(part, loop, reverse)].append(loop)
            return loop
        end = self.state()
        for _ in range(high - low):
            self.empty[begin].append(end)
            begin = self.add(part, begin, reverse)
        self.empty[begin].append(end)
        return end


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    """The pattern as a tree of ("set", bytes), ("seq", ...), ("any", ...) and ("repeat", part, low, high)."""
    at = 0

    def sign() -> str:
        nonlocal at
        c, at = pattern[at], at + 1
        if c == "\\":
            c, at = pattern[at], at + 1
            if c == "x":
                c, at = chr(int(pattern[at:at + 2], 16)), at + 2
            else:
                c = {"t": "\t", "n": "\n", "r": "\r"}.get(c, c)
        return c

    def one(chars: set[str]) -> tuple:
        if ignore_case:
            chars = {x for c in chars for x in (c.lower(), c.upper())}
        return "set", frozenset(map(ord, chars))

    def item() -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 3 if pattern.startswith("(?:", at) else 1
            tree = choice()
            at += 1
        elif pattern[at] == "[":
            at, chars = at + 1, set()
            while pattern[at] != "]":
                low = high = sign()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    high = sign()
                chars |= set(map(chr, range(ord(low), ord(high) + 1)))
            at += 1
            tree = one(chars)
        else:
            tree = one({sign()})
        while at < len(pattern) and pattern[at] in "?*+{":
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[pattern[at]]
            if pattern[at] == "{":
                end = pattern.index("}", at)
                first, comma, last = pattern[at + 1:end].partition(",")
                low, high = int(first), int(last) if last else None if comma else int(first)
                at = end
            at += 1
            tree = ("repeat", tree, low, high)
        return tree

    def choice() -> tuple:
        nonlocal at
        options = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
            else:
                options[-1].append(item())
        return ("any", *(("seq", *o) for o in options))

    return choice()


@dataclass
class Automaton:
    """Transitions as one flat list, ``next = moves[state + classes[byte]]``.

    States are offsets into the list; those from ``accepting`` on accept, and ``rules`` tells
    which patterns. State ``dead`` is never left.
    """

    classes: bytes
    moves: list[int]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int | None


def compile_patterns(trees: list[tuple], search: bool = False, reverse: bool = False) -> Automaton:
    """One automaton for all patterns, by subset construction and minimisation.

    With ``search`` a match may begin at any byte, otherwise only at the first; ``reverse``
    reads the bytes backwards.
    """
    nfa = _Nfa()
    begin = nfa.state()
    final = {}
    for k, tree in enumerate(trees):
        own = nfa.state()
        nfa.empty[begin].append(own)
        final[nfa.add(tree, own, reverse)] = k
    sets = list({s for moves in nfa.moves for s, _ in moves})
    signature = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    classes = bytes(kinds[s] for s in signature)
    sample = [classes.index(i) for i in range(len(kinds))]

    def closed(states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in nfa.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if nfa.moves[s] or s in final)

    first = closed([begin])
    known, table, todo = {first: 0}, [], [first]
    for states in todo:
        row = []
        for byte in sample:
            to = closed([t for s in states for on, t in nfa.moves[s] if byte in on])
            to = to | first if search else to
            if to not in known:
                known[to] = len(known)
                todo.append(to)
            row.append(known[to])
        table.append(row)
    moves = np.array(table)
    accepts = [tuple(sorted({final[s] for s in states if s in final})) for states in todo]

    # Split states by what they accept, then by where they lead, until nothing changes.
    group = np.unique(np.array([hash(a) for a in accepts]), return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    members = [int(np.flatnonzero(group == g)[0]) for g in range(group.max() + 1)]
    order = sorted(range(len(members)), key=lambda g: bool(accepts[members[g]]))
    width, place = len(kinds), {g: i for i, g in enumerate(order)}
    flat = [place[int(group[t])] * width for g in order for t in moves[members[g]]]
    rules = {i * width: accepts[members[g]] for i, g in enumerate(order) if accepts[members[g]]}
    dead = next((i * width for i, g in enumerate(order)
                 if i * width not in rules and set(flat[i * width:(i + 1) * width]) == {i * width}), None)
    return Automaton(classes, flat, place[int(group[0])] * width, min(rules, default=len(flat)), rules, dead)
