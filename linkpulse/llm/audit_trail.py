"""Cheapest edit scripts that give a conversation its role order, least in ASCII order among equals.

The order is an optional system turn, then pairs of a user and an assistant
turn; a conversation may also be empty.  A script names what happens to each
turn: ``K`` keeps it, ``R`` gives it the role that fits, ``D`` deletes it, and
``I`` inserts an empty turn.  Scripts grow letter by letter, so those that
begin alike share their nodes, and two scripts of equal cost are compared
without reading them: binary lifting finds the end of their common prefix.
"""

from __future__ import annotations

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
# What has been seen so far: nothing, a system turn, a user turn, a closed pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
BASE, MODULUS = 1_000_003, (1 << 61) - 1
NEXT = {EMPTY: USER, SYSTEM: USER, PAIR: USER, USER: PAIR}
ROLE = {USER: "user", PAIR: "assistant"}


def after_keep(state: int, initial: str) -> int | None:
    """The state after a turn with this role initial, or None where it does not fit."""
    if initial == "s" and state == EMPTY:
        return SYSTEM
    return NEXT[state] if initial == ("a" if state == USER else "u") else None


class Scripts:
    """Edit scripts as linked nodes.  Node 0 is the empty script."""

    def __init__(self, modulus: int = MODULUS):
        self.modulus = modulus
        self.letter, self.length, self.hash, self.up = [""], [0], [0], [[]]
        self.same: dict[int, int] = {}

    def extend(self, node: int, letter: str) -> int:
        """The script ``node`` with one more letter."""
        up = [node]  # the ancestors 1, 2, 4, ... letters back
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % self.modulus)
        self.up.append(up)
        return len(self.up) - 1

    def back(self, node: int, letters: int) -> int:
        """The script without its last ``letters``."""
        while letters:
            step = letters.bit_length() - 1
            node, letters = self.up[node][step], letters - (1 << step)
        return node

    def _root(self, node: int) -> int:
        while node in self.same:
            node = self.same[node]
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether two scripts of one length are the same; equal hashes are checked letter by letter, once."""
        if self.hash[a] != self.hash[b]:
            return False
        checked = []
        while (a := self._root(a)) != (b := self._root(b)):
            if self.letter[a] != self.letter[b]:
                return False
            checked.append((a, b))
            a, b = self.up[a][0], self.up[b][0]
        for one, other in checked:
            if self._root(one) != self._root(other):
                self.same[self._root(one)] = self._root(other)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether script ``a`` comes before script ``b`` in ASCII order."""
        shared = min(self.length[a], self.length[b])
        x, y = self.back(a, self.length[a] - shared), self.back(b, self.length[b] - shared)
        if self.equal(x, y):
            return self.length[a] < self.length[b]
        for step in reversed(range(shared.bit_length())):
            if step < len(self.up[x]) and not self.equal(self.up[x][step], self.up[y][step]):
                x, y = self.up[x][step], self.up[y][step]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


def cheapest_scripts(initials: list[str], faults: list[str], start: int = EMPTY,
                     modulus: int = MODULUS) -> dict[int, tuple[int, str]]:
    """Cost and script of the best way from state ``start`` to each state that the turns can reach.

    ``faults`` holds for each turn ``blank``, ``duplicate``, ``truncated`` or
    an empty text.  Scripts of equal cost for the same turns and states are
    never a prefix of one another, so the best start of a script can be chosen
    before its end is known.
    """
    scripts = Scripts(modulus)

    def offer(best: dict, state: int, cost: int, node: int, letter: str) -> None:
        held = best.get(state)
        if held is None or cost <= held[0]:
            made = scripts.extend(node, letter)
            if held is None or cost < held[0] or scripts.less(made, held[1]):
                best[state] = cost, made

    def insert(best: dict) -> dict:
        for state in (EMPTY, SYSTEM, PAIR, USER):
            if state in best:
                offer(best, NEXT[state], best[state][0] + INSERT_COST, best[state][1], "I")
        return best

    best = insert({start: (0, 0)})
    for initial, fault in zip(initials, faults):
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE_COST, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST * (fault == "truncated")
            if (kept := after_keep(state, initial)) is not None:
                offer(after, kept, cost, node, "K")
            offer(after, NEXT[state], cost + REROLE_COST, node, "R")
        best = insert(after)
    return {state: (cost, scripts.text(node)) for state, (cost, node) in best.items()}


def join_scripts(segments: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost, and start state and script of each segment, of the best way through consecutive segments.

    Each segment has, for each start state, what ``cheapest_scripts`` returns.
    """
    ways = {EMPTY: (0, "", [])}
    for segment in segments:
        after: dict[int, tuple] = {}
        for state, (cost, text, parts) in ways.items():
            for end, (more, script) in segment[state].items():
                way = cost + more, text + script, [*parts, (state, script)]
                if end not in after or way[:2] < after[end][:2]:
                    after[end] = way
        ways = after
    cost, _, parts = min(ways[end] for end in (EMPTY, PAIR) if end in ways)
    return cost, parts
