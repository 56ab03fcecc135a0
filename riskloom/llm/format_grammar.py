"""Probabilistic automata of string formats, inferred from examples.

The examples form a tree of their prefixes, with counts.  States are then merged
where the strings that go on from them look alike: the shares of each next
character, and of ending, must agree within a Hoeffding bound, all the way down.
What is left generalises the examples: runs become loops, fixed beginnings stay.
"""

from __future__ import annotations

import math

SIGNIFICANCE = 0.05


def kind_of(c: str) -> str:
    """Letters and digits as classes, so that formats show in few examples; other characters as they are."""
    if c.isdigit():
        return "0"
    if c.isalpha():
        return ("a" if c in "abcdef" else "g") if c.islower() else ("A" if c in "ABCDEF" else "G")
    return c


class FormatGrammar:
    """States hold how often a string came by and ended there, and by next character, the state and how often."""

    def __init__(self, examples: list[str], significance: float = SIGNIFICANCE):
        self.passed, self.ended, self.next = [0], [0], [{}]
        self.slack = math.sqrt(0.5 * math.log(2 / significance))
        for example in examples:
            at = 0
            self.passed[0] += 1
            for c in map(kind_of, example):
                if c not in self.next[at]:
                    self.next[at][c] = [len(self.next), 0]
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                arc = self.next[at][c]
                arc[1] += 1
                at = arc[0]
                self.passed[at] += 1
            self.ended[at] += 1
        self._merge_alike()

    def _differ(self, k1: int, n1: int, k2: int, n2: int) -> bool:
        return abs(k1 / n1 - k2 / n2) > self.slack * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n1, n2 = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n1, self.ended[b], n2):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                to_a, k1 = self.next[a].get(c, (None, 0))
                to_b, k2 = self.next[b].get(c, (None, 0))
                if self._differ(k1, n1, k2, n2):
                    return False
                if to_a is not None and to_b is not None:
                    pairs.append((to_a, to_b))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for c, (to, k) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][1] += k
                    pairs.append((self.next[a][c][0], to))
                else:
                    self.next[a][c] = [to, k]

    def _merge_alike(self) -> None:
        """Settle states from the start outwards: each joins a settled one that is alike, or is settled itself."""
        settled = [0]
        while True:
            known = set(settled)
            open_arcs = [(self.passed[arc[0]], s, c) for s in settled for c, arc in self.next[s].items() if arc[0] not in known]
            if not open_arcs:
                break
            _, state, c = max(open_arcs)
            arc = self.next[state][c]
            tree = arc[0]
            match = next((s for s in settled if self.alike(s, tree)), None)
            if match is None:
                settled.append(tree)
            else:
                arc[0] = match
                self._fold(match, tree)

    def log_likelihood(self, text: str, unseen: float = 1e-3) -> float:
        """Mean log probability of a string's characters and of its end."""
        at, total = 0, 0.0
        for c in map(kind_of, text):
            to, k = self.next[at].get(c, (at, 0))
            total += math.log(k / max(1, self.passed[at]) * (1 - unseen) + unseen / 10)
            at = to
        total += math.log(self.ended[at] / max(1, self.passed[at]) * (1 - unseen) + unseen / 10)
        return total / (len(text) + 1)
