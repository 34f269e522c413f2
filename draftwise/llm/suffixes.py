"""Deep-shallow ordering of byte strings that share long prefixes.

Multikey quicksort orders the strings by their first few bytes. Groups that
are still equal there are ordered by a blind trie, which looks at one byte per
branching point on the way down and compares a single string in full.
"""

from __future__ import annotations

SHALLOW = 16


def common(a, b) -> int:
    """Length of the common prefix of two sequences, by bisection on slices."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _at(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


class BlindTrie:
    """Strings in order, with edges that keep only their first byte.

    A node is ``[depth, {byte: node or string number}]``: all strings below it
    agree on their first ``depth`` bytes. Equal strings share a leaf.
    """

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.root: list | int | None = None
        self.equal: dict[int, list[int]] = {}

    def add(self, number: int) -> None:
        text = self.texts[number]
        if self.root is None:
            self.root, self.equal[number] = number, [number]
            return
        node = self.root
        while not isinstance(node, int):  # any leaf below a missing branch will do
            node = node[1].get(_at(text, node[0])) if _at(text, node[0]) in node[1] else next(iter(node[1].values()))
        shared = common(text, self.texts[node])
        if shared == len(text) == len(self.texts[node]):
            self.equal[node].append(number)
            return
        self.equal[number] = [number]
        above, edge, below = None, None, self.root
        while not isinstance(below, int) and below[0] < shared:
            above, edge = below, _at(text, below[0])
            below = below[1][edge]
        if not isinstance(below, int) and below[0] == shared:
            below[1][_at(text, shared)] = number
            return
        split = [shared, {_at(self.texts[node], shared): below, _at(text, shared): number}]
        if above is None:
            self.root = split
        else:
            above[1][edge] = split

    def ordered(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, int):
                out += self.equal[node]
            elif node is not None:
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        return out


def order_strings(texts: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Numbers of ``texts`` in byte order."""
    out: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            trie = BlindTrie(texts)
            for number in group:
                trie.add(number)
            out += trie.ordered()
        else:
            pivot = _at(texts[group[len(group) // 2]], depth)
            less = [i for i in group if _at(texts[i], depth) < pivot]
            same = [i for i in group if _at(texts[i], depth) == pivot]
            more = [i for i in group if _at(texts[i], depth) > pivot]
            stack += [(more, depth), (same, depth + 1 if pivot >= 0 else shallow), (less, depth)]
    return out
