"""A lexicon trie intersected with Levenshtein automata, as one table of states.

The automaton accepts every term and, for terms that are long enough, every
word at one edit from it. All words of a batch step through the table together.
"""

from __future__ import annotations

import numpy as np

#: Terms of at least so many bytes may have one letter wrong, missing or added.
FUZZY_BYTES = 6

#: Shorter terms have correct words one letter away. From so many bytes on, a
#: digit may stand in place of one of their letters or between them.
DIGIT_BYTES = 4
DIGITS = frozenset(b"0123456789")


class LexiconAutomaton:
    """State 0 is the dead state and 1 the start.

    ``value`` is a term's weight where a term ends, the weight with a minus sign
    where a misspelled one ends, and 0 in all other states.
    """

    def __init__(self, terms: dict[bytes, float]) -> None:
        children: list[dict[int, int]] = [{}]
        weight, long, short = [0.0], [0], [0]
        for term, value in terms.items():
            node = 0
            for i, byte in enumerate(term):
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    weight.append(0.0)
                    long.append(0)
                    short.append(0)
                node = children[node][byte]
                if len(term) >= FUZZY_BYTES:
                    long[node] = 1
                if len(term) >= DIGIT_BYTES:
                    short[node] = 1
            weight[node] = value
            long[0] |= len(term) >= FUZZY_BYTES
        size = [0] * len(children)
        for node, own in enumerate(children):
            for child in own.values():
                size[child] = size[node] + 1
        used = sorted({byte for own in children for byte in own} | DIGITS)
        #: Other bytes that no term has share the last column.
        self.column = np.full(256, len(used), np.int32)
        self.column[used] = np.arange(len(used))

        def step(state: frozenset[tuple[int, int]], byte: int | None) -> frozenset[tuple[int, int]]:
            out = set()
            for node, errors in state:
                if byte in children[node]:
                    out.add((children[node][byte], errors))
                if not errors:
                    if byte in DIGITS:  # errors are 2 where a digit is the error
                        out.update((n, 2) for n in [node, *children[node].values()])
                    out.add((node, 1))  # a letter too many
                    for child in children[node].values():
                        if long[child]:
                            out.add((child, 1))  # another letter
                            if byte in children[child]:
                                out.add((children[child][byte], 1))  # a letter missing before this one
            return frozenset((n, e) for n, e in out if not e or (
                (n, 0) not in out and (n == 0 or (long[n] if e == 1 else short[n]))))

        start = frozenset({(0, 0)})
        number, todo, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in todo:  # grows while it is read
            row = []
            for byte in [*used, None]:
                following = step(state, byte)
                if following not in number:
                    number[following] = len(todo)
                    todo.append(following)
                row.append(number[following])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.value = np.zeros(len(todo))
        for state, i in number.items():
            exact = [weight[n] for n, e in state if not e]
            near = [weight[n] for n, e in state if e and size[n] >= (FUZZY_BYTES if e == 1 else DIGIT_BYTES)]
            # A term whose last letter is missing.
            near += [weight[c] for n, e in state if not e for c in children[n].values() if size[c] >= FUZZY_BYTES]
            self.value[i] = max([0.0, *exact]) or -max([0.0, *near])

    def match(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words (byte ranges of ``text``) match, and what each match is worth."""
        state, at, alive = np.ones(len(starts), np.int32), starts.copy(), np.arange(len(starts))
        final = np.zeros(len(starts), np.int32)
        while alive.size:
            state = self.table[state, self.column[text[at]]]
            at = at + 1
            done = at == ends[alive]
            final[alive[done]] = state[done]
            going = ~done & (state > 0)
            alive, state, at = alive[going], state[going], at[going]
        worth = self.value[final]
        found = np.flatnonzero(worth)
        return found, worth[found]
