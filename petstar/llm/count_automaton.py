"""A sorted list of phrases with their counts, as a minimal acyclic automaton.

A state holds the count of the phrase that ends there and one arc for each next word. Phrases share the
states of their beginnings, and of their ends wherever the same words follow with the same counts.
States come before those that lead to them; the last one is where phrases begin.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Phrase = tuple[bytes, ...]
#: A state's count (0 if no phrase ends there), and its arcs: next words in order, with the state that each leads to.
State = tuple[int, tuple[tuple[bytes, int], ...]]


def build(phrases: Iterable[tuple[Phrase, int]]) -> list[State]:
    """The automaton of phrases that come in ascending order, each once."""
    states: list[State] = []
    known: dict[State, int] = {}
    counts, arcs, last = [0], [[]], ()

    def close(depth: int) -> None:
        """Finish the states of the last phrase beyond ``depth``: nothing can be added to them any more."""
        while len(counts) > depth + 1:
            state = counts.pop(), tuple(arcs.pop())
            at = known.setdefault(state, len(states))
            if at == len(states):
                states.append(state)
            arcs[-1].append((last[len(counts) - 1], at))

    for phrase, count in phrases:
        same = 0
        while same < min(len(last), len(phrase)) and last[same] == phrase[same]:
            same += 1
        close(same)
        last = phrase
        for _ in phrase[same:]:
            counts.append(0)
            arcs.append([])
        counts[-1] = count
    close(0)
    states.append((counts[0], tuple(arcs[0])))
    return states


def phrases(states: list[State]) -> Iterator[tuple[Phrase, int]]:
    """All phrases with their counts, in ascending order."""
    open_ = [((), len(states) - 1)]
    while open_:
        phrase, at = open_.pop()
        count, arcs = states[at]
        if count:
            yield phrase, count
        open_ += [((*phrase, word), to) for word, to in reversed(arcs)]


def union(automata: Iterable[list[State]], least: int = 1) -> list[State]:
    """One automaton of all phrases with the sums of their counts, without those under ``least``."""
    merged = groupby(heapq.merge(*map(phrases, automata)), itemgetter(0))
    summed = ((phrase, sum(count for _, count in same)) for phrase, same in merged)
    return build((phrase, count) for phrase, count in summed if count >= least)


def compose(asked: Iterable[Phrase], states: list[State]) -> Iterator[int]:
    """The count of each phrase asked for, 0 if unknown. Asking in ascending order walks shared beginnings once."""
    last, path, arcs = (), [len(states) - 1], {}
    for phrase in asked:
        same = 0
        while same < min(len(last), len(phrase), len(path) - 1) and last[same] == phrase[same]:
            same += 1
        del path[same + 1:]
        for word in phrase[same:]:
            here = path[-1]
            if here not in arcs:
                arcs[here] = dict(states[here][1])
            to = arcs[here].get(word)
            if to is None:
                break
            path.append(to)
        last = phrase
        yield states[path[-1]][0] if len(path) == len(phrase) + 1 else 0
