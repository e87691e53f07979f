"""Lightest derivations in a weighted hypergraph, by Knuth's agenda.

A deduction draws a conclusion from one or more premises. Items leave the agenda in the
order of their value, a pair (cost, letters), and are final then. That is right as long as
a conclusion never has a smaller value than a premise of it, and grows with each of them:
costs are added and letters appended, so both hold here.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from heapq import heapify, heappop, heappush
from typing import NamedTuple

Value = tuple[int, str]


class Deduction(NamedTuple):
    """``premises`` give ``conclusion`` at ``cost``; ``letter`` records the step.

    Letters of the premises are joined in their order. All premises but the first must be
    axioms without cost and letters.
    """

    premises: tuple[Hashable, ...]
    conclusion: Hashable
    cost: int
    letter: str


def lightest(axioms: Mapping[Hashable, Value], deductions: Iterable[Deduction],
             goals: Iterable[Hashable], margin: int = 0) -> dict[Hashable, Value]:
    """The final values of ``goals``; those that cannot be derived are left out.

    Stops once an item costs over ``margin`` more than the first goal reached, so dearer
    goals are left out as well.
    """
    uses, missing = defaultdict(list), {}
    for step in deductions:
        missing[step] = len(set(step.premises))
        for premise in set(step.premises):
            uses[premise].append(step)
    agenda = [(value, item) for item, value in axioms.items()]
    heapify(agenda)
    goals, final, limit = set(goals), {}, None
    while agenda:
        value, item = heappop(agenda)
        if limit is not None and value[0] > limit:
            break
        if item in final:
            continue
        final[item] = value
        if item in goals and limit is None:
            limit = value[0] + margin
        for step in uses[item]:
            missing[step] -= 1
            if not missing[step] and step.conclusion not in final:
                cost = sum(final[p][0] for p in step.premises) + step.cost
                letters = "".join(final[p][1] for p in step.premises) + step.letter
                heappush(agenda, ((cost, letters), step.conclusion))
    return {item: final[item] for item in goals if item in final}
