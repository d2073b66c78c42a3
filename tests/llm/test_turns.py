"""Cheapest repairs of short conversations against a search over all edits."""

import heapq
import itertools
import re

import pytest

from martflow.llm import turns

RIGHT = re.compile(r"(s?(ua)+)?")


def plain_repair(codes):
    """The cheapest edits, and of these the first in the alphabet, by trying all in that order."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(codes) and RIGHT.fullmatch(roles):
            return cost, edits
        if not re.fullmatch(r"s?(ua)*u?", roles) or len(edits) > 2 * len(codes) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role))
        if at < len(codes):
            code = codes[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if not code.isdigit():
                more = 3 if code.isupper() else 0
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 3, edits + "R", at + 1, roles + role))
    raise AssertionError


def repair(runs):
    steps = [turns.run_steps(r) for r in runs]
    states = [0, *turns.crossings(steps, 0, turns.AT_END)]
    edits = "".join(e for r, (a, b) in zip(runs, itertools.pairwise(states), strict=True)
                    for e in turns.run_edits(r, a, b)) + turns.last_edits(states[-1])
    return turns.cost(steps), edits


@pytest.mark.parametrize("length", range(5))
def test_repairs_equal_a_plain_search(length):
    codes = "".join(turns.CODES.values()) if length < 4 else "suaUA1"
    for conversation in itertools.product(codes, repeat=length):
        conversation = "".join(conversation)
        wanted = plain_repair(conversation)
        for cut in {length, length // 2}:
            runs = [r for r in (conversation[:cut], conversation[cut:]) if r]
            cost, edits = repair(runs)
            assert (cost, turns.initials(edits)) == wanted, conversation


def test_longer_conversations():
    for codes in ("suauauuaaUAx2ua", "aasuu1UAuas", "uuuuuuuu", "xxxxxxsua", "ssssua", "AUAUAUa"):
        for size in (1, 3, 20):
            cost, edits = repair([codes[i:i + size] for i in range(0, len(codes), size)])
            assert (cost, turns.initials(edits)) == plain_repair(codes)
