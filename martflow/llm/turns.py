"""The cheapest edits that put the turns of a conversation in order, found in linear space.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in
alternation. While it is read it is in one of four states: nothing yet, after a system turn, after a
user turn, after an assistant turn. Every turn of the damaged conversation is one step between states:
it is deleted, kept or given another role, after inserted turns where that helps.

Hirschberg's method finds the steps: costs from the front and costs from the back meet in the middle,
the best crossing state is fixed, and both halves are solved alone. A table of steps can stand for one
turn or for a whole run of them, so the same search first fixes the states between runs and then, in
each run, between turns.

Among equally cheap repairs the one whose edits, written as D (delete), I (insert), K (keep) and R (change
the role), come first in the alphabet is chosen. As every step ends with the edit of its turn, no
step sequence up to a turn is the start of another one, so ranks of such sequences suffice to compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

#: Costs of the edits, and what a truncated turn adds that stays.
DELETE, INSERT, CHANGE, TRUNCATED = 4, 3, 3, 3
#: Classes of roles by initial; other roles are the last one.
ROLES = "suax"
#: A turn's code is its role class, in capitals if it is truncated, or a digit if it must be deleted.
CODES = {"": ROLES, "truncated": ROLES.upper(), "deleted": "0123"}
_NEVER = 1 << 60
_STATES = range(4)
_NOTHING, _SYSTEM, _USER, _ASSISTANT = _STATES
#: The state after a turn that is inserted or changed, by the state before: the role that is due.
_DUE = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
#: Cost of turns to insert at the end, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Edits of a step: inserted turns (``u``, ``a``), then K (keep), D (delete), U or A (change the role).
_INITIALS = str.maketrans("uaUA", "IIRR")

Steps = tuple[tuple[tuple[int, int], ...], ...]
"""Cost and rank of the best way from each state (outer) to each state (inner)."""


def initials(edits: str) -> str:
    """Edits as the letters D, I, K and R."""
    return edits.translate(_INITIALS)


def _ways(code: str, state: int) -> list[tuple[int, int, str]]:
    """End state, cost and edits of all ways to take a turn in ``state``, with up to two inserts."""
    out, before, cost = [], "", 0
    kind = next(k for k, codes in CODES.items() if code in codes)
    role = CODES[kind].index(code)
    for _ in range(3):
        out.append((state, cost + DELETE, before + "D"))
        if kind != "deleted":
            stays = cost + (TRUNCATED if kind == "truncated" else 0)
            due = _DUE[state]
            if ROLES[role] == "s" and state == _NOTHING:
                out.append((_SYSTEM, stays, before + "K"))
            if ROLES[role] == " sua"[due]:
                out.append((due, stays, before + "K"))
            out.append((due, stays + CHANGE, before + " sUA"[due]))
        state = _DUE[state]
        before, cost = before + " sua"[state], cost + INSERT
    return out


@lru_cache(maxsize=None)
def _turn(code: str) -> tuple[Steps, dict[tuple[int, int], str]]:
    """The steps of one turn, and the edits of each."""
    best = {}
    for start in _STATES:
        for end, cost, edits in _ways(code, start):
            new = (cost, initials(edits), edits)
            best[start, end] = min(best.get((start, end), new), new)
    steps = []
    for start in _STATES:
        order = sorted(best[start, e][1] for e in _STATES if (start, e) in best)
        steps.append(tuple((best[start, e][0], order.index(best[start, e][1]))
                           if (start, e) in best else (_NEVER, 0) for e in _STATES))
    return tuple(steps), {k: v[2] for k, v in best.items()}


def _forward(front: Sequence[tuple[int, int]], steps: Steps) -> list[tuple[int, int]]:
    """Cost and rank of the best way to each state after ``steps``, from those before."""
    ways = [min((front[s][0] + steps[s][e][0], front[s][1], steps[s][e][1]) for s in _STATES)
            for e in _STATES]
    order = sorted({way[1:] for way in ways if way[0] < _NEVER})
    return [(way[0], order.index(way[1:])) if way[0] < _NEVER else (_NEVER, 0) for way in ways]


def _backward(steps: Steps, back: Sequence[int]) -> list[int]:
    return [min(steps[s][e][0] + back[e] for e in _STATES) for s in _STATES]


def _only(state: int) -> list[tuple[int, int]]:
    return [(0 if s == state else _NEVER, 0) for s in _STATES]


def crossings(steps: Sequence[Steps], start: int, end: Sequence[int]) -> list[int]:
    """The state after each of ``steps`` on the best way from ``start``; ``end`` holds the cost that
    follows each final state."""
    if not steps:
        return []
    middle = max(1, len(steps) // 2)
    front = _only(start)
    for step in steps[:middle]:
        front = _forward(front, step)
    back = list(end)
    for step in reversed(steps[middle:]):
        back = _backward(step, back)
    state = min(_STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
    if len(steps) == 1:
        return [state]
    fixed = [0 if s == state else _NEVER for s in _STATES]
    return crossings(steps[:middle], start, fixed) + crossings(steps[middle:], state, end)


@lru_cache(maxsize=10_000)
def run_steps(codes: str) -> Steps:
    """A run of turns as one table of steps."""
    out = []
    for start in _STATES:
        front = _only(start)
        for code in codes:
            front = _forward(front, _turn(code)[0])
        out.append(tuple(front))
    return tuple(out)


def cost(steps: Sequence[Steps]) -> int:
    """What the best repair of a whole conversation costs."""
    front = _only(_NOTHING)
    for step in steps:
        front = _forward(front, step)
    return min(front[s][0] + AT_END[s] for s in _STATES)


@lru_cache(maxsize=10_000)
def run_edits(codes: str, start: int, end: int) -> tuple[str, ...]:
    """The edits of every turn of a run, given the states before and after it."""
    fixed = [0 if s == end else _NEVER for s in _STATES]
    states = [start, *crossings([_turn(c)[0] for c in codes], start, fixed)]
    return tuple(_turn(c)[1][step] for c, step in zip(codes, pairwise(states), strict=True))


def last_edits(state: int) -> str:
    """The turns to insert at the end."""
    return ("", "ua", "a", "")[state]
