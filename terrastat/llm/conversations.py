"""Conversations brought back to the form that chat training expects.

A conversation should be empty, or pairs of a user's turn and an assistant's,
perhaps after one system turn.  A generalised LR parser finds the cheapest way
to edit one into that form.  Each action keeps, reroles or deletes a turn, or
inserts an empty one; all are tried, and the alternatives share a graph-structured
stack.  A complete pair is reduced at once, so the top state says all there is to
know about the rest of a stack.  Stacks with equal tops therefore merge, and the
one with the smaller (cost, audit) stays; the audit is its actions' initials.

Turns stream through sorted, and what all remaining stacks agree on is settled
and let go: a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from terrastat.llm.arrays import portions

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

START, SYSTEM, USER, PAIRS = range(4)
#: For each top state, the role initials it shifts and the state that follows; after a reply the pair is reduced.
SHIFTS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
#: The one role that an edit can give a turn there.
NEEDED = {START: "user", SYSTEM: "user", USER: "assistant", PAIRS: "user"}
#: A stack this much dearer than the cheapest never wins: two insertions bring that one to pairs or an open user turn,
#: and all that a fresh start can do besides is keep a system turn instead of deleting it.
HOPELESS = 2 * INSERT + DELETE
#: Turns that wait for all stacks to agree before agreement is looked for.
WAITING = 1000

Tops = tuple[tuple[int, int], ...]
Steps = tuple[tuple[int, str], ...]


def _insertions(tops: Tops) -> Iterator[tuple[int, int, int, str]]:
    """Every top, and what it becomes after one and two insertions; a third leads back to a dearer equal one."""
    for parent, (state, cost) in enumerate(tops):
        for added in range(3):
            yield parent, state, cost + added * INSERT, "I" * added
            state = SHIFTS[state][NEEDED[state][0]]


@lru_cache(maxsize=1 << 16)
def advance(tops: Tops, initial: str, must_go: bool, truncated: bool) -> tuple[int, Tops, Steps]:
    """All actions on one turn, from all tops ``(state, cost)``.

    Tops stand in the order of their audits, none of which begins another, so
    the order of two longer audits is that of their parents or, with the same
    parent, of their last steps.  Returns the least cost, the new tops with
    costs above it, and for each its parent and step.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for parent, state, cost, inserted in _insertions(tops):
        actions = [(state, cost + DELETE, "D")]
        if not must_go:
            cost += TRUNCATED * truncated
            actions.append((SHIFTS[state][NEEDED[state][0]], cost + REROLE, "R"))
            if initial in SHIFTS[state]:
                actions.append((SHIFTS[state][initial], cost, "K"))
        for after, total, action in actions:
            found = (total, parent, inserted + action)
            best[after] = min(best.get(after, found), found)
    least = min(cost for cost, _, _ in best.values())
    ordered = sorted(((s, f) for s, f in best.items() if f[0] <= least + HOPELESS), key=lambda item: item[1][1:])
    return least, tuple((state, cost - least) for state, (cost, _, _) in ordered), tuple(found[1:] for _, found in ordered)


class Repair:
    """One conversation, turn by turn in order.  ``emit(action, role, text)``
    gets every edit once it is certain, deleted turns included."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.emit = emit
        self.tops: Tops = ((START, 0),)
        self.cost = 0
        self.state = START
        self.waiting: list[tuple[str, str, Steps]] = []
        self.look_at = WAITING

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        least, self.tops, steps = advance(self.tops, role[:1], must_go, truncated)
        self.cost += least
        self.waiting.append((role, text, steps))
        if len(self.waiting) >= self.look_at:
            self._settle_common()

    def finish(self) -> int:
        """Settle what is left on the cheapest accepted stack and return its cost."""
        ends = [(cost, parent, added) for parent, state, cost, added in _insertions(self.tops) if state in (START, PAIRS)]
        cost, top, added = min(ends)
        self._settle(len(self.waiting), top)
        for _ in added:
            self._act("I", "", "")
        return self.cost + cost

    def _settle_common(self) -> None:
        alive = set(range(len(self.tops)))
        for place in range(len(self.waiting), 0, -1):
            if len(alive) == 1:
                self._settle(place, alive.pop())
                break
            alive = {self.waiting[place - 1][2][top][0] for top in alive}
        self.look_at = 2 * len(self.waiting) + WAITING

    def _settle(self, count: int, top: int) -> None:
        """Carry out the first ``count`` waiting steps of the stack that has ``top`` after them."""
        chosen = []
        for _, _, steps in reversed(self.waiting[:count]):
            top, step = steps[top]
            chosen.append(step)
        for (role, text, _), step in zip(self.waiting, reversed(chosen)):
            for action in step:
                self._act(action, role, text)
        del self.waiting[:count]

    def _act(self, action: str, role: str, text: str) -> None:
        if action in "RI":
            role = NEEDED[self.state]
        if action != "D":
            self.state = SHIFTS[self.state][role[0]]
        self.emit(action, role, "" if action == "I" else text)


class Conversation:
    """A conversation's faults as its turns pass, and its repair."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.repair = Repair(emit)
        self.seen: set[bytes] = set()
        self.turns: list[int] = []  # first and last
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and (not self.turns or turn != self.turns[1]):
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.distinct += 1
        said = text.rstrip(BLANKS)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        blank, duplicate = not said, key in self.seen
        self.seen.add(key)
        truncated = not blank and not duplicate and not said.endswith(SENTENCE_ENDS)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.add(role, text, blank or duplicate, truncated)

    def faults(self) -> dict[str, int]:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal}


def _ordered(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order (null
    turns first; turns of the same number by role and text)."""
    columns = ["conv_id", "turn", "role", "text"]
    return turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)


def _conversations(
    batches: Iterator[pa.RecordBatch], start: Callable[[object], Callable[[str, str, str], None]]
) -> Iterator[tuple[object, Conversation | None]]:
    """``(conv_id, conversation)`` at the end of each one, and ``(None, None)``
    after each portion of rows, when output may be handed on."""
    current: Conversation | None = None
    name = None
    for batch in batches:
        for portion in portions(iter([batch]), text=3):
            for conv_id, turn, role, text in zip(*[column.to_pylist() for column in portion.columns]):
                if current is None or conv_id != name:
                    if current is not None:
                        yield name, current
                    current, name = Conversation(start(conv_id)), conv_id
                current.add(turn, role or "", text or "")
            yield None, None
    if current is not None:
        yield name, current


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): its faults, the cost and audit of its repair, and the SHA-256 of
    the repaired ``role:text`` lines.

    Every turn has one fault at most, the first of: blank, duplicate (role and
    text said before), truncated (no sentence end).  Null roles and texts count
    as empty, null turns come first and make no gap, a null ``conv_id`` is a
    conversation of its own, and other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, audit, rows = hashlib.sha256(), [], []

        def start(conv_id: object) -> Callable[[str, str, str], None]:
            nonlocal digest, audit
            digest, audit, lines = hashlib.sha256(), [], []

            def emit(action: str, role: str, text: str) -> None:
                audit.append(action)
                if action != "D":
                    digest.update(("\n" * bool(lines) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    lines[:] = [True]

            return emit

        for conv_id, found in _conversations(batches, start):
            if found is not None:
                cost = found.repair.finish()
                rows.append({"conv_id": conv_id, **found.faults(), "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            elif rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = [(name, pa.int64()) for name in numbers] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    schema = pa.schema([("conv_id", pa.string() if kind == "string" else pa.int64()), *fields])
    return _ordered(turns).mapInArrow(report, f"conv_id {'string' if kind == 'string' else 'long'}, {REPORT}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations turn by turn: ``conv_id, turn, role, text``
    with turns numbered from 0, each with the ``action`` that made it (K kept,
    R reroled, I inserted).  Odd rows are read as in :func:`repair_reports`."""
    kind = "string" if turns.schema["conv_id"].dataType.simpleString() == "string" else "long"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def start(conv_id: object) -> Callable[[str, str, str], None]:
            places = count()

            def emit(action: str, role: str, text: str) -> None:
                if action != "D":
                    rows.append((conv_id, next(places), action, role, text))

            return emit

        for _, found in _conversations(batches, start):
            if found is not None:
                found.repair.finish()
            elif rows:
                yield to_batch(rows)
                rows.clear()
        if rows:
            yield to_batch(rows)

    types = [pa.string() if kind == "string" else pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["conv_id", "turn", "action", "role", "text"]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return _ordered(turns).mapInArrow(repair, f"conv_id {kind}, turn long, action string, role string, text string")
