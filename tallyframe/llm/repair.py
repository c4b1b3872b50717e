"""Repairing the turn structure of conversations with the fewest edits, by Hirschberg's method.

A conversation should be an optional system message, then pairs of user and assistant. Between
two messages it is in one of four states: nothing yet, after the system message, after a user,
after an assistant. Each message is a step between states with a price. To find the cheapest
edits, forward prices from the beginning and backward prices from the end meet in the middle;
the best crossing there splits the task in two. So no table of prices is kept.

Whole stretches of messages are steps between states too. Long conversations are cut into
stretches of bounded length, these into stretches of stretches, and each is solved in a task of
its own once the states at its ends are known.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import prepare
from tallyframe.sources.files import with_row_number

STATES = range(4)
USER, ASSISTANT = 2, 3
NEVER = 1 << 60
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What inserted messages cost at the end of a conversation, by the state they start from.
CLOSING = ("", "II", "I", "")
STRETCH = 1024


class Way(NamedTuple):
    """The cheapest way from one state to another; of ways from one state, a lower ``rank`` has the smaller edits."""

    price: int
    rank: int


Step = tuple[tuple[Way | None, ...], ...]


def _edits(kind: str, truncated: bool, before: int) -> dict[int, tuple[int, str]]:
    """For each state after a message: price and edits of the cheapest way there, the least of equals.

    Edits are letters: I inserts a message before, then K keeps, R gives another role or D deletes.
    """
    found: dict[int, tuple[int, str]] = {}
    state, inserted = before, ""
    while len(inserted) < 3:
        ways = [(state, DELETE, "D")]
        if kind != "-":
            extra = TRUNCATED * truncated
            ways.append((NEXT[state], REROLE + extra, "R"))
            if kind == "s" and state == 0:
                ways.append((1, extra, "K"))
            if kind in "ua" and ROLES[NEXT[state]][0] == kind:
                ways.append((NEXT[state], extra, "K"))
        for after, price, letter in ways:
            way = (price + INSERT * len(inserted), inserted + letter)
            found[after] = min(found.get(after, way), way)
        state, inserted = NEXT[state], inserted + "I"
    return found


# Every sort of message: the role's first letter, in upper case where the text is cut off;
# "x" for other roles, "-" for messages that have to go.
EDITS = {(kind.upper() if cut else kind): [_edits(kind, cut, state) for state in STATES] for kind in "suax-" for cut in (False, True)}


def _step(ways: list[dict[int, tuple[int, object]]]) -> Step:
    """Ranks the ways from each state by their edits."""
    ranked = [{after: rank for rank, after in enumerate(sorted(found, key=lambda after: found[after][1]))} for found in ways]
    return tuple(tuple(Way(found[after][0], ranks[after]) if after in found else None for after in STATES) for found, ranks in zip(ways, ranked))


MESSAGES = {kind: _step(ways) for kind, ways in EDITS.items()}


def forward(steps: list[Step], start: int) -> list[tuple[int, object] | None]:
    """Price and rank of the cheapest way from ``start`` to each state after all steps.

    Every message ends in a letter other than I, so no way's edits are the beginning of
    another's; two ways keep their order whatever follows, and ranks are enough to tell it.
    """
    reached: list = [None] * 4
    reached[start] = (0, 0)
    for step in steps:
        best: list = [None] * 4
        for before, so_far in enumerate(reached):
            if so_far is not None:
                for after, way in enumerate(step[before]):
                    if way is not None:
                        offer = (so_far[0] + way.price, so_far[1], way.rank)
                        if best[after] is None or offer < best[after]:
                            best[after] = offer
        order = sorted({offer[1:] for offer in best if offer})
        reached = [offer and (offer[0], order.index(offer[1:])) for offer in best]
    return reached


def backward(steps: list[Step], end: int) -> list[int]:
    """The price of the cheapest way from each state through all steps to ``end``."""
    left = [NEVER] * 4
    left[end] = 0
    for step in reversed(steps):
        left = [min([NEVER, *(way.price + rest for way, rest in zip(ways, left) if way is not None)]) for ways in step]
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states after each step of the cheapest way, the one with the least edits among equals."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    left = backward(steps[middle:], end)
    offers = [(way[0] + left[state], way[1], state) for state, way in enumerate(forward(steps[:middle], start)) if way]
    state = min(offers)[2]
    return crossings(steps[:middle], start, state) + crossings(steps[middle:], state, end)


def close(ways: list[tuple[int, object] | None]) -> int:
    """The state in which a conversation ends best, given the ways from its beginning."""
    return min((way[0] + INSERT * len(CLOSING[state]), way[1], state) for state, way in enumerate(ways) if way)[2]


@lru_cache(maxsize=1 << 12)
def _parse(text: str) -> Step:
    """A step from its text: the letter of a message, or the ways through a stretch."""
    if text in MESSAGES:
        return MESSAGES[text]
    numbers = [Way(*map(int, way.split(":"))) if way else None for way in text.split(",")]
    return tuple(tuple(numbers[4 * before : 4 * before + 4]) for before in STATES)


@lru_cache(maxsize=1 << 12)
def _through(steps: tuple[str, ...]) -> str:
    """The ways through a stretch as text."""
    parsed = [_parse(step) for step in steps]
    return ",".join(f"{way[0]}:{way[1]}" if way else "" for before in STATES for way in forward(parsed, before))


@lru_cache(maxsize=1 << 12)
def _cross(steps: tuple[str, ...], before: int, after: int | None) -> list[tuple[int, int]]:
    """The states before and after each step. The last step of a conversation ends below zero."""
    parsed = [_parse(step) for step in steps]
    last = after is None or after < 0
    states = crossings(parsed, before, close(forward(parsed, before)) if after is None else after % 4)
    return list(zip([before, *states], [*states[:-1], states[-1] - 4 * last]))


def _letters(step: str, before: int, after: int) -> list[tuple[str, str | None]]:
    """The edits of a message, each with the role that it gives."""
    found, state = [], before
    for letter in EDITS[step][before][after % 4][1] + (CLOSING[after % 4] if after < 0 else ""):
        state = NEXT[state] if letter in "IR" else after % 4
        found.append((letter, ROLES[state] if letter in "IR" else None))
    return found


def _solve(steps: DataFrame) -> DataFrame:
    """``conv_id, at, step, before, after`` for the steps (``conv_id, at, step``) of conversations.

    Steps are put into stretches by ``at``. Where a conversation has several, these are
    solved first, as steps of their own.
    """
    stretches = steps.groupBy("conv_id", F.floor(F.col("at") / STRETCH).alias("stretch")).agg(F.array_sort(F.collect_list(F.struct("at", "step"))).alias("steps")).checkpoint()
    long = stretches.groupBy("conv_id").count().where("count > 1").select("conv_id").checkpoint()
    whole = stretches.join(long, "conv_id", "left_anti").select("conv_id", "steps", F.lit(0).alias("before"), F.lit(None).cast("int").alias("after"))
    if not long.isEmpty():
        through = F.udf(lambda steps: _through(tuple(steps)), "string", useArrow=True)
        cut = stretches.join(long, "conv_id", "left_semi")
        known = _solve(cut.select("conv_id", F.col("stretch").alias("at"), through("steps.step").alias("step")))
        known = known.select("conv_id", F.col("at").alias("stretch"), "before", "after")
        whole = whole.union(cut.join(known, ["conv_id", "stretch"]).select("conv_id", "steps", "before", "after"))
    cross = F.udf(lambda steps, before, after: _cross(tuple(steps), before, after), "array<struct<before:int,after:int>>", useArrow=True)
    crossed = whole.select("conv_id", F.explode(F.arrays_zip("steps", cross("steps.step", "before", "after").alias("ends"))).alias("x"))
    return crossed.select("conv_id", "x.steps.*", "x.ends.*")


def repair(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of ``conv_id, turn, role, text`` a sound structure.

    Messages stand in the order of their turns, those without one first, equal ones by role and
    text. The first fault of each counts: ``blank`` without any character but white space,
    ``duplicate`` if role and text occurred before, ``truncated`` if the text ends in none of
    ``.!?``. Blank and duplicate messages are deleted.

    Returns one row per edit, in the order of ``at`` (the message, numbered through all
    conversations) and ``nth``: ``edit`` is K (keep), R (give another role), D (delete) or I
    (insert an empty message), ``new_role`` the role after it, null if deleted. ``turn``,
    ``role``, ``text`` and ``fault`` are those of the message, null for inserted ones but for an
    empty text. Of equally cheap edits those whose letters come first in the alphabet are
    chosen. Null roles and texts count as empty; messages without ``conv_id`` are left out.
    """
    prepare(messages.sparkSession)
    own = messages.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = with_row_number(own, "at", ["conv_id", "turn", "role", F.substring("text", 1, 100), F.xxhash64("text")])
    prints = [F.xxhash64("role", "text").alias("print"), F.xxhash64("text", "role").alias("other_print")]
    firsts = rows.groupBy("conv_id", *prints).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    white = r"[\x20\x09-\x0D]"
    seen = rows.select("at", "conv_id", F.substring("role", 1, 1).alias("letter"), F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("filled"), F.col("text").rlike(rf"[.!?]{white}*\z").alias("ended"))
    fault = F.when(~F.col("filled"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    kind = F.when(F.col("letter").isin("s", "u", "a"), F.col("letter")).otherwise("x")
    step = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    judged = seen.join(firsts, "at", "left").withColumn("fault", fault).select("conv_id", "at", "fault", step.alias("step")).checkpoint()
    letters = F.udf(_letters, "array<struct<edit:string,new_role:string>>", useArrow=True)
    edits = _solve(judged.select("conv_id", "at", "step")).select("at", letters("step", "before", "after").alias("edits"))
    every = rows.join(judged.select("at", "fault"), "at").join(edits, "at").select("*", F.posexplode("edits").alias("nth", "e"))
    own = F.col("e.edit") != "I"
    return every.select(
        "conv_id", "at", "nth", "e.edit", *[F.when(own, F.col(c)).alias(c) for c in ("turn", "role")], F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("fault")).alias("fault"), F.when(F.col("e.edit") == "K", F.col("role")).otherwise(F.col("e.new_role")).alias("new_role"),
    )


class _Account:
    """What is counted of one conversation while its edits pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.distinct = conv_id, None, 0
        self.faults, self.illegal, self.last = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        self.cost, self.audit, self.text, self.lines = 0, [], hashlib.sha256(), 0

    def add(self, edit: str, turn: int | None, role: str | None, text: str, fault: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None:
                self.distinct += self.turns is None or turn != self.turns[1]
                self.turns = (turn if self.turns is None else self.turns[0], turn)
            self.illegal += self.last is not None and self.last + role[:1] not in ("su", "ua", "au")
            self.last = role[:1]
            if fault:
                self.faults[fault] += 1
        if new_role is not None:
            self.text.update(f"{chr(10) * (self.lines > 0)}{new_role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, the price and letters of its edits, and a checksum.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal``
    neighbours whose roles can't follow each other. ``repaired_sha256`` is taken over the lines
    ``role:text`` of the repaired conversation. One without messages has zeros and empty texts.
    A checksum needs its text in order, so each conversation passes through one task, a message
    at a time.
    """
    names = ["edit", "turn", "role", "text", "fault", "new_role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account = None
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [name.split()[0] for name in REPORT.split(", ")])
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(batch.column(name).to_pylist() for name in ["conv_id", *names])):
                if account is None or account.conv_id != conv_id:
                    done += [account.row()] if account else []
                    account = _Account(conv_id)
                account.add(*edit)
            if done:
                yield pack(done)
        if account:
            yield pack([account.row()])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth").select("conv_id", *names)
    empty = dict(zip([name.split()[0] for name in REPORT.split(", ")][1:], _Account(None).row()[1:]))
    return conversations.where("conv_id is not null").select("conv_id").distinct().join(ordered.mapInArrow(run, REPORT), "conv_id", "left").fillna(empty)
