"""Repair the structure of conversations by the cheapest edits.

A repaired conversation has at most one system turn, at its start, and then user and assistant turns in
alternation, ending with the assistant. Blank and repeated turns must be deleted; others may be kept, given
another role or deleted, and empty turns may be inserted. The cheapest edits follow from costs
computed backwards over the turns, one for each state that the repaired part before may end in (Viterbi).

Long conversations are cut into chunks that are worked on in parallel. A chunk doesn't know the costs at its
end, so it starts from all cost vectors that can occur there. Vectors that differ by a constant
choose the same edits and are carried on as one, and after a few turns hardly any differ otherwise. Once all chunks are
done, the true vectors follow from one lookup a chunk, and edits are traced forwards from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import with_columns, worker_state

#: Turn numbers in a chunk.
CHUNK = 4096
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing yet, after the system, after a user, after an assistant. A new turn leads to ``NEXT`` with the role ``NEW``.
NEXT = (2, 2, 3, 2)
NEW = ("user", "user", "assistant", "user")
#: Costs of the insertions that end a conversation in each state.
FINAL = (0, 6, 3, 0)
#: A turn's letter by the initial of its role (system, user, assistant, others): sound, truncated, to be deleted.
SOUND, CUT, GONE = "suax", "SUAX", "0123"


def _kept(letter: str, state: int) -> int | None:
    """The state after keeping a turn, or None if its role can't stand there."""
    role = letter.lower()
    if role == "s":
        return 1 if state == 0 else None
    return NEXT[state] if role == NEW[state][0] else None


def step(letter: str, after: tuple) -> tuple[tuple, int]:
    """Costs before a turn from those after it, less their least, and that least."""
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        if letter not in GONE:
            own, kept = (TRUNCATED if letter in CUT else 0), _kept(letter, state)
            best = min(best, REROLE + own + after[NEXT[state]])
            if kept is not None:
                best = min(best, own + after[kept])
        costs.append(best)
    for _ in range(2):  # insertions before the turn
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least


def edits(letter: str, after: tuple, state: int) -> tuple[str, tuple, int, int]:
    """The least of the cheapest edits up to and with a turn: initials, roles, the new state and the cost.

    The roles are those of inserted turns, then that of the turn itself: None if it is deleted, "" if it keeps its own.
    """
    before, least = step(letter, after)
    initials, roles, cost = "", [], 0
    own = TRUNCATED if letter in CUT else 0
    while True:
        want = before[state] + least
        if DELETE + after[state] == want:
            return initials + "D", (*roles, None), state, cost + DELETE
        if INSERT + before[NEXT[state]] == before[state]:
            initials, cost = initials + "I", cost + INSERT
            roles.append(NEW[state])
            state = NEXT[state]
            continue
        kept = _kept(letter, state)
        if kept is not None and own + after[kept] == want:
            return initials + "K", (*roles, ""), kept, cost + own
        return initials + "R", (*roles, NEW[state]), NEXT[state], cost + REROLE + own


class _Memory(dict):
    """Results of a function by its arguments: few letters and vectors exist."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key: tuple):
        self[key] = found = self.function(*key)
        return found


def _tables() -> tuple[_Memory, _Memory, list[tuple]]:
    """Remembered steps and edits, and all vectors that can occur."""

    def make() -> tuple:
        steps, vectors = _Memory(step), [FINAL]
        for vector in vectors:
            for letter in SOUND + CUT + GONE:
                new = steps[letter, vector][0]
                if new not in vectors:
                    vectors.append(new)
        return steps, _Memory(edits), vectors

    return worker_state("conversation steps", make)


def through(letters: str) -> bytes:
    """For each vector that can follow the turns, the number of the one before them."""
    steps, _, vectors = _tables()
    numbers = {v: i for i, v in enumerate(vectors)}
    held = {v: [i] for i, v in enumerate(vectors)}  # vectors and where they started
    for letter in reversed(letters):
        moved: dict = {}
        for vector, starts in held.items():
            new = steps[letter, vector][0]
            moved[new] = moved[new] + starts if new in moved else starts
        held = moved
    found = bytearray(len(vectors))
    for vector, starts in held.items():
        for i in starts:
            found[i] = numbers[vector]
    return bytes(found)


def trace(letters: str, after: tuple, state: int) -> tuple[list[tuple], int]:
    """The edits of each turn, given the costs after the last and the state before the first; and the state at the end."""
    steps, chosen, _ = _tables()
    vectors = [after]
    for letter in reversed(letters):
        vectors.append(steps[letter, vectors[-1]][0])
    found = []
    for letter, vector in zip(letters, reversed(vectors[:-1])):
        found.append(chosen[letter, vector, state])
        state = found[-1][2]
    return found, state


#: The order of turns: those without a number first, then by number.
PLACE = ["known", "turn", "role", "digest"]


def _chunks(turns: DataFrame) -> DataFrame:
    """One row per chunk of a conversation: its turns in order, without their texts."""
    same = ["conv_id", "role", "digest"]
    # only messages that occur more than once in a conversation are joined back
    repeated = turns.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE[:2])).alias("first")).where("n > 1")
    equal = F.col("t.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("t.role") == F.col("r.role")) & (F.col("t.digest") == F.col("r.digest"))
    flagged = turns.drop("text").alias("t").join(repeated.alias("r"), equal, "left")
    later = F.coalesce(F.struct(*(F.col(f"t.{c}") for c in PLACE[:2])) > F.col("r.first"), F.lit(False))
    row = F.struct(*(F.col(f"t.{c}") for c in [*PLACE, "blank", "cut"]), later.alias("later"))
    return flagged.groupBy("t.conv_id", "t.chunk").agg(F.sort_array(F.collect_list(row)).alias("rows"))


def _summary(batch: pa.RecordBatch) -> list[pa.Array]:
    """Letters, faults and turn numbers of each chunk, and where each vector leads."""
    found = []
    for rows in batch.column("rows").to_pylist():
        letters, counts, last = [], [0, 0, 0], None
        for r in rows:
            own = (r["turn"], r["role"], r["digest"])
            place = "sua".find(r["role"][:1]) if r["role"] else -1
            if r["blank"] or r["later"] or own == last:
                counts[0 if r["blank"] else 1] += 1
                letters.append(GONE[place])
            else:
                counts[2] += r["cut"]
                letters.append((CUT if r["cut"] else SOUND)[place])
            last = own
        known = {r["turn"] for r in rows if r["known"]}
        letters = "".join(letters)
        found.append((letters, through(letters), [*counts, len(known)], min(known, default=None), max(known, default=None)))
    types = [pa.string(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
    return [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]


def _stream(conversations: DataFrame) -> DataFrame:
    """Each conversation's rows in the order in which ``_follow`` reads them: what each chunk does to cost
    vectors, last chunk first; then chunk by chunk its letters and its turns with their texts.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.regexp_extract(text, f"([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z", 1)
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 60))).alias("chunk"),
        F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"),
        (last == "").alias("blank"), (~last.isin(*".!?")).alias("cut"), text.alias("text"),
    )
    fields = "letters string, map binary, counts array<long>, low long, high long"
    chunks = with_columns(_chunks(turns), _summary, fields, drop=("rows",))
    none = {"map": "binary", "letters": "string", "counts": "array<long>", "low": "long", "high": "long"}
    empty = {"known": "boolean", "turn": "long", "role": "string", "digest": "string", "text": "string"}

    def null(kinds: dict) -> list[Column]:
        return [F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]

    phases = F.explode(F.array(
        F.struct(F.lit(0).alias("phase"), (-F.col("chunk")).alias("part")), F.struct(F.lit(1).alias("phase"), F.col("chunk").alias("part"))
    ))
    order = ["conv_id", "phase", "part", "sub", *PLACE]
    heads = chunks.withColumn("_p", phases).select("conv_id", "_p.phase", "_p.part", F.lit(0).alias("sub"), *none, *null(empty))
    texts = turns.select("conv_id", F.lit(1).alias("phase"), F.col("chunk").alias("part"), F.lit(1).alias("sub"), *null(none), *empty)
    return heads.unionByName(texts).repartition("conv_id").sortWithinPartitions(*order)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Events of each conversation in order: ("turn", role, text, edit), then ("end", conv_id, report)."""
    _, _, vectors = _tables()
    held, conv = False, None

    def close() -> Iterator[tuple]:
        cost = FINAL[state]
        end = state
        while FINAL[end]:
            yield "turn", conv, NEW[end], "", "I"
            audit.append("I")
            end = NEXT[end]
        gaps = high - low + 1 - counts[3] if high is not None else 0
        yield "end", conv, [*counts[:3], gaps, illegal, total + cost], "".join(audit)

    for batch in batches:
        for r in batch.to_pylist():
            if not held or r["conv_id"] != conv:
                if held:
                    yield from close()
                held, conv, state, total, illegal, audit = True, r["conv_id"], 0, 0, 0, []
                ends, vector, counts, low, high, before = [], 0, [0] * 4, None, None, ""
            if r["phase"] == 0:
                ends.append(vector)
                vector = r["map"][vector]
            elif r["sub"] == 0:
                chosen, state = trace(r["letters"], vectors[ends.pop()], state)
                total += sum(c[3] for c in chosen)
                audit.append("".join(c[0] for c in chosen))
                initials = before + r["letters"].translate(INITIALS)
                illegal += sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
                before, chosen = initials[-1:], iter(chosen)
                counts = [a + b for a, b in zip(counts, r["counts"])]
                if r["low"] is not None:
                    low, high = r["low"] if low is None else low, r["high"]
            else:
                initials, roles, _, _ = next(chosen)
                for role in roles[:-1]:
                    yield "turn", conv, role, "", "I"
                if roles[-1] is not None:
                    yield "turn", conv, roles[-1] or r["role"], r["text"], initials[-1]
    if held:
        yield from close()


INITIALS = str.maketrans(SOUND + CUT + GONE, "suax" * 3)
REPORT = "blank long, duplicate long, truncated long, gaps long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``gaps`` the missing turn numbers and ``illegal``
    the neighbours whose roles don't follow each other. ``audit`` holds the initials of the edits (Keep,
    Rerole, Delete, Insert), the least of equally cheap ones, and ``repaired_sha256`` the digest of the repaired turns, as
    ``role:text`` lines. Turns are read by number, those without one first, and by role and a digest of the text within
    a number. A null role or text counts as empty; rows with a null conv_id are one conversation.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, digest, lines = [], hashlib.sha256(), 0
        for event in _follow(batches):
            if event[0] == "turn":
                digest.update(("\n" if lines else "").encode() + f"{event[2]}:{event[3]}".encode())
                lines += 1
                continue
            made.append((event[1], *event[2], event[3], digest.hexdigest()))
            digest, lines = hashlib.sha256(), 0
            if len(made) >= 2000:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(made, columns=names), schema=schema)
                made = []
        if made:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(made, columns=names), schema=schema)

    names = ["conv_id", *(f.split()[0] for f in REPORT.split(", "))]
    own = pa.int64() if kind in ("bigint", "int") else pa.string()
    schema = pa.schema([("conv_id", own), *((n, pa.int64()) for n in names[1:7]), *((n, pa.string()) for n in names[7:])])
    return _stream(conversations).mapInArrow(run, f"conv_id {'long' if own == pa.int64() else 'string'}, {REPORT}")


def repaired(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``(conv_id, turn, role, text, edit)``, numbered from 0."""
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, rows = 0, []
        for event in _follow(frames):
            if event[0] == "end":
                turn = 0
                continue
            rows.append({"conv_id": event[1], "turn": turn, "role": event[2], "text": event[3], "edit": event[4]})
            turn += 1
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    own = pa.int64() if kind in ("bigint", "int") else pa.string()
    schema = pa.schema([("conv_id", own), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return _stream(conversations).mapInArrow(run, f"conv_id {'long' if own == pa.int64() else 'string'}, turn long, role string, text string, edit string")
