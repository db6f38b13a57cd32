"""Repairing the structure of conversations: an optional system turn, then user and assistant in
turn, with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caravan.llm.scratch import Scratch

PART = 512  # turns weighed together
SPACE = " \t\n\x0b\f\r"
DELETE, KEEP, REROLE, INSERT, TRUNCATED = 2, 0, 1, 5, 5  # costs; the last for what stays truncated
BLANK, AGAIN, CUT_OFF, SOUND = "bdt."

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = " DIKR"  # a letter's place is its digit; 0 pads the end
DIGIT = 3  # bits
SLOT = 2 * DIGIT  # an insertion before a turn, and what happens to the turn


def repair(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired conversations in parts of at most 512 turns, numbered in order by ``number``;
    nearly all have one.

    A part has ``faults``, a letter for each turn by ``turn`` (nulls first, then role and text):
    ``b`` blank, ``d`` role and text seen earlier, ``t`` doesn't end in ``.``, ``!`` or ``?``,
    else ``.``; ``illegal``, the neighbours whose roles may not follow each other; ``cost``;
    ``edits``, the letters of Keep, Rerole, Delete and Insert in order; and ``turns``, the roles and
    texts that result. Blank and repeated turns are always deleted. Of equally cheap repairs the one
    whose letters sort first is taken. A null role or text is one space; rows without an id belong to
    one conversation; an empty table gives none.

    Costs and letters form one large integer for each way through a part: the cost in the high
    digits, then two digits for each turn. The smallest sum of such weights is the repair. Parts are
    weighed separately, so that a conversation of any length spreads over many tasks, and only their
    weights meet, some twenty bytes a turn.
    """
    with Scratch(rows.sparkSession, "conversations") as scratch:
        turns = scratch.table(rows.select(
            F.col(id).alias("id"), F.col(turn).alias("turn"),
            *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n)
              for c, n in ((role, "role"), (text, "text"))])
            .groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies")))
        parts = scratch.table(_parts(_with_faults(turns)))
        chosen = _chosen(parts.select("id", "number", "initials", "weights"))
        chosen = chosen.withColumnRenamed("id", "_id").withColumnRenamed("number", "_number")
        joined = parts.join(chosen, F.col("id").eqNullSafe(F.col("_id"))
                            & (F.col("number") == F.col("_number")))
        return scratch.result(_edited(joined).withColumnRenamed("id", id))


def summary(parts: DataFrame, id: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: how many turns were ``blank``, ``duplicate`` and
    ``truncated``, the ``illegal`` neighbours, the repair's ``cost`` and edits (``audit``), and
    ``repaired_sha256``, the hash of its lines ``role:text``. The hash takes a conversation's parts in
    order, one at a time."""
    schema = StructType([parts.schema[id], *StructType.fromDDL(
        "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string").fields])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts, edits, lines, digest, last = None, None, [], 0, None, None

        def row() -> list[dict]:
            if counts is None:
                return []
            return [dict(zip(schema.fieldNames(), (
                own, *map(int, counts), "".join(edits), digest.hexdigest())))]

        for batch in batches:
            rows, last = [], batch
            for part in batch.to_pylist():
                if counts is None or part[id] != own:
                    rows += row()
                    own, counts, edits, lines, digest = part[id], np.zeros(5, int), [], 0, sha256()
                faults = part["faults"]
                counts += [*(faults.count(f) for f in (BLANK, AGAIN, CUT_OFF)),
                           part["illegal"], part["cost"]]
                edits.append(part["edits"])
                for turn in part["turns"]:
                    digest.update(f"{chr(10) * (lines > 0)}{turn['role']}:{turn['text']}".encode())
                    lines += 1
            yield pa.RecordBatch.from_pylist(rows, schema=kinds(batch))
        if last is not None:
            yield pa.RecordBatch.from_pylist(row(), schema=kinds(last))

    def kinds(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field(id), *((n, pa.int64()) for n in schema.fieldNames()[1:6]),
                          ("audit", pa.string()), ("repaired_sha256", pa.string())])

    return parts.repartition(id).sortWithinPartitions(id, "number").mapInArrow(sum_up, schema)


def _with_faults(turns: DataFrame) -> DataFrame:
    """The turns with the fault of their first copy; later turns with the same role and text are
    found by the first such turn, counted in the map tasks first."""
    words = F.rtrim(F.col("text"), F.lit(SPACE))
    turns = turns.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    first = (turns.groupBy("id", "role", "digest")
             .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("id").alias("_id"), F.col("role").alias("_role"),
                     F.col("digest").alias("_digest"), "first"))
    same = (F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role"))
            & (F.col("digest") == F.col("_digest")))
    return turns.join(first, same, "left").select(
        "id", "turn", "role", "text", "copies",
        F.when(words == "", BLANK).when(F.struct("turn") > F.col("first"), AGAIN)
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND).alias("fault"))


def _parts(turns: DataFrame) -> DataFrame:
    """The turns in order, several hundred a row, with the weights of all ways through them."""
    order = ["id", "turn", "role", "text"]
    schema = StructType([turns.schema["id"], *StructType.fromDDL(
        "number long, turns array<struct<role:string,text:string>>, initials string, "
        "faults string, weights array<binary>").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            copies = batch["copies"].to_numpy()
            row = np.repeat(np.arange(len(batch)), copies)
            later = np.append(False, np.diff(row) == 0)[:len(row)]
            fault = np.where(later & (batch["fault"].to_numpy(False)[row] != BLANK), AGAIN,
                             batch["fault"].to_numpy(False)[row])
            initial = np.array([r[:1] or " " for r in batch["role"].to_pylist()], object)[row]
            text = batch["text"].take(pa.array(row, mask=later))
            ids = batch["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()[row]
            cuts = [0]
            for edge in [*(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(row)]:
                cuts += [*range(cuts[-1] + PART, edge, PART), edge]
            spans = list(zip(cuts, cuts[1:]))
            turns = pa.StructArray.from_arrays([batch["role"].take(pa.array(row)), text],
                                               ["role", "text"])
            initials = ["".join(initial[a:b]) for a, b in spans]
            faults = ["".join(fault[a:b]) for a, b in spans]
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(row[cuts[:-1]])),
                pa.array(range(number, number + len(spans)), pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), turns),
                pa.array(initials, pa.string()), pa.array(faults, pa.string()),
                pa.array([weights(*part) for part in zip(initials, faults)],
                         pa.list_(pa.binary()))], names=schema.fieldNames())
            number += len(spans)

    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema)


def _moves(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """``(from, to, cost, digits)``: what may happen at a turn, an insertion before it included."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(4):
        for insertion, state in ((0, start), (LETTERS.index("I"), NEXT[start])):
            options = [(state, DELETE, "D")]
            if fault not in (BLANK, AGAIN):
                stays = TRUNCATED * (fault == CUT_OFF)
                options.append((NEXT[state], REROLE + stays, "R"))
                kept = {"u": USER, "a": ASSISTANT}.get(initial)
                if kept == NEXT[state] or (initial, state) == ("s", START):
                    options.append((kept or SYSTEM, KEEP + stays, "K"))
            for end, cost, letter in options:
                digit = LETTERS.index(letter)
                move = ((cost + INSERT, insertion << DIGIT | digit) if insertion
                        else (cost, digit << DIGIT))
                found[start, end] = min(move, found.get((start, end), move))
    return [(*ends, *move) for ends, move in found.items()]


MOVES = {(i, f): _moves(i, f) for i in "sua?" for f in (BLANK, AGAIN, CUT_OFF, SOUND)}


def weights(initials: str, faults: str) -> list[bytes | None]:
    """The smallest weight of a part for each of the 4 x 4 states before and after it."""
    top = SLOT * len(initials)
    found = []
    for start in range(4):
        best = {start: 0}
        for i, (initial, fault) in enumerate(zip(initials, faults)):
            place, further = top - SLOT * (i + 1), {}
            for before, after, cost, digits in MOVES[initial if initial in "sua" else "?", fault]:
                if before in best:
                    weight = best[before] + (cost << top) + (digits << place)
                    if after not in further or weight < further[after]:
                        further[after] = weight
            best = further
        found += [best[end].to_bytes(top // 8 + 9, "big") if end in best else None
                  for end in range(4)]
    return found


def _chosen(parts: DataFrame) -> DataFrame:
    """For each part the state before it, its edits and their cost in the whole's best repair."""
    schema = StructType([parts.schema["id"], *StructType.fromDDL(
        "number long, before int, edits string, cost long, illegal long").fields])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = [], None
        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                if held and part["id"] != own:
                    rows += best_way(held)
                    held = []
                own = part["id"]
                held.append(part)
            yield pa.RecordBatch.from_pylist(rows, schema=kinds(batch))
            last = batch
        if held:
            yield pa.RecordBatch.from_pylist(best_way(held), schema=kinds(last))

    def kinds(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("id"), ("number", pa.int64()), ("before", pa.int32()),
                          ("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])

    return parts.repartition("id").sortWithinPartitions("id", "number").mapInArrow(choose, schema)


def best_way(parts: list[dict]) -> list[dict]:
    """What the way of the smallest total weight does in each part of one conversation, last part
    first."""
    sizes = [SLOT * len(p["initials"]) for p in parts]
    top = rest = sum(sizes) + SLOT
    best, came = {START: 0}, []
    for part, size in zip(parts, sizes):
        rest -= size
        further = {}
        for way, weight in enumerate(part["weights"]):
            before, after = divmod(way, 4)
            if weight is None or before not in best:
                continue
            own = int.from_bytes(weight, "big")
            total = best[before] + (own >> size << top) + ((own & (1 << size) - 1) << rest)
            if after not in further or total < further[after][0]:
                further[after] = total, before, own
        came.append(further)
        best = {state: way[0] for state, way in further.items()}
    # What is still inserted at the end: an answer, or a question and an answer.
    i = LETTERS.index("I")
    closing = {START: (0, 0), ASSISTANT: (0, 0), USER: (INSERT, i << DIGIT),
               SYSTEM: (2 * INSERT, i << DIGIT | i)}
    state = min(best, key=lambda s: best[s] + (closing[s][0] << top) + closing[s][1])
    cost, digits = closing[state]
    size, out = SLOT, []
    edits = _letters(digits, SLOT)
    for part, size, further in zip(parts[::-1], sizes[::-1], came[::-1]):
        _, before, own = further[state]
        out.append({"id": part["id"], "number": part["number"], "before": before,
                    "edits": _letters(own & (1 << size) - 1, size) + edits,
                    "cost": (own >> size) + cost, "illegal": 0})
        state, edits, cost = before, "", 0
    last = ""
    for part, row in zip(parts, out[::-1]):
        roles = last + part["initials"]
        row["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        last = roles[-1]
    return out


def _letters(digits: int, size: int) -> str:
    places = range(size - DIGIT, -1, -DIGIT)
    return "".join(LETTERS[digits >> p & 7] for p in places if digits >> p & 7)


def _edited(parts: DataFrame) -> DataFrame:
    """The parts with their edits carried out."""
    schema = StructType([parts.schema["id"], *StructType.fromDDL(
        "number long, faults string, illegal long, cost long, edits string, "
        "turns array<struct<role:string,text:string>>").fields])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [edited(*part) for part in zip(
                batch["turns"].to_pylist(), batch["edits"].to_pylist(), batch["before"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in schema.fieldNames()[:-1]),
                 pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
                names=schema.fieldNames())

    return parts.mapInArrow(edit, schema)


def edited(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns after the edits, the first of which follows on ``state``."""
    out, left = [], iter(turns)
    for letter in edits:
        turn = {"role": None, "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        first = state == START and letter == "K" and turn["role"][:1] == "s"
        state = SYSTEM if first else NEXT[state]
        out.append(turn if letter == "K" else {"role": ROLES[state], "text": turn["text"]})
    return out
