"""Repairs the structure of conversations of any length: who speaks when, and what is missing.

Turns are ordered and judged by short keys; texts are moved once, when the repaired turns are put
together. A conversation is cut into runs of at most 1,024 turns. Each run is summed up on its own, the
states between runs are chosen from these sums, and then every run finds its own edits (see
``turns``), so only the final output of a very long conversation belongs to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martflow.llm import turns
from martflow.llm.ordering import stored_in_order
from martflow.session import new_work_dir
from martflow.sources import tables

#: ASCII white space; a text of nothing else is blank.
_SPACE = " \t\n\x0b\f\r"
_RUN_BITS = 10
_LEGAL = {"su", "ua", "au"}
#: Turns are ordered by these; the last two tell equal turns with different texts apart.
_ORDER = ["turn", "role", "head", "print"]
_ROLE_NAMES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}


def _keyed(conversations: DataFrame) -> DataFrame:
    """Rows with the columns that they are ordered by; a missing role or text is one blank."""
    role = F.coalesce("role", F.lit(" "))
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumns({
        "head": F.left("text", F.lit(64)),
        "print": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))})


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Every turn's place in order (``slot``) and first fault: blank, duplicate, truncated or NULL.

    Blank: no text but white space. Duplicate: same role and text as an earlier turn. Truncated: the
    text does not end with ``.``, ``!`` or ``?``. Turns are ordered by number, NULL first, then by role
    and text.
    """
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).alias("end")
    ordered = stored_in_order(_keyed(conversations).select("conv_id", *_ORDER, end), ["conv_id", *_ORDER])
    first = ordered.groupBy("conv_id", "print").agg(F.min("slot").alias("slot"))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return ordered.join(first.select("slot", F.lit(True).alias("new")), "slot", "left").select(
        "conv_id", "turn", "role", "slot", fault.alias("fault"))


def _runs(judged: DataFrame) -> DataFrame:
    """Runs of neighbouring turns: ``conv_id``, ``run`` (the first slot) and ``codes``."""
    role = F.coalesce(F.nullif(F.instr(F.lit(turns.ROLES[:3]), F.left("role", F.lit(1))), F.lit(0)),
                      F.lit(4))
    role = F.when(F.col("role") == "", 4).otherwise(role)
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), turns.CODES["deleted"])
            .when(F.col("fault") == "truncated", turns.CODES["truncated"]).otherwise(turns.CODES[""]))
    turn = F.struct("slot", F.substring(kind, role, F.lit(1)).alias("code"))
    return (judged.groupBy("conv_id", F.shiftright("slot", _RUN_BITS).alias("near"))
            .agg(F.min("slot").alias("run"), F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "run", F.array_join(F.col("turns.code"), "").alias("codes")))


def _packed(steps: turns.Steps) -> bytes:
    return np.array(steps, np.int64).tobytes()


@lru_cache(maxsize=10_000)
def _unpacked(packed: bytes) -> turns.Steps:
    return tuple(tuple(map(tuple, s)) for s in np.frombuffer(packed, np.int64).reshape(4, 4, 2).tolist())


def _with_states(runs: DataFrame) -> DataFrame:
    """``runs`` with the state before and after each on the best way through its conversation, the
    role class of the turn ``before`` and whether it is the ``last``."""
    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"run": rows["run"], "end": rows["codes"].str[-1],
                                "steps": [_packed(turns.run_steps(c)) for c in rows["codes"]]})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for packed, runs, ends in zip(rows["steps"], rows["run"], rows["end"], strict=True):
                states = [0, *turns.crossings([_unpacked(p) for p in packed], 0, turns.AT_END)]
                last = [False] * (len(runs) - 1) + [True]
                out += zip(runs, states[:-1], states[1:], ["", *ends[:-1]], last, strict=True)
            yield pd.DataFrame(out, columns=["run", "from", "to", "before", "last"])

    # A run of one conversation only is its own first and last: "conv_id" stays on this side.
    sums = runs.select("run", "codes").mapInPandas(sum_up, "run long, end string, steps binary")
    whole = (runs.select("conv_id", "run").join(sums, "run").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("run", "steps", "end"))).alias("all"))
             .select(F.col("all.run").alias("run"), F.col("all.steps").alias("steps"),
                     F.col("all.end").alias("end")))
    states = whole.mapInPandas(choose, "run long, from int, to int, before string, last boolean")
    return runs.join(states, "run")


def run_repairs(judged: DataFrame) -> DataFrame:
    """The cheapest edits of every run: ``conv_id``, ``run``, ``edits``, ``cost`` and ``illegal``, the
    number of neighbouring turns whose roles may not follow each other (see ``turns`` for edits)."""
    runs = tables.replace(_runs(judged), new_work_dir(judged.sparkSession, "runs"))
    plain = str.maketrans("".join(turns.CODES.values()), turns.ROLES * 3)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for codes, start, end, before, last in zip(
                    rows["codes"], rows["from"], rows["to"], rows["before"], rows["last"], strict=True):
                edits = turns.run_edits(codes, start, end)
                stays = sum(c.isupper() and e[-1] != "D" for c, e in zip(codes, edits, strict=True))
                edits = "".join(edits) + (turns.last_edits(end) if last else "")
                roles = (before + codes).translate(plain)
                done = turns.initials(edits)
                made.append((edits, done.count("D") * turns.DELETE + done.count("I") * turns.INSERT
                             + done.count("R") * turns.CHANGE + stays * turns.TRUNCATED,
                             sum(roles[i:i + 2] not in _LEGAL for i in range(len(roles) - 1))))
            yield pd.concat((rows[["run"]], pd.DataFrame(made, columns=["edits", "cost", "illegal"],
                                                         index=rows.index)), axis=1)

    solved = _with_states(runs).drop("conv_id").mapInPandas(
        solve, "run long, edits string, cost long, illegal long")
    return tables.replace(runs.select("conv_id", "run").join(solved, "run"),
                          new_work_dir(judged.sparkSession, "repairs"))


def conversation_report(judged: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), turns by fault, ``illegal`` neighbours, the
    ``cost`` of the repair and its ``audit``, one letter for each edit."""
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = judged.groupBy("conv_id", "turn").agg(*faults).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    edits = F.sort_array(F.collect_list(F.struct("run", "edits")))
    edited = repairs.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.translate(F.array_join(edits["edits"], ""), "uaUA", "IIRR").alias("audit"))
    return numbers.join(edited, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    Inserted turns have an empty text. Each conversation's turns lie together and in order in one
    partition; a conversation without a turn left has no row.
    """
    rows = _keyed(conversations).withColumns({"run": F.lit(-1).cast("long"), "edits": F.lit("")})
    plans = repairs.select("conv_id", "run", "edits")
    both = plans.unionByName(rows, allowMissingColumns=True).withColumn("is_turn", F.col("run") < 0)
    # Edits come before their turns, and both in the order in which the turns were judged.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "run", *_ORDER)
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, place long, " \
             "role string, text string, edit string"

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, edits, at, out = object(), 0, "", 0, []

        def take(role: str | None, text: str | None) -> None:
            """Applies the edits up to and with that of the next turn; at the end, the rest."""
            nonlocal place, at
            while at < len(edits):
                edit, at = edits[at], at + 1
                if edit != "D":
                    out.append((now, place, _ROLE_NAMES.get(edit, role), "" if edit in "ua" else text,
                                turns.initials(edit)))
                    place += 1
                if edit not in "ua":
                    return

        for batch in batches:
            for conv_id, role, text, plan, is_turn in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "role", "text", "edits", "is_turn")), strict=True):
                if conv_id != now:
                    take(None, None)
                    now, place, edits, at, parts = conv_id, 0, "", 0, []
                if is_turn:
                    edits, parts = edits or "".join(parts), []
                    take(role, text)
                else:
                    parts.append(plan)
            yield _batch(out, arrow)
            out.clear()
        take(None, None)
        yield _batch(out, arrow)

    arrow = _arrow_schema(schema)
    return ordered.select("conv_id", "role", "text", "edits", "is_turn").mapInArrow(put_together, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's turns, as lines ``role:text``.

    Pass what ``repaired_turns`` returned, unshuffled. Texts are read as a stream, none is kept.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"
    arrow = _arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    if state:
                        out.append((now, state.hexdigest()))
                    now, state = conv_id, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _batch(out, arrow)
        yield _batch([(now, state.hexdigest())] if state else [], arrow)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, schema)
