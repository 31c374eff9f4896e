"""Repair the turns of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and
an assistant's turn.  Turns are kept (K), given another role (R), deleted (D) or inserted (I);
the cheapest edits are a shortest path through four states, found by the Viterbi algorithm.

A conversation may hold any share of all turns, so it is cut into chunks that tasks work on
in parallel.  Each chunk computes the costs of what follows from a guessed cost vector at its
end.  Where the next chunk's costs differ from the guess by more than a constant, the chunk
runs again; usually one such pass is enough, since costs soon forget where they began.  The
edits are then traced forward in the same way, each chunk from a guessed state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcraft.llm.storage import stored

WHITESPACE = " \t\n\v\f\r"
RETITLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: What a turn's role begins with, and its fault; blank and duplicate turns must go.
_OTHER, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND, _TRUNCATED, _DELETED = range(3)
#: States: nothing yet, after the system turn, after a user, after an assistant.
_START, _LED, _ASKED, _ANSWERED = range(4)
_AFTER_TURN = np.array([_ASKED, _ASKED, _ANSWERED, _ASKED])  # after the next user's or assistant's turn
_END = np.array([0, 2 * INSERT, INSERT, 0])
_FAR = 1 << 40
_K, _R, _D, _I = (ord(c) for c in "KRDI")


def _turn_costs() -> tuple[np.ndarray, np.ndarray]:
    """For each kind of turn and state the cost of keeping it; for each kind and pair of states the cheapest way."""
    keep = np.full((12, 4), _FAR)
    ways = np.full((12, 4, 4), _FAR)
    for kind in range(12):
        fault, role = divmod(kind, 4)
        extra = UNFINISHED * (fault == _TRUNCATED)
        for state in range(4):
            ways[kind, state, state] = DELETE
            if fault != _DELETED:
                after = _AFTER_TURN[state]
                ways[kind, state, after] = min(ways[kind, state, after], RETITLE + extra)
                if (role, state) == (_SYSTEM, _START):
                    keep[kind, state] = ways[kind, state, _LED] = extra
                elif role == {_ASKED: _USER, _ANSWERED: _ASSISTANT}[after]:
                    keep[kind, state] = ways[kind, state, after] = extra
    direct = ways.copy()
    for _ in range(2):  # turns may be inserted before
        ways = np.minimum(direct, INSERT + ways[:, _AFTER_TURN])
    return keep, ways


_KEEP, _WAYS = _turn_costs()


def _costs(kinds: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs from each turn on, by state, for chunks of turns ``at[i]`` to ``at[i + 1]`` with ``after[i]`` at their end.

    The result has a row for each turn, then one for the end of each chunk.
    """
    n, sizes = len(kinds), np.diff(at)
    costs = np.concatenate([np.zeros((n, 4), dtype=np.int64), after])
    order = np.argsort(-sizes)
    current = after[order].copy()
    for step in range(int(sizes.max(initial=0))):
        going = int(np.count_nonzero(sizes > step))  # the longest chunks come first
        turn = at[order[:going] + 1] - 1 - step
        current[:going] = (_WAYS[kinds[turn]] + current[:going, None, :]).min(axis=2)
        costs[turn] = current[:going]
    return costs


class _Trace:
    """The cheapest edits of chunks, of equally cheap ones the first by letter."""

    def __init__(self, kinds: np.ndarray, at: np.ndarray, after: np.ndarray, start: np.ndarray, last: np.ndarray):
        costs, sizes, n = _costs(kinds, at, after), np.diff(at), len(kinds)
        follows = np.arange(1, n + 1)
        follows[at[1:][sizes > 0] - 1] = n + np.flatnonzero(sizes > 0)
        self.inserted, self.edit = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.uint8)
        self.state = np.zeros(n, dtype=np.int64)  # before the turn and what is inserted before it
        state, order = start.copy(), np.argsort(-sizes)
        for step in range(int(sizes.max(initial=0))):
            chunk = order[:np.count_nonzero(sizes > step)]
            turn = at[chunk] + step
            self.state[turn] = state[chunk]
            open_ = np.arange(len(chunk))
            while len(open_):
                where, c = turn[open_], chunk[open_]
                s, here, there = state[c], costs[where], costs[follows[where]]
                pick = np.arange(len(c))
                total, next_ = here[pick, s], _AFTER_TURN[s]
                delete = DELETE + there[pick, s] == total
                insert = ~delete & (INSERT + here[pick, next_] == total)
                led = (kinds[where] % 4 == _SYSTEM) & (s == _START)
                kept_state = np.where(led, _LED, next_)
                keep = ~delete & ~insert & (_KEEP[kinds[where], s] + there[pick, kept_state] == total)
                self.edit[where] = np.select([delete, insert, keep], [_D, _I, _K], _R)
                self.inserted[where] += insert
                state[c] = np.select([delete, keep], [s, kept_state], next_)
                open_ = open_[insert]
        self.end = state
        self.trailing = np.where(last, _END[state] // INSERT, 0)
        self.at, self.sizes, self.kinds = at, sizes, kinds

    def edits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each chunk's edits; and of each edit the letter, the turn's row (-1 if inserted) and new role (0 if kept)."""
        slots = np.arange(len(self.at) - 1)
        turns = np.concatenate([self.inserted + 1, self.trailing])
        chunk = np.concatenate([np.repeat(slots, self.sizes), slots])
        order = np.argsort(chunk, kind="stable")  # what follows the last turn comes last
        sizes = turns[order]
        first = np.cumsum(sizes) - sizes
        slot = np.repeat(np.arange(len(order)), sizes)
        nth = np.arange(len(slot)) - first[slot]
        source = order[slot]
        turn = np.minimum(source, max(len(rows) - 1, 0))
        own = (source < len(rows)) & (nth == sizes[slot] - 1)
        letters = np.where(own, self.edit[turn], _I) if len(rows) else np.full(len(slot), _I)
        begin = np.concatenate([self.state, self.end])[source]
        state = np.where(nth % 2 == 0, begin, _AFTER_TURN[begin])  # after an even number of insertions it is as good as the first
        role = np.where(np.isin(letters, (_I, _R)), np.where(_AFTER_TURN[state] == _ASKED, _USER, _ASSISTANT), 0)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(chunk, weights=turns, minlength=len(slots)).astype(np.int64))])
        return bounds, letters.astype(np.uint8), np.where(own, rows[turn] if len(rows) else -1, -1), role


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation in a batch of ordered turns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, missing = batch["conv_id"].fill_null(0).to_numpy(), batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]))
        at = np.append(begins, batch.num_rows)
        kinds = batch["kind"].to_numpy().astype(np.uint8)
        role = kinds % 4
        legal = np.isin(role[:-1] * 4 + role[1:], (_SYSTEM * 4 + _USER, _USER * 4 + _ASSISTANT, _ASSISTANT * 4 + _USER))
        wrong = np.concatenate([[0], np.cumsum(~legal)])
        first = pa.array(begins)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(first), batch["spot"].take(first), pa.array([kinds[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
             pa.ListArray.from_arrays(pa.array(at, pa.int32()), batch["row"]), pa.array(wrong[at[1:] - 1] - wrong[begins]),
             pa.array(role[begins].astype(np.int64)), pa.array(role[at[1:] - 1].astype(np.int64))],
            ["conv_id", "spot", "kinds", "rows", "illegal", "first_role", "last_role"])


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(k, dtype=np.uint8) for k in batch["kinds"].to_pylist()]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    values = values.reshape(len(values), -1).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _costs_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            kinds, at = _unpacked(batch)
            costs = _costs(kinds, at, _vectors(batch["given"]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["spot"], batch["given"], _lists(costs[at[:-1]])], ["conv_id", "spot", "given", "found"])


def _traced(batch: pa.RecordBatch) -> _Trace:
    kinds, at = _unpacked(batch)
    return _Trace(kinds, at, _vectors(batch["after"]), _vectors(batch["given"])[:, 0], batch["last"].to_numpy(zero_copy_only=False))


def _states_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["spot"], batch["given"], _lists(_traced(batch).end)], ["conv_id", "spot", "given", "found"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bounds, letters, rows, roles = _traced(batch).edits(batch["rows"].flatten().to_numpy())
            text, offsets = letters.tobytes().decode(), pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["spot"], pa.array([text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]),
                 pa.ListArray.from_arrays(offsets, pa.array(rows)), pa.ListArray.from_arrays(offsets, pa.array(roles.astype(np.int64)))],
                ["conv_id", "spot", "audit", "rows", "roles"])


def _until_settled(chunks: DataFrame, guess: Column, run: Callable, neighbour: Column, same: str) -> DataFrame:
    """Run all chunks from a guess, then again those whose neighbour's result is not the ``same`` as what they were given."""
    results = "conv_id long, spot long, given array<long>, found array<long>"
    state = stored(chunks.withColumn("given", guess).mapInArrow(run, results), "chunk-pass")
    while True:
        checked = state.withColumn("actual", neighbour).withColumn("settled", F.expr(same))
        again = checked.where("NOT settled").select("spot", F.col("actual").alias("given"))
        if again.isEmpty():
            return state
        rerun = chunks.join(again, "spot").mapInArrow(run, results)
        state = stored(checked.where("settled").select(state.columns).unionByName(rerun), "chunk-pass")


def _numbers(values: np.ndarray | list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _with_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first ``fault`` of each turn, null if it has none; and the numbered turns with their texts."""
    rows = stored(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                               F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row")), "turns")
    end = F.substring(F.rtrim("text", F.lit(WHITESPACE)), -1, 1)
    marked = rows.select("*", F.sha2("text", 256).alias("digest"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("unfinished"))
    first = (marked.where("NOT blank").groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"))
             .select(F.col("first.row").alias("row"), F.lit(True).alias("first")))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("unfinished"), "truncated")
    return marked.join(first, "row", "left").select("row", "conv_id", "turn", "role", F.substring("text", 1, 100).alias("head"), "digest", fault.alias("fault")), rows


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``line`` column joined by newlines; conversations follow each other."""
    current, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if current != (conversation,):
                if current:
                    yield result()
                current, digest = (conversation,), sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if current:
        yield result()


class Repair:
    """The cheapest repair of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    A turn is blank without a visible character, a duplicate if its role and text occurred before in
    the conversation, and truncated unless it ends in ``.``, ``!`` or ``?``.  Blank and duplicate turns
    are deleted; a truncated one that stays costs as much as an insertion.

    Turns are ordered by number, nulls first; those of one number by role, the first 100 characters
    and a digest of the text.  A null role or text counts as a space; rows with a null ``conv_id`` are
    one conversation; further columns are ignored.
    """

    def __init__(self, turns: DataFrame):
        marked, self._rows = _with_faults(turns)
        self.turns = stored(marked, "marked-turns")
        role = F.expr(f"CASE substring(role, 1, 1) WHEN 's' THEN {_SYSTEM} WHEN 'u' THEN {_USER} WHEN 'a' THEN {_ASSISTANT} ELSE {_OTHER} END")
        fault = F.when(F.col("fault").isNull(), _SOUND).when(F.col("fault") == "truncated", _TRUNCATED).otherwise(_DELETED)
        order = ["conv_id", "turn", "role", "head", "digest", "row"]
        ordered = self.turns.withColumn("kind", role + 4 * fault).repartitionByRange(*order).sortWithinPartitions(*order)
        self._chunks = stored(
            ordered.select("conv_id", "kind", "row", F.monotonically_increasing_id().alias("spot"))
            .mapInArrow(_chunk, "conv_id long, spot long, kinds binary, rows array<long>, illegal long, first_role long, last_role long"), "turn-chunks")

        places = Window.partitionBy("conv_id").orderBy("spot")
        same_costs = " AND ".join(f"actual[{k}] - given[{k}] = actual[0] - given[0]" for k in range(1, 4))
        costs = _until_settled(self._chunks, _numbers(_END), _costs_before, F.coalesce(F.lead("found").over(places), _numbers(_END)), same_costs)
        ends = costs.select("spot", F.col("given").alias("after"), F.lead("spot").over(places).isNull().alias("last"))
        ready = stored(self._chunks.join(ends, "spot"), "turn-costs")
        starts = _until_settled(ready, _numbers([_ANSWERED]), _states_after, F.coalesce(F.lag("found").over(places), _numbers([_START])), "actual = given")
        self._edits = stored(ready.join(starts.select("spot", "given"), "spot")
                             .mapInArrow(_edits, "conv_id long, spot long, audit string, rows array<long>, roles array<long>"), "turn-edits")

    def edits(self) -> DataFrame:
        """``conv_id``, ``spot`` and ``place`` (the order), ``edit``, ``role`` and ``text`` after it; deleted turns keep theirs."""
        entries = F.posexplode(F.arrays_zip("rows", "roles"))
        edits = (self._edits.select("conv_id", "spot", "audit", entries.alias("place", "entry"))
                 .select("conv_id", "spot", "place", F.expr("substring(audit, place + 1, 1)").alias("edit"), "entry.rows", "entry.roles"))
        role = F.when(F.col("roles") == _USER, "user").when(F.col("roles") == _ASSISTANT, "assistant").otherwise(F.col("role"))
        return (edits.join(self._rows.select(F.col("row").alias("rows"), "role", "text"), "rows", "left")
                .select("conv_id", "spot", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))

    def conversations(self) -> DataFrame:
        """``conv_id, turns``: the repaired conversations, for those that fit into a row."""
        turn = F.struct("spot", "place", "role", "text")
        kept = self.edits().where("edit <> 'D'").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        return kept.select("conv_id", F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Faults and edits of each conversation, also of those in ``conversations`` (``conv_id``) that have no turn.

        ``gaps`` counts missing turn numbers, ``illegal`` successive roles that may not follow each other before the
        repair; ``audit`` has a letter for each edit, and ``repaired_sha256`` is that of the repaired turns as lines
        ``role:text``.
        """
        def count(fault: str) -> Column:
            return F.count_if(F.col("fault") == fault).alias(fault)

        turns = self.turns.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
        before = F.lag("last_role").over(Window.partitionBy("conv_id").orderBy("spot"))
        legal = F.concat_ws(",", before, "first_role").isin(f"{_SYSTEM},{_USER}", f"{_USER},{_ASSISTANT}", f"{_ASSISTANT},{_USER}")
        illegal = (self._chunks.select("conv_id", "spot", "first_role", "last_role", "illegal")
                   .withColumn("illegal", F.col("illegal") + (before.isNotNull() & ~legal).cast("long"))
                   .groupBy("conv_id").agg(F.sum("illegal").alias("illegal")))
        unfinished = self.turns.where("fault = 'truncated'").select(F.col("row").alias("rows"))
        entries = self._edits.select("conv_id", F.posexplode("rows").alias("place", "rows"), "audit").where("rows >= 0 AND substring(audit, place + 1, 1) <> 'D'")
        extra = entries.join(unfinished, "rows").groupBy("conv_id").agg((UNFINISHED * F.count("*")).alias("extra"))
        letters = sum(price * F.length(F.regexp_replace("audit", f"[^{letter}]", F.lit(""))) for letter, price in (("R", RETITLE), ("D", DELETE), ("I", INSERT)))
        audits = (self._edits.groupBy("conv_id").agg(F.sum(letters).alias("priced"), F.array_sort(F.collect_list(F.struct("spot", "audit"))).alias("parts"))
                  .select("conv_id", "priced", F.array_join("parts.audit", "").alias("audit")))
        lines = (self.edits().where("edit <> 'D'").select("conv_id", "spot", "place", F.concat("role", F.lit(":"), "text").alias("line"))
                 .repartition("conv_id").sortWithinPartitions("conv_id", "spot", "place").select("conv_id", "line")
                 .mapInArrow(_hash_lines, "conv_id long, repaired_sha256 string"))
        out = (turns if conversations is None else
               conversations.select(F.col("conv_id").cast("long")).unionByName(turns.select("conv_id")).distinct())
        for part in (turns, illegal, audits, extra, lines):
            if part is not out:
                part = part.withColumnRenamed("conv_id", "own")
                out = out.join(part, out["conv_id"].eqNullSafe(part["own"]), "left").drop("own")

        def number(name: str) -> Column:
            return F.coalesce(name, F.lit(0)).cast("long")

        return out.select("conv_id", *[number(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")],
                          (number("priced") + number("extra")).alias("cost"), F.coalesce("audit", F.lit("")).alias("audit"),
                          F.coalesce("repaired_sha256", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256"))
