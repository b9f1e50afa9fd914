"""Repair the turn structure of conversations at the least cost, by Knuth's lightest derivations."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.joins import computed_once

VISIBLE = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"

#: What each edit of a turn costs.  A truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Where a repaired conversation may stand: at its start, or after a turn of this role.
START, SYSTEM, USER, ASSISTANT = "^sua"
#: Roles that may follow.  A whole conversation ends at the start or after the assistant.
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: Rerole and Insert give the only role that may follow, other than system.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)

#: Rows of a conversation that are repaired together; longer ones are joined from pieces.
PIECE_ROWS = 256

Weight = tuple[int, str]


def lightest_derivations(
    axioms: Iterable[tuple[Weight, Hashable]],
    deduce: Callable[[Weight, Hashable], Iterable[tuple[Weight, Hashable]]],
    goals: int,
    is_goal: Callable[[Hashable], bool],
) -> dict[Hashable, Weight]:
    """The least weight of each goal item, by Knuth's generalisation of Dijkstra's algorithm.

    ``deduce`` gives the items that follow from one popped with its weight and
    those popped before.  A weight is a cost and the edits made.  Both only grow
    along a deduction, and lighter premises never give a heavier conclusion, so
    an item is final when it is first popped, and the search ends at the last goal.
    """
    agenda = list(axioms)
    heapify(agenda)
    final, found = set(), {}
    while agenda and len(found) < goals:
        weight, item = heappop(agenda)
        if item in final:
            continue
        final.add(item)
        if is_goal(item):
            found[item] = weight
        for conclusion in deduce(weight, item):
            if conclusion[1] not in final:
                heappush(agenda, conclusion)
    return found


@lru_cache(1 << 16)
def piece_repairs(kinds: str) -> list[tuple[str, str, int, str]]:
    """Cheapest repairs of consecutive turns, from every state before them to every state after.

    ``kinds`` has a letter for each turn: its role's initial, a capital if the
    text is truncated, ``o`` or ``O`` for other roles, ``x`` if it must go.
    Returns ``(before, after, cost, audit)``; the audit lists Keep, Rerole,
    Delete and Insert by their initials, least in ASCII order among equals.
    """
    last = len(kinds)

    def deduce(weight: Weight, item: tuple[int, str]) -> Iterator[tuple[Weight, tuple[int, str]]]:
        (cost, audit), (place, state) = weight, item
        yield (cost + INSERT, audit + "I"), (place, NEXT[state])
        if place == last:
            return
        kind = kinds[place]
        yield (cost + DELETE, audit + "D"), (place + 1, state)
        if kind != "x":
            stays = cost + (TRUNCATED if kind.isupper() else 0)
            role = kind.lower()
            if role in FOLLOWS[state]:
                yield (stays + KEEP, audit + "K"), (place + 1, role)
            yield (stays + REROLE, audit + "R"), (place + 1, NEXT[state])

    repairs = []
    for before in FOLLOWS:
        found = lightest_derivations([((0, ""), (0, before))], deduce, len(FOLLOWS), lambda item: item[0] == last)
        repairs += [(before, after, *weight) for (_, after), weight in found.items()]
    return repairs


def joined_repairs(left: list, right: list) -> list[tuple[str, str, int, str]]:
    """Cheapest repairs of two neighbouring pieces: each follows from one repair of either."""
    onward: dict[str, list] = {}
    for before, after, cost, audit in right:
        onward.setdefault(before, []).append((after, cost, audit))

    def deduce(weight: Weight, item: tuple) -> Iterator[tuple[Weight, tuple]]:
        side, before, middle = item
        if side == "left":
            for after, cost, audit in onward.get(middle, ()):
                yield (weight[0] + cost, weight[1] + audit), ("both", before, after)

    axioms = [((cost, audit), ("left", before, after)) for before, after, cost, audit in left]
    found = lightest_derivations(axioms, deduce, len(FOLLOWS) ** 2, lambda item: item[0] == "both")
    return [(before, after, *weight) for (_, before, after), weight in found.items()]


def whole_repair(pieces: list[list[tuple[str, str, int, str]]]) -> Weight:
    """Cost and audit of the cheapest repair of a conversation, given those of its pieces in order."""
    while len(pieces) > 1:
        pairs = [joined_repairs(a, b) for a, b in zip(pieces[::2], pieces[1::2], strict=False)]
        pieces = pairs + pieces[2 * len(pairs) :]
    return min((cost, audit) for before, after, cost, audit in pieces[0] if before == START and after in COMPLETE)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number all rows in the order of their conversations and turns, and name each one's first fault.

    Adds ``row`` (rises along a conversation) and ``fault``: ``blank`` (no
    visible character), ``duplicate`` (role and text as in an earlier row),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``) or NULL.
    """
    key = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 200), F.xxhash64("text")]
    rows = conversations.select(
        "conv_id",
        "turn",
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        # Parts equal rows that no range could hold.
        F.monotonically_increasing_id().alias("copy"),
    )
    numbered = computed_once(
        rows.repartitionByRange(*key, "copy")
        .sortWithinPartitions(*key, "copy")
        .drop("copy")
        .withColumn("row", F.monotonically_increasing_id())
    )
    content = F.sha2(F.concat_ws("\n", "role", "text"), 256)
    first = numbered.groupBy("conv_id", content.alias("content")).agg(F.min("row").alias("row")).select("row")
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(SENTENCE_END), "truncated")
    )
    return (
        numbered.join(first.withColumn("is_first", F.lit(True)), "row", "left")
        .withColumn("fault", fault)
        .select("conv_id", "turn", "role", "text", "row", "fault")
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make every conversation read: system if any, then user and assistant in turn, ending with the assistant.

    ``conversations`` has ``conv_id, turn, role, text``.  Rows follow by
    ``turn``, NULL first, then by role and text.  NULL roles and texts count as
    a space, so a NULL text is blank; a NULL ``conv_id`` is a conversation of
    its own.  Repeated rows are duplicates.  Other columns are ignored.

    Blank and duplicate turns are deleted.  Others may be kept, given another
    role or deleted, and empty turns inserted; the cheapest edits win, and of
    equally cheap ones the first in ASCII order.

    Returns two tables.  The report has a row for each conversation: ``conv_id,
    gaps`` (turn numbers missing between the smallest and the largest),
    ``blank, duplicate, truncated`` (rows by first fault), ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``.  The repaired
    turns have ``conv_id, position, role, text``.

    Conversations are repaired in pieces of ``PIECE_ROWS`` rows at most, which
    are then joined, so a very long one is spread over many tasks.  Only its
    pieces' audits, some bytes a row, meet in one.
    """
    rows = computed_once(ordered_turns(conversations))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("o")
    kind = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    turn = F.struct("row", kind.alias("kind"), initial.alias("initial"))
    piece = F.floor(F.col("row") / PIECE_ROWS).alias("piece")
    pieces = rows.groupBy("conv_id", piece).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    repaired = computed_once(
        pieces.withColumn("kinds", F.array_join("turns.kind", ""))
        .mapInArrow(
            _with_repairs,
            f"conv_id {dict(conversations.dtypes)['conv_id']}, piece long,"
            " turns array<struct<row: long, kind: string, initial: string>>, kinds string,"
            " repairs array<struct<before: string, after: string, cost: long, audit: string>>",
        )
        .select("conv_id", F.struct("piece", "repairs", F.array_join("turns.initial", "").alias("initials"),
                                    F.col("turns.row").alias("rows")).alias("piece"))
    )
    whole = computed_once(
        repaired.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("piece.piece", "piece.repairs", "piece.initials"))).alias("pieces"))
        .select("conv_id", "pieces.piece", "pieces.repairs", F.col("pieces.initials").alias("initials"))
        .mapInArrow(
            _whole_repairs,
            f"conv_id {dict(conversations.dtypes)['conv_id']}, initials string, cost long, audit string,"
            " parts array<struct<piece: long, edits: string, before: long, odd: long>>",
        )
    )
    return _report(rows, whole), _repaired_turns(rows, repaired, whole)


def _with_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    )
    names = [field.name for field in kind.value_type]
    for batch in batches:
        repairs = [
            [dict(zip(names, repair, strict=True)) for repair in piece_repairs(kinds)]
            for kinds in batch.column("kinds").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(repairs, kind)], names=[*batch.schema.names, "repairs"]
        )


def _whole_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part_kind = pa.list_(
        pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("before", pa.int64()), ("odd", pa.int64())])
    )
    for batch in batches:
        initials, costs, audits, parts = [], [], [], []
        for i in range(len(batch)):
            names = batch.column("initials")[i].as_py()
            repairs = [[tuple(r.values()) for r in piece] for piece in batch.column("repairs")[i].as_py()]
            cost, audit = whole_repair(repairs)
            initials.append("".join(names))
            costs.append(cost)
            audits.append(audit)
            parts.append(_audit_parts(audit, batch.column("piece")[i].as_py(), [len(n) for n in names]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                pa.array(initials, pa.string()),
                pa.array(costs, pa.int64()),
                pa.array(audits, pa.string()),
                pa.array(parts, part_kind),
            ],
            names=["conv_id", "initials", "cost", "audit", "parts"],
        )


def _audit_parts(audit: str, pieces: list[int], sizes: list[int]) -> list[dict]:
    """Cut an audit into those of the pieces, with how many repaired turns come before each."""
    odd = (len(audit) - audit.count("D")) % 2
    parts, start, before = [], 0, 0
    for piece, size in zip(pieces, sizes, strict=True):
        end = start
        while size:
            size -= audit[end] != "I"
            end += 1
        if piece == pieces[-1]:
            end = len(audit)
        edits = audit[start:end]
        parts.append({"piece": piece, "edits": edits, "before": before, "odd": odd})
        start, before = end, before + len(edits) - edits.count("D")
    return parts


def _report(rows: DataFrame, whole: DataFrame) -> DataFrame:
    def faults(name: str):
        return F.count(F.when(F.col("fault") == name, 1)).alias(name)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), faults("blank"), faults("duplicate"), faults("truncated")
    )
    legal = sum((F.regexp_count("initials", F.lit(pair)) for pair in ("su", "ua", "au")), F.lit(0))
    illegal = (F.length("initials") - 1 - legal).cast("long").alias("illegal")
    return (
        counts.alias("c")
        .join(whole.alias("w"), F.col("c.conv_id").eqNullSafe(F.col("w.conv_id")))
        .select("c.*", illegal, "cost", "audit")
    )


def _repaired_turns(rows: DataFrame, repaired: DataFrame, whole: DataFrame) -> DataFrame:
    parts = whole.select("conv_id", F.inline("parts"))
    same = F.col("r.conv_id").eqNullSafe(F.col("p.conv_id")) & (F.col("r.piece.piece") == F.col("p.piece"))
    # Each row's edits are the insertions before it and its own; those at the end have no row.
    steps = F.regexp_extract_all("edits", F.lit("I*[KRD]|I+"), F.lit(0))
    edits = (
        parts.alias("p")
        .join(repaired.alias("r"), same)
        .select("p.conv_id", "before", "odd", "r.piece.rows", steps.alias("steps"))
        .select("conv_id", "before", "odd", "rows", "steps", F.posexplode("steps").alias("place", "step"))
        .select(
            "conv_id",
            "odd",
            "step",
            F.try_element_at("rows", F.col("place") + 1).alias("row"),
            (
                F.col("before")
                + F.length(F.regexp_replace(F.array_join(F.slice("steps", F.lit(1), F.col("place")), ""), "D", ""))
            ).alias("before"),
        )
    )
    letters = edits.select(
        "conv_id", "odd", "row", "before", F.posexplode(F.split("step", "")).alias("place", "edit")
    ).where("edit IN ('K', 'R', 'I')")
    position = F.col("before") + F.col("place")
    # A conversation of odd length starts with the system, and user and assistant take turns.
    role = F.when((position - F.col("odd")) % 2 == 0, "user").otherwise("assistant")
    kept = rows.select("row", "role", "text")
    own = F.col("edit") != "I"
    return (
        letters.withColumn("source", F.when(own, F.col("row")))
        .join(kept.withColumnRenamed("row", "source"), "source", "left")
        .select(
            "conv_id",
            position.cast("long").alias("position"),
            F.when(F.col("edit") == "K", F.col("role")).otherwise(role).alias("role"),
            F.when(own, F.col("text")).otherwise("").alias("text"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id, repaired_sha256``.

    A digest reads its lines in order, so a conversation streams through one
    task; the sort before it spills to disk, and the task holds one batch.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in done], id_type), pa.array([d for _, d in done], pa.string())],
                names=["conv_id", "repaired_sha256"],
            )

        done, id_type = [], None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield row()
            done = []
        if digest is not None:
            done.append((current, digest.hexdigest()))
            yield row()

    return (
        turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
    )
