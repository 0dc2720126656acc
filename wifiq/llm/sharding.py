"""Sharding by balanced label propagation: linked rows share a shard, and all shards have equal row counts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.llm.numbering import running_total
from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize

SHARDS = 40


def _ones(rows: DataFrame, group: list[str], order: list[str], name: str, total: int) -> DataFrame:
    return running_total(rows, group, order, F.lit(1), name, total)


def propagate(members: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Move rows towards the shards of the rows they are linked with, under quotas.

    `members` has row_id and hub; rows of one hub are linked with one another.
    Rows start at a shard by hash.  In each round every hub names the shard
    that most of its members are in, and each row turns to the one its largest
    hub names.  Between two shards as many rows may move one way as the other;
    beyond that a shard takes no more than its free room.  Rounds end when the
    number of rows away from their hub's shard no longer falls.  Returns
    row_id, shard, and hub, the one that the row turned to last.
    """
    total = members.count()
    # A hub that no shard could hold becomes several.
    split = F.floor(F.col("_at") / max(capacity, 1))
    members = materialize(_ones(members, ["hub"], ["row_id"], "_at", total).select("row_id", F.xxhash64("hub", split).alias("hub")), "members")
    rows = materialize(members.select("row_id").distinct().withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")), "placed")
    away_before = None
    while True:
        counts = members.join(rows, "row_id").groupBy("hub", "shard").agg(F.count("*").alias("n"))
        rank = F.struct("n", F.xxhash64("hub", "shard"))
        wanted = counts.groupBy("hub").agg(F.max_by("shard", rank).alias("to"), F.max("n").alias("pull"))
        wish = members.join(wanted, "hub").groupBy("row_id").agg(F.max_by(F.struct("to", "hub"), F.struct("pull", "hub")).alias("wish"))
        moves = rows.join(wish, "row_id").select("row_id", "shard", "wish.*")
        moves = materialize(_ones(moves.where("shard <> to"), ["shard", "to"], ["hub", "row_id"], "turn", total), "moves")
        flows = {(r["shard"], r["to"]): r["n"] for r in moves.groupBy("shard", "to").agg(F.count("*").alias("n")).collect()}
        away = sum(flows.values())
        if away == 0 or away_before is not None and away >= away_before:
            return rows.join(wish, "row_id").select("row_id", "shard", "wish.hub")
        away_before = away
        sizes = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        quotas = _quotas(flows, sizes, capacity)
        allowed = F.create_map(*(F.lit(x) for (a, b), n in quotas.items() for x in (a * shards + b, n)))
        moved = moves.where(F.col("turn") < allowed[F.col("shard") * shards + F.col("to")]).select("row_id", "to")
        rows = materialize(rows.join(moved, "row_id", "left").select("row_id", F.coalesce("to", "shard").alias("shard")), "placed")


def _quotas(flows: dict[tuple[int, int], int], sizes: dict[int, int], capacity: int) -> dict[tuple[int, int], int]:
    """Rows that may move from one shard to another: as many as come back, and a share of the free room."""
    swapped = {(a, b): min(n, flows.get((b, a), 0)) for (a, b), n in flows.items()}
    left = {k: n - swapped[k] for k, n in flows.items()}
    arriving: dict[int, int] = {}
    for (_, b), n in left.items():
        arriving[b] = arriving.get(b, 0) + n
    room = {b: max(capacity - sizes.get(b, 0), 0) for b in arriving}
    return {(a, b): swapped[a, b] + (n if arriving[b] <= room[b] else n * room[b] // arriving[b]) for (a, b), n in left.items()}


def settle(rows: DataFrame, size: list[int], total: int) -> DataFrame:
    """Give every hub that is still in several shards one shard with room for all of it.

    `rows` has a distinct row_id, its hub and shard; `size` is what each shard
    holds.  Hubs that are together stay where they are.  If the others don't
    all fit beside them, or a shard holds too much, all hubs are dealt anew,
    the largest first.  Only a hub for which no shard has room left is cut.
    Returns row_id and shard.
    """
    counts = rows.groupBy("hub", "shard").agg(F.count("*").alias("n"))
    hubs = materialize(counts.groupBy("hub").agg(F.sum("n").alias("n"), F.first("shard").alias("home"), (F.count("*") == 1).alias("together")), "hubs")
    kept = {r["home"]: r["n"] for r in hubs.where("together").groupBy("home").agg(F.sum("n").alias("n")).collect()}
    room = [n - kept.get(s, 0) for s, n in enumerate(size)]
    loose = hubs.where("not together")
    runs, cut = _deal(_hubs_by_size(loose), room) if min(room) >= 0 else ({}, True)
    if cut:
        loose = hubs
        runs, _ = _deal(_hubs_by_size(loose), size)
    if not runs:
        return rows.select("row_id", "shard")
    table = [(n, list(accumulate(k for _, k in found)), [s for s, _ in found]) for n, found in runs.items()]
    places = rows.sparkSession.createDataFrame(table, "n long, ends array<long>, shards array<int>")
    turns = _ones(loose.select("hub", "n"), ["n"], ["hub"], "turn", total).join(F.broadcast(places), "n")
    moved = _ones(rows.join(loose.select("hub"), "hub", "left_semi").select("row_id", "hub"), ["hub"], ["row_id"], "_at", total).join(turns, "hub")
    moved = moved.withColumn("_place", F.col("turn") * F.col("n") + F.col("_at"))
    moved = moved.select("row_id", F.expr("element_at(shards, size(filter(ends, e -> e <= _place)) + 1)").alias("shard"))
    return rows.join(loose.select("hub"), "hub", "left_anti").select("row_id", "shard").union(moved)


def _hubs_by_size(hubs: DataFrame) -> dict[int, int]:
    return {r["n"]: r["hubs"] for r in hubs.groupBy("n").agg(F.count("*").alias("hubs")).collect()}


def _deal(hubs: dict[int, int], room: list[int]) -> tuple[dict[int, list[tuple[int, int]]], bool]:
    """For the hubs of each size in a row: which shard takes how many of their rows, in turn; and whether any hub is cut."""
    room, runs, cut = list(room), {}, False
    for n, count in sorted(hubs.items(), reverse=True):
        free = sum(r for r in room if r >= n)
        given = [min(r // n, count * r // free) if r >= n else 0 for r in room]
        room = [r - g * n for r, g in zip(room, given)]
        left = count - sum(given)
        while left and max(room) >= n:
            shard = room.index(max(room))
            given[shard] += 1
            room[shard] -= n
            left -= 1
        runs[n] = [(shard, g * n) for shard, g in enumerate(given) if g]
        for _ in range(left):
            cut, rest = True, n
            while rest:
                shard = room.index(max(room))
                part = min(rest, room[shard])
                if part < 1:
                    raise ValueError("more linked rows than the shards hold")
                runs[n].append((shard, part))
                room[shard] -= part
                rest -= part
    return runs, cut


def even_shards(rows: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of equal row counts (at most one apart) that keep linked rows together.

    `rows` has a distinct row_id and any other columns; `links` has row_id and
    hub.  Linked rows are placed by propagation and then settled, all others
    fill the shards up.  Adds `shard` (from 0) and `slot`, which numbers a shard's rows from 0
    without gaps.
    """
    total = rows.count()
    size = [total // shards + (s < total % shards) for s in range(shards)]
    linked = materialize(propagate(links.select("row_id", "hub"), shards, size[0]), "followed")
    placed = materialize(_ones(settle(linked, size, total), ["shard"], ["row_id"], "slot", total), "linked")
    taken = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    taken_list = [taken.get(s, 0) for s in range(shards)]
    room_before = [sum(size[:s]) - sum(taken_list[:s]) for s in range(shards)]

    rest = _ones(rows.select("row_id").join(placed, "row_id", "left_anti"), [], ["row_id"], "_at", total)
    shard = sum((F.when(F.col("_at") >= b, 1).otherwise(0) for b in room_before[1:]), F.lit(0))
    rest = rest.withColumn("shard", shard.cast("int"))
    rest = rest.select("row_id", "shard", (F.col("_at") - _pick(F.col("shard"), room_before) + _pick(F.col("shard"), taken_list)).alias("slot"))
    return rows.join(placed.select("row_id", "shard", "slot").union(rest), "row_id")


def _pick(index: Column, values: list[int]) -> Column:
    return F.element_at(F.lit(values).cast("array<long>"), index + 1)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards with equal row counts; equal texts are linked.

    Null and empty texts count as equal.  `size` is the text's UTF-8 bytes
    plus 16 for the row itself.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("hub")
    )
    docs = materialize(docs.withColumn("row_id", F.monotonically_increasing_id()), "rows")
    shared = docs.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub")
    placed = even_shards(docs.drop("hub"), docs.join(shared, "hub"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
