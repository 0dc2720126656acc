"""Sharding: equal counts, gapless slots, and linked rows together."""

from __future__ import annotations

from collections import Counter, defaultdict

from wifiq.llm import numbering, sharding


def shards_of(spark, hubs: list[int | None], shards: int):
    rows = spark.createDataFrame([(i, i, "x") for i in range(len(hubs))], "row_id long, doc_id long, other string")
    links = spark.createDataFrame([(i, str(h)) for i, h in enumerate(hubs) if h is not None], "row_id long, hub string")
    found = sharding.even_shards(rows, links, shards).collect()
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r.slot)
    counts = [len(by_shard[s]) for s in range(shards)]
    assert sum(counts) == len(hubs) and max(counts) - min(counts) <= 1 and set(by_shard) <= set(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())
    return {r.row_id: r.shard for r in found}


def test_links_hold_and_counts_are_even(spark, monkeypatch):
    monkeypatch.setattr(numbering, "SLICE_ROWS", 100)
    hubs = [None] * 500 + [i // 3 for i in range(240)] + [1000] * 203
    shard = shards_of(spark, hubs, 10)
    spread = Counter(len({shard[i] for i in range(500 + 3 * k, 503 + 3 * k)}) for k in range(80))
    assert spread[1] >= 76
    assert len({shard[i] for i in range(740, 943)}) <= 6  # larger than two shards


def test_when_every_row_is_linked(spark):
    hubs = [i // 2 for i in range(400)]
    shard = shards_of(spark, hubs, 8)
    assert sum(shard[i] == shard[i + 1] for i in range(0, 400, 2)) == 200


def test_groups_up_to_a_whole_shard_stay_together(spark):
    hubs = [0] * 50 + [1] * 45 + [2] * 30 + [3] * 30 + [4 + i // 5 for i in range(195)] + [None] * 50
    shard = shards_of(spark, hubs, 8)
    spread = {h: len({shard[i] for i, other in enumerate(hubs) if other == h}) for h in set(hubs) - {None}}
    assert set(spread.values()) == {1}


def test_only_a_group_without_a_shard_for_it_is_cut():
    runs, cut = sharding._deal({6: 3, 2: 1}, [10, 10])
    assert cut and runs[6][:2] == [(0, 6), (1, 6)] and sum(k for _, k in runs[6]) == 18 and sum(k for _, k in runs[2]) == 2
    runs, cut = sharding._deal({7: 2, 3: 2}, [10, 10])
    assert not cut and sorted(runs[3]) == [(0, 3), (1, 3)]


def test_fewer_rows_than_shards_and_none(spark):
    shards_of(spark, [None, 1, 1], 8)
    rows = spark.createDataFrame([], "row_id long")
    assert sharding.even_shards(rows, spark.createDataFrame([], "row_id long, hub string"), 8).collect() == []
