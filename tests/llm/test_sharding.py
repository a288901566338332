import zlib
from collections import defaultdict

import pytest

from starloom.llm.sharding import latest_version, plan_shards, read_slot_map, rebalance, shard_documents, write_slot_map


def test_shards_are_even_and_gapless(spark, documents, tmp_path):
    rows = [(i, "é" * (i * 37 % 400)) for i in range(3000)] + [(None, None), (None, ""), (5, "é"), (5, "é")]
    got = shard_documents(documents(rows), str(tmp_path / "map"), shards=4, slots=256).collect()
    wanted = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows]
    assert sorted(((r.id, r.size, r.text_crc32) for r in got), key=repr) == sorted(wanted, key=repr)
    size, places = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        places[r.shard].append(r.position)
    assert max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_empty_table(documents, tmp_path):
    assert shard_documents(documents([]), str(tmp_path / "map")).collect() == []


def test_maps_are_versioned(spark, tmp_path):
    write_slot_map(spark, str(tmp_path), 1, [0, 1, 0])
    write_slot_map(spark, str(tmp_path), 2, [0, 1, 2])
    assert [r.shard for r in read_slot_map(spark, str(tmp_path), 1).orderBy("slot").collect()] == [0, 1, 0]
    with pytest.raises(Exception, match="exists"):
        write_slot_map(spark, str(tmp_path), 1, [1, 1, 1])


def test_a_new_shard_only_takes_slots():
    sizes = [(i * 7919) % 1000 + 1 for i in range(1000)]
    old = plan_shards(sizes, 8)
    new = rebalance(old, sizes, 9)
    moved = [i for i in range(1000) if old[i] != new[i]]
    assert all(new[i] == 8 for i in moved) and len(moved) < 200
    used = [sum(s for s, n in zip(sizes, new, strict=True) if n == k) for k in range(9)]
    assert max(used) < 1.03 * min(used)
    assert set(rebalance(new, sizes, 8)) == set(range(8))


def test_later_batches_edit_the_stored_map(spark, documents, tmp_path):
    rows, folder = [(i, "x" * (i * 37 % 400)) for i in range(5000)], str(tmp_path / "map")

    def place(n, shards):
        return {r.id: r for r in shard_documents(documents(rows[:n]), folder, shards=shards, slots=256).collect()}

    first, again, grown, wider = place(3000, 4), place(3000, 4), place(5000, 4), place(5000, 5)
    assert first == again and latest_version(spark, folder) == 3
    shard = lambda placed: {r.virtual_slot: r.shard for r in placed.values()}
    moved = [s for s, k in shard(first).items() if shard(grown)[s] != k]
    assert 0 < len(moved) < 40
    assert all(shard(wider)[s] in (k, 4) for s, k in shard(grown).items())
    used = defaultdict(int)
    for r in wider.values():
        used[r.shard] += r.size
    assert len(used) == 5 and max(used.values()) < 1.03 * min(used.values())
