import zlib

import numpy as np
import pytest

from bizlens.llm.sharding import SlotMaps, rebalanced, shard_documents


def test_documents_fill_even_shards_without_gaps(spark, texts, tmp_path):
    rows = texts.unionByName(texts.where("doc_id = 1"))  # a repeated row
    found = shard_documents(rows, shards=3, slots=64, folder=str(tmp_path)).collect()
    given = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    key = str
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=key) == \
        sorted(((i, len(t) + 1, zlib.crc32(t)) for i, t in given), key=key)
    for shard in range(3):
        places = sorted(r.place for r in found if r.shard == shard)
        assert places == list(range(len(places)))
    assert len({(r.virtual_slot, r.shard) for r in found}) == len({r.virtual_slot for r in found})
    stored = {r.slot: r.shard for r in SlotMaps(spark, str(tmp_path)).load(2).collect()}
    assert len(stored) == 64 and all(stored[r.virtual_slot] == r.shard for r in found)


def test_an_empty_table_has_no_rows_but_a_map(spark, none, tmp_path):
    assert shard_documents(none, shards=2, slots=8, folder=str(tmp_path)).collect() == []
    assert SlotMaps(spark, str(tmp_path)).load(2).count() == 8


def test_too_many_shards_fail(none):
    with pytest.raises(ValueError):
        shard_documents(none, shards=9, slots=8)


def test_shards_are_even_whatever_the_slots_hold():
    random = np.random.default_rng(5)
    sizes = (random.pareto(1.2, 4096) * 1000).astype(np.int64).clip(0, 400_000)
    loads = np.bincount(rebalanced(np.arange(4096) % 16, sizes, 16), sizes, 16)
    assert loads.max() - loads.min() <= 2


def test_a_new_shard_takes_slots_and_the_others_keep_theirs():
    sizes = np.full(4096, 10)
    before = np.arange(4096) % 16
    after = rebalanced(before, sizes, 17)
    moved = before != after
    assert (after[moved] == 16).all() and moved.sum() == 4096 // 17
    assert (rebalanced(after, sizes, 17) == after).all()
