"""Training shards: a true permutation, an exact round trip and resumable reads."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shipment_analytics.llm.byte_pairs import BytePairs, read_ranks
from shipment_analytics.llm.training_order import ShardLayout, feistel_slots, read_sequences, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = feistel_slots(np.arange(count), count, 9)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 100 or (slots != feistel_slots(np.arange(count), count, 10)).any()


def test_round_trip(spark, scratch, sf0001):
    layout = ShardLayout(length=64, per_shard=100)
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").unionByName(spark.createDataFrame([(None,), ("",)], "text string"))
    folder = f"file://{scratch}/shards"
    shards = sorted(write_shards(texts, folder, read_ranks(), layout).collect())
    total = sum(s.n_sequences for s in shards)
    assert [s.shard for s in shards] == list(range(len(shards))) and [s.first_slot for s in shards] == [100 * s.shard for s in shards]
    rows = list(read_sequences(folder, 0, layout))
    assert len(rows) == total
    assert all((a == b).all() for a, b in zip(rows[150:160], read_sequences(folder, 150, layout)))
    # Every word token of the texts is there once; sequences hold nothing else but ends of text.
    codec = BytePairs(read_ranks())
    want = Counter()
    for ids in codec.encode(pa.array([r.text for r in texts.collect()], pa.string())):
        want.update(np.frombuffer(ids, "<u4").tolist())
    got = Counter(np.concatenate(rows).tolist())
    assert got.pop(layout.end_of_text) >= texts.count() and got == want


def test_no_rows(spark, scratch):
    assert write_shards(spark.createDataFrame([], "text string"), f"file://{scratch}/none", read_ranks()).count() == 0
