"""Written shards: every row once, equal shards, gapless slots, a random order."""

from collections import Counter

import pytest

from terrastat.llm.shards import write_shards
from tests.llm.samples import DOCUMENTS, TEXTS, documents


def read(spark, docs, folder):
    return spark.read.schema(f"{DOCUMENTS}, slot long, shard int").parquet(folder)


@pytest.mark.parametrize("bucket_bytes", [1, 5000, 1 << 24])
def test_every_row_has_one_place(spark, scratch, bucket_bytes):
    docs = documents(spark, TEXTS * 9).unionByName(documents(spark, ["same row", None])).repartition(5)
    write_shards(docs, f"{scratch}/shards", shards=7, bucket_bytes=bucket_bytes)
    rows = read(spark, docs, f"{scratch}/shards").collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(map(tuple, docs.collect()))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_order_is_random_and_the_seed_decides_it(spark, scratch):
    docs = documents(spark, [f"text {i}" for i in range(2000)]).where("doc_id IS NOT NULL")
    orders = []
    for i, seed in enumerate((1, 1, 2)):
        write_shards(docs, f"{scratch}/{i}", shards=4, seed=seed, bucket_bytes=2000)
        orders.append([r.doc_id for r in read(spark, docs, f"{scratch}/{i}").orderBy("shard", "slot").collect()])
    assert orders[0] == orders[1] != orders[2]
    for order in orders:
        # Sums over 500 of 2000 numbers; the bound is five standard deviations.
        assert all(abs(sum(order[k : k + 500]) - 500_250) < 5 * 11_200 for k in range(0, 2000, 500))
        assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 15


def test_few_rows_and_none(spark, scratch):
    docs = documents(spark, ["a", "b"])
    write_shards(docs, f"{scratch}/few", shards=16)
    assert sorted((r.shard, r.slot) for r in read(spark, docs, f"{scratch}/few").collect()) == [(0, 0), (1, 0), (2, 0)]
    write_shards(docs.limit(0), f"{scratch}/none")
    assert read(spark, docs, f"{scratch}/none").count() == 0
