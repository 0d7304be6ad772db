"""Shards keep every row, equal texts together and all measures near their even share."""

from collections import Counter, defaultdict

import numpy as np

from quarterline.llm.sharding import assign_shards, place, write_shards

SCHEMA = "doc_id long, text string, size string, shard string, `group` int"


def made_up(n: int) -> list[tuple]:
    rows = [(i, "word " * (1 + i * i % 97) + str(i // 3), "a", "b", 1) for i in range(n)]  # some texts occur several times
    rows += [(n + i, "copied line", None, None, None) for i in range(n // 2)]  # a third of all rows
    return rows + [(5, None, None, None, 0), (6, "", "x", "y", 2), (7, "twice", "", "", 3), (7, "twice", "", "", 3), (None, "no id", "", "", 4)]


def test_rows_slots_groups_and_balance(spark):
    made = made_up(3000)
    docs = spark.createDataFrame(made, SCHEMA).repartition(7)
    rows = assign_shards(docs, shards=8, batch=300).collect()
    assert Counter(tuple(r["row"]) for r in rows) == Counter(made)
    slots, held, homes = defaultdict(list), defaultdict(lambda: np.zeros(3)), defaultdict(set)
    for r in rows:
        text = r["row"]["text"] or ""
        assert r["size"] == len(text.encode()) + 16
        slots[r["shard"]].append(r["slot"])
        held[r["shard"]] += (r["size"], len(text.split()), 1)
        homes[text].add(r["shard"])
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    shares = np.array(list(held.values()))
    assert (np.abs(shares / shares.mean(0) - 1) < 0.05).all()
    assert [t for t, s in homes.items() if len(s) > 1] == ["copied line"]
    again = assign_shards(docs.repartition(3), shards=8, batch=300).collect()
    assert {(r["row"]["doc_id"], r["shard"], r["slot"]) for r in rows} == {(r["row"]["doc_id"], r["shard"], r["slot"]) for r in again}


def test_places_where_the_dot_product_is_highest():
    draw = np.random.default_rng(3)
    sizes, room = draw.random((200, 3)) / 100, draw.random((6, 3))
    left, expected = room.copy(), {}
    for i in sorted(range(200), key=lambda i: (-max(sizes[i]), i)):
        pulls = [sum(a * b for a, b in zip(sizes[i], r)) for r in left]
        expected[i] = pulls.index(max(pulls))
        left[expected[i]] -= sizes[i]
    assert place(sizes, room).tolist() == [expected[i] for i in range(200)] and np.allclose(room, left)


def test_empty_table_and_written_shards(spark, tmp_path):
    docs = spark.createDataFrame(made_up(40), SCHEMA)
    assert assign_shards(docs.limit(0)).collect() == []
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == docs.count() and written.select("shard").distinct().count() == 3
