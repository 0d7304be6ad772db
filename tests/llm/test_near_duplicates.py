"""Golay keys, fingerprints and groups against direct computation."""

import numpy as np
import xxhash

from quarterline.llm import golay
from quarterline.llm.components import components
from quarterline.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, key string, root long"


def test_prints_within_three_bits_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(-2**63, 2**63 - 1, 3000)
    b = a.copy()
    for _ in range(3):
        b ^= np.int64(1) << rng.integers(0, 64, len(b))
    indexed = set(zip(*map(np.ndarray.tolist, golay.keys(b, probe=False))))
    met = {row for row, key in zip(*map(np.ndarray.tolist, golay.keys(a, probe=True))) if (row, key) in indexed}
    assert met == set(range(len(a)))


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(rows):
    prints = {i: direct_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 50, 120)) for _ in range(6)]
    texts = base + [b.replace("w1 ", "w2 ", 1) for b in base] + [base[0] + " end", base[0], "", None, " \t\n", "One", "one", "a b", "A  b", "x " * 5000]
    rows = list(enumerate(texts, start=5))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == direct_groups(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in found.values()})


def test_long_texts_are_hashed_in_blocks():
    text = " ".join(f"w{i % 977}" for i in range(70_000))
    assert fingerprint(text) & (2**64 - 1) == direct_fingerprint(text)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d", "", 0), (1, "a b c d", "", 0), (None, "a b c d", "", 0)], SCHEMA)
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1]
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["1", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_unrelated_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "blue")]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (3, texts[1])], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == sorted((1, t) for t in texts)


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "one two three four", "a", "b", "c"), (2, "one two three four", "d", "e", "f")],
                                 "doc_id long, text string, _text_hash string, text_hash string, id string")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "one two three four", "a", "b", "c")]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"word{i} of made up text {i % 3}") for i in range(20)], "doc_id long, text string")
    for found in (near_duplicates(docs), drop_near_duplicates(docs)):
        assert "SortMergeJoin" in plan(found) and "Broadcast" not in plan(found)
