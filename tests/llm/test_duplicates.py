import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash

from strata.llm.components import connected_components
from strata.llm.exact_duplicates import build_directory, duplicate_groups
from strata.llm.near_duplicates import BKTree, link_fingerprints, near_duplicate_groups, shingle_fingerprints
from strata.llm.wordbytes import text_slices, word_bounds, xxh64

# Made-up texts with nulls, empty ones, white space of all kinds and repeats.
TEXTS = ["a b c", "abc", "a  b\tc\n", None, "", " \n", "A b c", "x" * 5000, "x " * 5000, "é ü", "éü", "\xa0", "a b c"]


def test_xxh64_equals_the_library():
    random = np.random.default_rng(5)
    data = random.integers(0, 256, 3000, dtype=np.uint8)
    starts = random.integers(0, 2800, 800)
    ends = starts + random.integers(0, 150, 800)
    assert xxh64(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def test_words_never_span_texts():
    found = []
    for _, data, offsets in text_slices(pa.array(["ab", "cd  e", None, " f"]), 3):
        starts, ends, _ = word_bounds(data, offsets)
        found += [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert found == [b"ab", b"cd", b"e", b"f"]


def test_exact_groups_ignore_white_space(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, keep_id string")
    found = {row.doc_id: row for row in duplicate_groups(docs, bucket_hashes=1).collect()}
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    for body, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_directory_splits_overfull_buckets(spark):
    hashes = spark.range(1000).selectExpr("xxhash64(id) AS hash")
    directory = build_directory(hashes, 100)
    assert sum(2.0 ** -depth for depth, _ in directory) == 1.0
    assert max(depth for depth, _ in directory) >= 4


def brute_force_print(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force():
    texts = [*TEXTS, "One two THREE four five six", "one\n\ntwo   three", "w " * 300 + "end"]
    assert shingle_fingerprints(pa.array(texts), 3).tolist() == [brute_force_print(t) for t in texts]


def test_tree_search_equals_brute_force():
    random = np.random.default_rng(2)
    values = [int(v) for v in random.integers(0, 1 << 12, 400)]
    tree = BKTree()
    for i, value in enumerate(values):
        tree.add(value, i)
    for value in values[:50]:
        assert sorted(tree.within(value, 2)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 2]


def test_links_join_all_close_fingerprints_across_split_trees(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 62, 3)
    values = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in random.integers(0, 62, (60, 2))})
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    linked = {r.node: r.component for r in connected_components(link_fingerprints(nodes, 2, tree_size=7)).collect()}
    root = list(range(len(values)))
    for _ in root:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 2)
    assert [linked.get(i, i) for i in range(len(values))] == root


def test_a_crowded_block_is_dealt_by_further_bits(spark):
    """All fingerprints share half of their bits; few of them are close."""
    random = np.random.default_rng(5)
    values = sorted({int(v) for v in random.integers(0, 1 << 32, 3000)} | {1 << 40 | 5, 1 << 40 | 6})
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    found = {frozenset((r.a, r.b)) for r in link_fingerprints(nodes, 2, tree_size=100).collect()}
    array = np.array(values, np.uint64)
    close = {frozenset((i, int(j))) for i, v in enumerate(array) for j in np.flatnonzero(np.bitwise_count(array ^ v) <= 2) if i != j}
    assert close and found == close


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    found = connected_components(chain).collect()
    assert len(found) == 199 and {row.component for row in found} == {0}


def test_near_groups_of_nulls_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, None), (3, ""), (9, "some words here"), (7, "Some words here"), (7, "Some words here")], "doc_id int, text string")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
