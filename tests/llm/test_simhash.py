import random

import xxhash

from newsloom.llm import simhash as sh
from newsloom.llm.components import connected_components


def brute_components(nodes, linked):
    left, out = set(nodes), {}
    while left:
        todo, group = [left.pop()], []
        while todo:
            a = todo.pop()
            group.append(a)
            near = [b for b in left if linked(a, b)]
            left.difference_update(near)
            todo += near
        out.update({x: min(group) for x in group})
    return out


def brute_simhash(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("red green Blue grey ÉTÉ ink pen".split()) + str(rng.randrange(40)) for _ in range(300))
            for _ in range(12)]
    texts = list(base)
    for t in base:
        for _ in range(4):
            words = t.split(" ")
            words[rng.randrange(300)] = "changed"
            texts.append("\t".join(words))
    texts += ["", None, "  \n", "one", "ONE", "one two", "a\x0bb c", base[0], "a b c d", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, BITS string")
    got = {r.doc_id: r for r in sh.near_duplicate_groups(docs).collect()}
    prints = {i: brute_simhash(t or "") for i, t in enumerate(texts)}
    want = brute_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.bits % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 10
    kept = sh.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_large_groups_are_split_without_losing_links(spark):
    rng = random.Random(1)
    prints = {0}
    for _ in range(8):
        seed = rng.getrandbits(64)
        for _ in range(30):
            prints.add(seed)
            seed ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "bits long")
    want = brute_components([s[0] for s in signed], lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    for limit in (3, 4096):
        links = sh.close_links(df, group_limit=limit)
        got = {r.node: r.root for r in connected_components(links).collect()}
        assert {p: got.get(p, p) for p in want} == want


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicate_groups(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "z y x w")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in sh.near_duplicate_groups(docs).collect())
    assert got == [("4", "4"), ("None", "4"), ("None", "None")]
    assert sh.one_per_group(docs).count() == 3
