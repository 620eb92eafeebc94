"""SimHash near-duplicates against a comparison of all pairs."""

import random

import xxhash

from reelscope.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits):
    root = {i: i for i in bits}
    while True:
        new = {i: min(root[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
        if new == root:
            return root
        root = new


def test_fingerprint():
    for text in (None, "", " \t\n", "One", "one two", "Ünder THE tree\x0bthe tree the tree " * 9):
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_close_pairs_finds_all(spark):
    rng = random.Random(4)
    bits = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        bits |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)}
    bits = dict(enumerate(sorted(bits)))
    rows = [(i, b - 2**64 if b >= 2**63 else b) for i, b in bits.items()]
    found = {tuple(sorted(r)) for r in close_pairs(spark.createDataFrame(rows, "node long, bits long")).collect()}
    assert found == {(i, j) for i in bits for j in bits if i < j and (bits[i] ^ bits[j]).bit_count() <= 2}


def test_groups_with_odd_rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(900)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:-1]), " ".join(rng.choices(words, k=50)), "", None, "  ", "same words", "SAME  words"]
    rows = [(i + 10, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, texts[0], 0)], "doc_id long, text string, bits int")
    found = near_duplicates(docs).collect()
    expected = components({i: plain_fingerprint(t) for i, t, _ in rows})
    assert len(found) == len(rows) + 2
    for r in found:
        assert r.component_id == (None if r.doc_id is None else expected[r.doc_id])
    assert near_duplicates(docs.limit(0)).count() == 0
