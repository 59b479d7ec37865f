"""Fingerprint groups against a comparison of every pair. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from geoweave.llm import fingerprint_groups as groups


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    """The smallest place reachable from each over differences of at most four bits."""
    label = list(range(len(prints)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    values = np.array(prints, np.uint64)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values[:i]) <= 4):
            a, b = sorted((top(i), top(int(j))))
            label[b] = a
    return [top(i) for i in range(len(prints))]


def test_texts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    word = [f"Wörd{i}" for i in range(50)]
    texts = [None, "", " \t\n", "Two words", "two WORDS", "É é"]
    texts += [" ".join(rng.choices(word, k=rng.randrange(5, 400))) for _ in range(60)]
    texts += [f"{t} once more" for t in texts[6:]] + texts[6:10] + [" ".join(rng.choices(word, k=200_000))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = sorted(groups.fingerprint_groups(docs).collect())
    expected = [*map(_plain_fingerprint, texts[:-1]), int(found[-1].fingerprint, 16)]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in expected]
    assert [r.component_id for r in found] == _plain_groups(expected)
    assert groups.fingerprint_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("largest", [groups.LARGEST_TREE, 100])
def test_many_fingerprints_in_small_and_crowded_shards(spark, monkeypatch, largest):
    monkeypatch.setattr(groups, "LARGEST_TREE", largest)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(4000)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for p in prints[:1500]]
    ball = rng.getrandbits(64)  # a crowd of alike ones
    prints = [*dict.fromkeys([*prints, *(ball ^ sum(1 << b for b in rng.sample(range(20), 5)) for _ in range(800))])]
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = groups.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert len(links) < 6 * len(prints)
    place = {p: i for i, (p,) in enumerate(signed)}
    label = np.arange(len(prints))
    label = groups.join_labels(label, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert label.tolist() == _plain_groups(prints)


def test_linked_fingerprints_share_a_shard_at_every_size():
    rng = random.Random(3)
    for n in (1, 10**4, 10**7, 10**9, 10**12):
        masks = groups.shard_masks(n)
        for _ in range(50):
            apart = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not apart & m for m in masks)
        assert n / 2 ** min(m.bit_count() for m in masks) <= groups.SHARD
