"""Repeated passages against sets of all 50-byte strings, and the suffix array against sorting."""

import hashlib
import random

import pytest

from marketlens.llm import suffix_dedup as S

SCHEMA = "doc_id bigint, text string, order int, key string, hit int, start int"


def expected(texts):
    """Per text (None: empty), in the order of their ids, what is left and the removed stretches."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        cuts = [i for i in range(len(data) + 1) if (i and gone[i - 1]) != (i < len(data) and gone[i])]
        out.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(cuts[::2], cuts[1::2]))))
    return out


def made_up(seed, n):
    """Invented texts that share lines, halves and whole copies."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randrange(1, 9))) for _ in range(60)]
    lines = [" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(25)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 300, "b" + "a" * 70, "ab" * 200, "abc" * 5000]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.2 and texts[-1]:
            texts.append(rng.choice([t for t in texts if t]))
        elif kind < 0.4:
            old = rng.choice([t for t in texts if t])
            at = rng.randrange(len(old))
            texts.append(old[at:at + rng.randrange(200)] + rng.choice(words) + old[:at // 2])
        else:
            texts.append("\n".join(rng.choice(lines) if rng.random() < 0.5 else " ".join(rng.choices(words, k=12))
                                   for _ in range(rng.randrange(1, 8))))
    return texts


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(3000):
        text = []
        for _ in range(rng.randrange(1, 4)):
            text += [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(12))] + [-1]
        closing = [next(j for j in range(i, len(text)) if text[j] < 0) for i in range(len(text))]
        want = sorted(range(len(text)), key=lambda i: (text[i:closing[i] + 1], closing[i]))
        assert S.suffix_array(text) == want


@pytest.mark.parametrize(("busy", "block"), [(20_000, 1_000_000), (5, 1_000_000), (20_000, 2000)])
def test_removal_equals_brute_force(spark, monkeypatch, busy, block):
    monkeypatch.setattr(S, "BUSY_SEED", busy)
    texts = made_up(busy + block, 150)
    rows = [(i * 3 - 20, t, 1, "x", 2, 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: r for r in S.remove_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    for (i, text, *_), (kept, spans) in zip(rows, expected(texts)):
        assert (bytes(found[i].kept), [tuple(s) for s in found[i].spans]) == (kept, spans), text
        assert found[i].n_bytes == len((text or "").encode())


def test_long_documents_come_in_parts(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(S, "BLOCK_BYTES", 1000)
    text = "".join(random.Random(4).choices("abcdefgh ", k=5000))
    batch = pa.record_batch([pa.array([7]), pa.array([8]), pa.array([text])], names=["order", "key", "text"])
    parts = list(S._blocks([batch]))
    assert len(parts) == 5
    monkeypatch.setattr(S, "BLOCK_BYTES", 10_000)
    S._powers.cache_clear()
    _, _, _, _, _, _, hashes, least = next(iter(S._blocks([batch])))
    S._powers.cache_clear()
    for order, key, _, _, places, data, part_hashes, part_least in parts:
        begin = -int(places[0])
        assert np.array_equal(part_hashes, hashes[begin:begin + len(part_hashes)])
        assert np.array_equal(part_least, least[begin:begin + len(part_least)])


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = "one passage that is certainly longer than fifty bytes, all told"
    docs = spark.createDataFrame([(None, text, 1, "x", 2, 3), (4, text, 1, "x", 2, 3), (4, text, 1, "x", 2, 3)], SCHEMA)
    found = sorted((r.doc_id or 99, len(r.kept)) for r in S.remove_repeated_passages(docs).collect())
    assert found == [(4, len(text)), (4, len(text)), (99, 0)]
    assert S.remove_repeated_passages(docs.where("doc_id < 0")).count() == 0


def test_digests_of_a_folder(spark, tmp_path):
    texts = made_up(9, 20)
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in S.repeated_passages_job(spark, str(tmp_path)).collect())
    assert got == [(i, len((t or "").encode()), sum(e - s for s, e in spans), len(spans), hashlib.sha256(kept).hexdigest())
                   for i, (t, (kept, spans)) in enumerate(zip(texts, expected(texts)))]
