"""Corpus operators on small rows made up for the tests, against plain-Python statements of their rules."""

import glob
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_id,
    licenses,
    packing,
    pii,
    simhash,
    spotsigs,
    toxicity,
)
from marketlens.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = "the cat and the dog " * 20_000
# invented texts with nulls, blanks, copies, letters beyond ASCII, special token strings and a very long one
TEXTS = [None, "", " \n\t ", "Hello World", "hello world", "HELLO WORLD", "Ärger É é́ ß İΣ 漢字 😀", LONG, LONG,
         "a <|endoftext|> b<|startoftext|>", "it's 12,345.67\x1c\x85 don't!!", "x" * 3000, "...", "1 2 3",
         "a" + " " * 1_100_000 + "<|endoftext|>" + "\n" * 100_001 + "b", "acgt" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    # "ids", "fp" and "found" clash with names that the operators use inside
    rows = [(i, t, None, 1, "x", i % 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, ids int, fp string, found int")


def empty(docs):
    return docs.where("doc_id < 0")


def test_packing_keeps_every_id_once(docs):
    reference = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    rows = packing.pack_documents(docs, TOKENIZERS).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        want = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p[2] for p in pieces) == want
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces])[:-1])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, (0,))[0]
        sequences[r.sequence_id] = (r.offset + r.length, r.context_size)
    assert all(n == size or size == 2048 and n < size for n, size in sequences.values())
    assert packing.pack_documents(empty(docs), TOKENIZERS).count() == 0


def test_packer_fills_every_window_but_the_last():
    rng = random.Random(1)
    packer = packing.Packer(0)
    for i in range(500):
        packer.add(i, np.zeros(rng.choice([1, 5, 255, 256, 257, 700, 2047, 2048, 5000]), "<u4"))
    packer.pack(last=True)
    full = {}
    for row in packer.rows:
        full[row[5]] = (full.get(row[5], (0,))[0] + row[2], row[7])
    assert sum(n < size for n, size in full.values()) <= 1


def test_bpe_equals_the_tokenizer(spark, docs):
    path = f"{TOKENIZERS}/{bpe.VOCABULARY_FILE}"
    reference = Tokenizer.from_file(path)
    for r in docs.select("doc_id", bpe.encode_and_decode(spark, path, F.col("text")).alias("b")).collect():
        ids = reference.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.b.ids), "<u4").tolist() == ids
        assert r.b.decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def vocabulary():
    with open(f"{TOKENIZERS}/{bpe.VOCABULARY_FILE}", encoding="utf-8") as f:
        return f.read()


def test_bpe_works_out_a_piece_once(vocabulary, monkeypatch):
    cut, bounds = [], bpe.WordBpe.fragment_bounds
    monkeypatch.setattr(bpe.WordBpe, "fragment_bounds", lambda self, symbols: cut.append("".join(symbols)) or bounds(self, symbols))
    # an invented word in several cases and with different marks around it
    text = 'Zephyrine zephyrine, "ZEPHYRINE" (zephyrine) zephyrine\'s\u2001zephyrine-zephyrine'
    ids, _ = bpe.WordBpe(vocabulary).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert len(cut) == len(set(cut))


def test_bpe_forgets_when_full_and_keeps_nothing_long(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    codec, reference = bpe.WordBpe(vocabulary), Tokenizer.from_str(vocabulary)
    for text in [*filter(None, TEXTS), "one two three four five one two", "a" * 63 + " " + "b" * 64]:
        ids, _ = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert all(len(known) <= 3 and all(len(key) < 64 for key in known) for known in (codec.pieces, codec.fragments))


def test_exact_duplicates(docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    fold = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    assert got == {i: (max(j for j, u in enumerate(fold) if u == t), fold.count(t)) for i, t in enumerate(fold)}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(fold))
    assert exact_dedup.exact_duplicates(empty(docs)).count() == 0


def test_digest_stores_are_closed_when_the_stream_ends(spark, docs):
    # an open store has a working folder of its own
    local = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark.sparkContext._jsc.sc().conf())
    before = set(glob.glob(f"{local}/StateStore*"))
    exact_dedup.exact_duplicates(docs).collect()
    assert set(glob.glob(f"{local}/StateStore*")) <= before


def test_texts_with_the_same_digest_are_told_apart(docs):
    weak = exact_dedup.exact_duplicates(docs, digest=lambda t: F.lit("same").cast("binary"))
    strong = exact_dedup.exact_duplicates(docs)
    columns = ["doc_id", "keep_id", "group_size"]
    assert sorted(weak.select(columns).collect()) == sorted(strong.select(columns).collect())


def test_simhash_links_equal_brute_force(spark):
    rng = random.Random(3)
    values = {0, -1}
    for _ in range(40):
        seed = rng.getrandbits(64)
        for _ in range(6):
            flipped = seed
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                flipped ^= 1 << bit
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_duplicate_groups(docs):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(got) == len(TEXTS) and got[0].fp == got[1].fp == 0
    assert got[2].component_id == 0 and got[5].component_id == 3 and got[8].component_id == 7
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_language(spark):
    words = {"en": "the house of my father is old", "de": "das Haus und der Vater sind alt", "xx": "zork blip qwux vrmm"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for i, k in enumerate(list(words) * 30)]
    known = spark.createDataFrame([*rows, (900, None, "en"), (901, "the", None)], "doc_id bigint, text string, lang string")
    filters = language_id.learn_filters(known)
    tests = {1: "the father of my house", 2: "der Vater und das Haus", 3: None, 4: "", 5: "12 + 3!", 6: "漢字漢字漢字"}
    df = spark.createDataFrame(list(tests.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.x for r in df.select(
        "doc_id", language_id.identify_language(spark, filters, F.col("text")).alias("x")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert got[6].explained == 0 and language_id.learn_filters(known.where("false")).languages == []
    kept = language_id.in_language(known)
    assert kept.columns == known.columns and kept.count() == 91


def test_more_languages_than_bits_in_a_mask(spark):
    # 70 invented languages, each in letters of its own
    rows = [(100 * k + i, " ".join(chr(0x4E00 + 40 * k + (i + j) % 9) * 3 for j in range(20)), f"l{k:02}")
            for k in range(70) for i in range(3 if k else 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = language_id.learn_filters(docs)
    assert len(filters.languages) == 70
    chance = filters.by_chance()
    assert all(filters.identify(text, chance)[0] == lang for _, text, lang in rows)
    assert language_id.in_language(docs).count() == len(rows)


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in language_id.in_language(docs).collect()) == [1, 4]
    english = [(i, "the house of my father is old", "en") for i in range(10, 20)]
    docs = docs.union(spark.createDataFrame([*english, (5, "漢字", "zh")], docs.schema))
    assert sorted(r.doc_id for r in language_id.in_language(docs).collect() if r.doc_id < 10) == [5]


def test_toxicity_separates_held_out_documents(spark):
    rng = random.Random(7)  # invented words stand for insults
    clean = ["".join(rng.choices("aeioubdfklmnrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = rng.choices(clean, k=40)
        if i % 3 == 0:
            words[rng.randrange(40)] = "zzorg" + rng.choice(["", "en", "ische"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(df.where("doc_id < 400"))
    got = df.where("doc_id >= 400").select("toxic", "text", toxicity.score_toxicity(spark, model, F.col("text")).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == r.toxic for r in got]) > 0.98
    assert all(r.text[s.start:s.end].startswith("zzorg") for r in got for s in r.t.spans if r.toxic)
    assert model.evidence(None) == (0.0, []) and toxicity.learn_toxicity(df.where("false")).evidence("a b") == (0.0, [])


def test_rare_insults_are_learned_from_all_labels(spark):
    rng = random.Random(3)  # invented words stand for insults; one is in 1 % of the toxic documents
    clean = ["".join(rng.choices("aeioubdfklmnrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(8000):
        words = rng.choices(clean, k=12)
        if i % 2:
            words[rng.randrange(12)] = "qwyxx" if i % 200 == 1 else "zzorg"
        rows.append((i, " ".join(words), i % 2))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(df, sample_docs=300)
    assert [model.score(model.evidence(f"{clean[0]} {word} {clean[1]}")[0]) > 0.5
            for word in ("zzorg", "qwyxx", clean[2])] == [True, True, False]


def test_labelled_texts_are_not_shuffled(spark):
    # invented rows; a set of ids that is too large for an automatic broadcast must not change the plan
    df = spark.createDataFrame([(3, "a b", 1), (1, "a b", 1), (2, "a b", 0), (4, None, 0), (None, "c", 1)],
                               "doc_id bigint, text string, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        single = toxicity._one_of_each_text(df, "doc_id", "text", "toxic")
        assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in single.collect()) == [1, 2, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_chain_marginals_equal_enumeration():
    model = toxicity.ToxicityModel(toxicity.WordNumbers(["bad", "worse"]), np.array([2.0, 3.0]), -1.5,
                                   np.array([[0.4, -0.3], [-0.2, 0.9]]))
    text = "so bad it was worse"
    tokens = [model.words[w] for w in text.split()]
    weights = {}
    for tags in range(1 << 5):
        y = [tags >> i & 1 for i in range(5)]
        score = sum(t * (model.bias + (model.weights[w] if w >= 0 else 0)) for t, w in zip(y, tokens))
        weights[tags] = np.exp(score + sum(model.moves[a, b] for a, b in zip(y, y[1:])) + np.logaddexp(
            model.moves[0, y[0]], model.moves[1, y[0]]))
    want = [sum(w for t, w in weights.items() if t >> i & 1) / sum(weights.values()) for i in (1, 4)]
    assert model.marginals([(1, 0), (4, 1)], 5) == pytest.approx(want, abs=0.05)


def test_personal_data_patterns_and_redaction():
    text = "mail a.b@c-d.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (743) 555-3824 ok"  # made up
    found = pii.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    clean = pii.redact(text, [(*s, True) for s in found])
    assert clean == "mail [email], [ip] or 10.0.0.256, card [card], [phone] ok"
    assert pii.pattern_spans("@" * 1000 + "1" * 100_000) == [] and pii.redact(None, []) is None


def test_segment_field_adds_what_patterns_miss(spark):
    rng = random.Random(11)  # invented numbers
    rows = []
    for i in range(300):
        number = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, f"words call +1 {number} and room {rng.randint(1, 99)} in {rng.randint(1900, 2020)}"))
    field = pii.learn_field(spark.createDataFrame(rows, "doc_id bigint, text string"))
    text = "please call (321) 555-9876 about room 12 in 1999"
    assert [(k, text[a:b], p) for k, a, b, p in field.spans(text)] == [("phone", "(321) 555-9876", False)]
    assert field.spans(None) == field.spans("no data") == []


def test_regions_reach_to_white_space(spark):
    domain = "bücher-und-schöne-alte-landkarten-größerer-städte.example"  # a made-up address
    text = f"please write to info@{domain} soon"
    assert any(text[a:b].find(f"info@{domain}") >= 0 for a, b in pii.regions(text))
    assert pii.regions("x" * 100 + "1" + "y" * 100 + " " + "z " * 40) [0][1] >= 201
    # one text of many holds addresses, far behind other numbers; all are invented
    rows = [(i, f"in {1900 + i % 100} they counted {i} words") for i in range(2000)]
    mails = " ".join(f"then write to person{i}@shop-{i}.example now and wait for a longer answer." for i in range(40))
    rows += [(5000 + k, "words and more words here 7 of them. " * 60 + mails.replace("shop", f"shop{k}")) for k in range(8)]
    field = pii.learn_field(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [(k, text[a:b]) for k, a, b, _ in field.spans(text)] == [("email", f"info@{domain}")]


def test_licences():
    text = "Licensed under the GNU Lesser General Public License, version 3. SPDX-License-Identifier: MIT\nThe GNU General  Public-License"
    words, phrases, found = licenses.scan(text)
    assert (words, phrases) == (19, [("gpl", 15)])
    assert [d.label for d in found if d.kind != "name"] == ["lgpl-3.0", "mit"]
    assert licenses.scan(None) == licenses.scan("") == (0, [], [])


def test_licence_rules_match_without_the_word_licence():
    for text, label in {"placed in the public\ndomain": "public-domain", "Zero-Clause BSD": "0bsd", "0-clause BSD": "0bsd",
                        "MIT No Attribution": "mit-0", "see eupl.eu": "eupl", "see unlicense.org": "unlicense"}.items():
        assert [d.label for d in licenses.scan(text)[2]] == [label]
    text = "SPDX-License-Identifier: MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)\nISC"
    found = licenses.scan(text)[2]
    assert [(d.label, text[d.start:d.end]) for d in found if d.kind == "tag"] == [
        ("mit", "SPDX-License-Identifier: MIT"), ("apache-2.0", "Apache-2.0"), ("gpl-2.0", "GPL-2.0-only")]


def test_licence_texts_are_known_without_their_names():
    bodies = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                        " or promote products derived from this software",
        "apache-2.0": "you may not use this file except in compliance with the License.",
        "gpl-2.0": "The licenses for most software are designed to take away your\nfreedom to share and change it.",
        "unlicense": "This is free and unencumbered software released into the public domain."}
    for label, text in bodies.items():
        found = licenses.scan(f"é {text}")[2]
        assert [(d.label, d.kind) for d in found] == [(label, "body")] and found[0].start == 2, label
    assert licenses.scan("We found no licence, and all persons obtaining copies were charged.")[2] == []


def test_many_licence_notices_take_linear_time():
    text = "é SPDX-License-Identifier: MIT\n" * 50_000
    found = licenses.scan(text)[2]
    assert len(found) == 50_000 and text[found[-1].start:found[-1].end] == "SPDX-License-Identifier: MIT"


def test_numerals_are_no_letters(spark):
    filters = language_id.learn_filters(spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate([("the house of my father", "en")] * 40 + [("mo talo sei", "fi")] * 3)],
        "doc_id bigint, text string, lang string"))
    chance = filters.by_chance()
    assert [filters.identify(t, chance)[0] for t in ("5²", "½", "①②", "mo talo", "the father")] == ["und"] * 3 + ["fi", "en"]


def test_spot_signatures(spark, docs):
    rows = docs.select("doc_id", spotsigs.signatures(F.col("text"), ["the", "and"]).alias("s"))
    got = {r.doc_id: r.s for r in rows.collect()}
    assert got[7] == got[8] and got[3] == got[4] and got[0] == got[1] == got[2] == []
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    for r in pairs.select("a.s", F.col("b.s").alias("t"), spotsigs.likeness(F.col("a.s"), F.col("b.s")).alias("x")).collect():
        a, b = set(r.s), set(r.t)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert r.x == pytest.approx(want)


def likeness_of(spark, a, b, corpus):
    """Likeness of two texts, with anchors from ``corpus``: rows of text and language."""
    anchors = spotsigs.common_words(spark.createDataFrame(corpus, "text string, lang string"))
    row = spark.createDataFrame([(a, b)], "a string, b string")
    return row.select(spotsigs.likeness(*(spotsigs.signatures(F.col(c), anchors) for c in "ab"))).first()[0]


def test_chains_are_those_after_anchors(spark):
    text = "A cat sat on the red mat and the dog. It slept 3.5 hours\nOn and on"
    rows = spark.createDataFrame([(text,), ("the and the",), ("of",)], "t string")
    got = [r[0] for r in rows.select(spotsigs.signatures(F.col("t"), ["on", "the", "and", "a"])).collect()]
    chains = [["cat sat", "red mat", "dog ~it", "it slept"], ["the", "and"], ["of"]]
    want = [[r.h for r in spark.createDataFrame([(c,) for c in each], "c string").select(F.hash("c").alias("h")).collect()]
            for each in chains]
    assert got == [sorted(w) for w in want]


@pytest.mark.parametrize("length", [60, 395, 405, 5000])
def test_two_words_more_leave_a_text_alike_at_any_length(spark, length):
    rng = random.Random(length)
    words = [rng.choice(["the", "of", "and", "in"]) if i % 3 == 0 else f"w{rng.randrange(9999)}" for i in range(1000)]
    text = " ".join(words)[:length]
    assert likeness_of(spark, text, text + " two more", [(text, "en"), ("the of and in " * 1000, "en")]) > 0.7


def test_a_shared_quote_does_not_make_texts_alike(spark):
    # invented texts in a language of its own, each quoting the same English words
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["и", "в", "не"]) if i % 3 == 0 else "".join(rng.choices("абгдежз", k=6)) for i in range(200))
             + " the end of the story" for _ in range(20)]
    corpus = [(t, "ru") for t in texts] + [("the story of an end " * 50, "en")]
    assert likeness_of(spark, texts[0], texts[1], corpus) < 0.1


def test_common_words_of_every_language(spark):
    rows = [("the cat the dog", "en"), ("的人的书。", "zh"), ("и и да", None), (None, "en"), ("", "fr")]
    corpus = spark.createDataFrame(rows, "text string, lang string")
    assert spotsigs.common_words(corpus, per_language=1, least=1) == ["the", "и", "的"]
    assert spotsigs.common_words(corpus.where("false")) == []


@pytest.mark.parametrize("ids", [[5], [1, 2, 3], [*range(50), 10**12, 10**12 + 7, -4]])
def test_next_row_is_found_across_ranges(spark, ids):
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, t string")
    order = sorted(ids, reverse=True)
    got = {r.doc_id: r.next_t for r in spotsigs.with_next(rows, "doc_id", ["t"], window_docs=4).collect()}
    assert got == {i: str(j) for i, j in zip(order, order[1:] + order[:1])}


def test_next_row_with_null_and_repeated_ids(spark):
    for ids in ([None, None, None], [None, 3, 3, 3, 9, None, 9, 1]):
        rows = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "doc_id bigint, t string")
        got = {r.t: r.next_t for r in spotsigs.with_next(rows, "doc_id", ["t"], window_docs=2).collect()}
        seen, at = [], "0"
        while at not in seen:  # a ring through all rows, with falling ids
            seen.append(at)
            at = got[at]
        order = [ids[int(t)] or 0 for t in seen]
        assert len(seen) == len(ids) and sum(a < b for a, b in zip(order, order[1:] + order[:1])) <= 1



def test_html():
    page = """<html><head><title>No</title><script>var a="<p>no</p>"</script></head><body class="has-sidebar">
        <header><h2>Site name</h2></header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">Accept?</div>
        <article><h1>Title &amp; more</h1><p>First&nbsp;part<br>goes   <b>o</b>n.<div class="ad">Buy!</div><p>Ok.</p></article>
        <section id="comments"><p>A very long comment of a reader that says a lot, and more than the article does.</p></section>
        <form>Search <input></form><footer>(c) us</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nFirst part goes on.\nOk."
    plain = "<div id=menu><a>Home</a></div><div><p>One.</p><p>Two.</p></div><div class=footer>x</div>"
    assert html_text.main_text(plain) == "One.\nTwo."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p><!-- x") == ""
    assert html_text.main_text("<" * 20_000) == "<" * 20_000
    assert html_text.main_text("<p>Text</p><!-- <b> left open") == "Text"
    assert html_text.main_text("<p>Text" + '<a href="' * 50_000).startswith("Text<a href=")


def test_html_article_is_kept_whole():
    asides = "<button>Like</button>" * 4 + "<div class=ad>Buy</div><div class=newsletter>Join</div><div id=share>Share</div>"
    teaser = '<article class="related"><p>Another story</p></article>'
    for between in (asides, teaser, teaser * 3):
        page = f"<div>Site</div><article><p>First part.</p>{between}<p>Second part, longer.</p></article><div>Imprint</div>"
        assert html_text.main_text(page) == "First part.\nSecond part, longer."
    page = "<main><h1>Headline</h1><p>Lead</p><article><p>One.</p></article><article><p>Two, longer.</p></article></main><p>End</p>"
    assert html_text.main_text(page) == "Headline\nLead\nOne.\nTwo, longer."
    page = "<p>Top</p><article><p>One.</p></article> <div class=ad>Buy</div><article><p>Two, longer.</p></article><p>End</p>"
    assert html_text.main_text(page) == "One.\nTwo, longer."


def test_html_sections_with_telling_names_stay():
    page = """<div class="site-footer">x</div><article><h2 id="related-work">Related work</h2><p class="notice-period">Notice.</p>
        <section id="search-algorithms"><h3 id="comments">Comments</h3><p>Search.</p></section>
        <div class="ad-slot">Buy</div><ul class="related-posts"><li>Else</ul></article>"""
    assert html_text.main_text(page) == "Related work\nNotice.\nComments\nSearch."


@pytest.mark.parametrize("adverts", [1, 3, 20])
def test_html_adverts_do_not_split_a_story(adverts):
    page = f"<div><p>The first part.</p>{'<div class=ad>Buy!</div>' * adverts}<p>The second.</p></div>"
    assert html_text.main_text(page) == "The first part.\nThe second."


def test_html_names_do_not_hide_the_article():
    comments = "<div id=comments><article class=comment>What a reader says is longer than all of the article.</article></div>"
    for name in ("has-sidebar", "no-comments", "header-fixed", "page noComments", "widget"):
        for tag in ("article", "main", "div"):
            page = f"<div>Site</div><div class='{name}'><{tag}><p>The story begins.</p><p>It ends.</p></{tag}></div>"
            assert html_text.main_text(page).endswith("The story begins.\nIt ends."), (name, tag)
        page = f"<div class='{name}'><article><p>The story.</p></article>{comments}</div>"
        assert html_text.main_text(page) == "The story."
    menu = "<div class=menu>" + "<a>Page</a> " * 50 + "</div>"
    assert html_text.main_text(f"{menu}<article>The story.</article>") == "The story."
    related = "<div class=related><article><p>Another story.</p></article></div>"
    assert html_text.main_text(f"<main><article><p>The story.</p></article>{related}</main>") == "The story."
    assert html_text.main_text("<p>The story.</p><div class='sidebar has-border'>Links</div>") == "The story."
