"""Alignment of two tokenizers against a plain statement of its rules over all token pairs."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm.alignment import align_tokenizers, align_tokenizers_job
from marketlens.llm.bpe import byte_characters

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# invented texts: nulls, blanks, repeated rows, special token strings, other scripts, a piece's own blank mark
TEXTS = [None, "", " ", "Hello World", "Hello World", "tokenization of unbelievable words\n\n  twice", "▁ mark",
         "a <|endoftext|> b </s> <s>", "漢字 \U0001f600 İΣ é́", "x" * 700, "don't 12,345.67\t!!", " \t\n lead", "the cat " * 3000,
         "a" + " " * 100_001 + "b", "null \x00 byte"]


def expected(texts):
    byte_bpe = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    docs, counts = [], Counter()
    for text in texts:
        a = byte_bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in byte_bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != b" " + text.encode() or b"".join(b_bytes) != b" " + text.encode():
            docs.append(([], [], [], ""))
            continue
        links, groups, i, j, a_end, b_end = [], [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):  # both lists are passed once, side by side
            if a_end <= b_end and i < len(a):
                groups[-1][0].append(a[i])
                a_end += len(a_bytes[i])
                i += 1
                if j and b_end > a_end - len(a_bytes[i - 1]):
                    links.append((a[i - 1], b[j - 1]))
            else:
                groups[-1][1].append(b[j])
                b_end += len(b_bytes[j])
                j += 1
                if a_end > b_end - len(b_bytes[j - 1]):
                    links.append((a[i - 1], b[j - 1]))
            if a_end == b_end:
                groups.append(([], []))
        counts.update(links)
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[:-1])
        docs.append((a, b, links, shown))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), shown.count("|"), len(links), sum(counts[k] == best[k[1]] for k in links),
             sum(counts[k] for k in links), hashlib.sha256(shown.encode()).hexdigest() if shown else "", shown)
            for a, b, links, shown in docs]


def test_alignment_equals_a_plain_walk(spark):
    # "block", "links" and "count" clash with names used inside
    rows = [(i, t, 1, "x", None) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int, links string, count int").repartition(3)
    want = expected(TEXTS)
    got = {r.doc_id: r for r in align_tokenizers(docs, TOKENIZERS, with_groups=True).collect()}
    assert len(got) == len(TEXTS)
    for i, w in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256, r.groups) == w, TEXTS[i]
    assert align_tokenizers(docs.where("doc_id < 0"), TOKENIZERS).count() == 0


def test_alignment_of_a_folder(spark, tmp_path):
    texts = ["one two", None, "one two three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in align_tokenizers_job(spark, str(tmp_path)).collect())
    assert got == [(i, *w[:-1]) for i, w in enumerate(expected(texts))]
