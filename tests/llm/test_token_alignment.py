"""Token alignment against a plain version on whole texts."""

import hashlib
import os
import random
from collections import Counter

from corvina.llm.token_alignment import ByteTokens, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "  two  blanks ", "a\tb\r\n\nc", "é 漢字 ß 🙂", "word " * 5000, "<|endoftext|> </s> <s>",
       "▁x", "<0x41>", "x" * 3000, "don't WE'LL 12345 --- ...", "\x00\x85  .", "é ﬁ"]


def plain_alignment(texts):
    """Counts and groups of every text by the definition."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = {ByteLevel().decode([c]): c for c in "abc"}
    assert letters == {c: c for c in "abc"}
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}
    links, out = [], []
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i)))
             for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text)] if text else []
        if any(b"".join(x for _, x in side) != whole for side in (a, b)):
            links.append([])
            out.append((0, 0, 0, ""))
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for n, (_, data) in enumerate(side):
                at += len(data)
                found[at] = n
            ends.append(found)
        shared = sorted(ends[0].keys() & ends[1].keys())
        links.append([(a[ends[0][e]][0], b[ends[1][e]][0]) for e in shared])
        groups, at_a, at_b = [], 0, 0
        for e in shared:
            groups.append(",".join(str(i) for i, _ in a[at_a:ends[0][e] + 1]) + "|"
                          + ",".join(str(i) for i, _ in b[at_b:ends[1][e] + 1]))
            at_a, at_b = ends[0][e] + 1, ends[1][e] + 1
        out.append((len(a), len(b), len(shared), ";".join(groups)))
    count = Counter(pair for own in links for pair in own)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n, n, sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), groups)
            for (n_a, n_b, n, groups), own in zip(out, links)]


def test_alignment_equals_the_plain_version(spark):
    rng = random.Random(3)
    words = ["the", "of", "Anblewh", "sttible", "œuvre", "x1", "don't", "-", "zwölf", "漢字"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, run long").repartition(3)
    wanted = plain_alignment(texts)
    # many small runs, merged three at a time
    got = align_tokens(docs, *FILES, partitions=5, run_links=300, fan_in=3).collect()
    assert len(got) == len(texts)
    for r in got:
        options = wanted[r.doc_id:r.doc_id + 1] if r.doc_id is not None else wanted[::50]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) in options
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
    assert align_tokens(docs.limit(0), *FILES).count() == 0
    assert {r.n_a for r in align_tokens(docs.where("text = ''"), *FILES).collect()} == {0}


def test_fast_encoder_equals_the_tokenizer():
    with open(FILES[0], encoding="utf-8") as f:
        tokens = ByteTokens(f.read())
    rng = random.Random(4)
    signs = "ab  \n\t'sdré漢٣½²_.- \u0085᠎​­\U0001f600\x1c\x1f́"
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 30))) for _ in range(20_000)]
    assert tokens.fast
    for text in texts + [" " * 200_000, "a" + "\n" * 50_000 + "b"]:
        assert tokens.encode(text) == tokens.plain.encode(text, add_special_tokens=False).ids, repr(text[:50])
