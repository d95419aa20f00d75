"""Operators for training text on small rows made up for the tests, against
brute-force versions, with odd rows among them."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvina.llm import (components, decontamination, language_model, languages, licenses,
                         near_copies, packing, repeated_lines, toxicity, urls, vector_search)

SCHEMA = "doc_id long, text string, words string, node long"


def _docs(spark, texts):
    """Extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)


def _sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n ", "a", "é 漢字 ß", "word " * 30_000]


def test_packing_keeps_every_token_under_every_capacity(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "Don't STOP,  now!\tÀ la carte", "<|endoftext|> x", *map(str, range(200))]
    pieces = packing.token_pieces(_docs(spark, texts), path, capacity=64, keep_ids=True)
    got = packing.pack(pieces, 64, max_documents=5, max_attention=3000, group_items=50).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = got[got.doc_id == doc_id].sort_values("piece")
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for part in own["ids"] for i in part] == ids
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert len(sequence) <= 5 and sequence.length.sum() <= 64
        assert (sequence.length ** 2).sum() <= 3000 or len(sequence) == 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_accented_and_marked_words_skip_the_clean_up():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokens = packing.TokenBytes(f.read())
    chunks = [f"Zo{chr(c)}x{end}" for c in range(0x80, 0x100) for end in ("", "###", ".*[$", "'s!")]
    for chunk in chunks:
        ids = tokens.tokenizer.encode(chunk, add_special_tokens=False).ids
        assert tokens[chunk] == np.asarray(ids, "<u4").tobytes(), chunk
    tokens["###"]
    tokens.tokenizer = None
    assert tokens["Élève###"] == tokens["élève"] + tokens["###"]


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_equal_brute_force(spark, words):
    rng = random.Random(words)
    texts = [*ODD, "a", "b c"]
    for _ in range(12):
        first = _sentence(rng, 80).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(first)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(999)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    part = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            part = [part[i] if p == part[j] else p for p in part]
    smallest = {p: part.index(p) for p in part}
    got = {r.doc_id: r for r in near_copies.near_groups(_docs(spark, texts), words).collect()}
    assert {i: smallest[p] for i, p in enumerate(part)} == {
        i: r.component_id for i, r in got.items()}
    assert all(got[i].n_shingles == len(s) for i, s in enumerate(sets))


def test_shingles_are_handed_on_a_few_texts_at_a_time(spark, monkeypatch):
    docs, steps = _docs(spark, ["a"]), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda _, step, schema: steps.append(step))
    near_copies.signatures(docs, 2)
    near_copies.shingle_sets(docs, 2)
    texts = pa.record_batch({"doc_id": range(1000), "text": [f"a b {i}" for i in range(1000)]})
    for step in steps:
        sizes = [batch.num_rows for batch in step(iter([texts]))]
        assert sum(sizes) == 1000 and max(sizes) <= 256
    assert len(steps) == 2


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    got = {tuple(r) for r in components.components(edges).collect()}
    assert got == {(i, 0) for i in range(41)} | {(98, 98), (99, 98)}


def test_lines_go_if_an_earlier_one_is_a_word_away(spark):
    long = "one two three four five six seven eight nine ten"
    texts = [f"{long}\nshort line", None, "", f"{long} more\nkept here\n\n  short line ",
             long.replace("five", "5"), long.replace("five", "5").replace("six", "6"), "short lines"]
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    # the sixth is two words from the first, but one from the fifth
    assert [got[i].text for i in range(7)] == [texts[0], None, "", "kept here\n", "", "", "short lines"]
    assert [got[i].lines_removed for i in range(7)] == [0, 0, 0, 2, 1, 1, 0]
    assert repeated_lines.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def test_a_line_of_ten_words_goes_after_one_of_nine(spark):
    nine = "one two three four five six seven eight nine"
    texts = [nine, f"{nine} ten", nine.replace("two", "2"), "a b c d e f g h i j", "a b c d e f g h i"]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [texts[0], "", *texts[2:]]


def test_masks_see_every_passage_with_a_fifth_changed():
    for length, changed in ((12, 2), (15, 3)):
        for places in combinations(range(length), changed):
            assert any(all(mask[i] == "0" or at + i not in places for i in range(len(mask)))
                       for mask in decontamination.MASKS for at in range(length - len(mask) + 1))


def test_passages_equal_brute_force_over_changed_places():
    rng = random.Random(5)
    cases = [(15, places) for n in (1, 2, 3) for places in combinations(range(15), n)]
    cases += [(n, rng.sample(range(n), rng.randrange(n // 2))) for n in (4, 11, 12, 20, 30) * 60]
    for length, places in cases:
        item = np.arange(length)
        text = np.concatenate([[-1, -1], np.where(np.isin(item, places), -1, item), [-1]])
        equal, least = text[2:-1] == item, min(12, length)
        found = any(5 * equal[i:j].sum() >= 4 * (j - i)
                    for i in range(length) for j in range(i + least, length + 1))
        same, start, n = decontamination.equal_share(text, item, 2)
        assert (n > 0) == found
        if found:
            assert n >= least and 5 * same >= 4 * n and same == equal[start - 2:start - 2 + n].sum()
    # the fourth of 15 words changed
    assert decontamination.equal_share(np.where(np.arange(15) == 3, -1, np.arange(15)),
                                       np.arange(15), 0) == (14, 0, 15)


def test_benchmark_passages_are_found_with_changed_words(spark):
    rng = random.Random(3)
    item = _sentence(rng, 30)
    changed = item.split()
    changed[4] = changed[11] = changed[20] = "other"
    texts = [*ODD, f"{_sentence(rng, 50)} {item.upper()} {_sentence(rng, 9)}", " ".join(changed),
             _sentence(rng, 200), "say four short words ok"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "four short words")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_words, r.n_equal)
           for r in decontamination.benchmark_overlaps(_docs(spark, texts), benchmark).collect()}
    assert got == {(6, 1): (50, 30, 30), (7, 1): (0, 30, 27), (9, 4): (1, 3, 3)}
    assert decontamination.benchmark_overlaps(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_url_cascade_is_exact(spark):
    hosts = [f"h{i}.example.net" for i in range(3000)]
    listed = {h for i, h in enumerate(hosts) if i % 7 == 0}
    rows = list(enumerate([f"https://{h.upper()}/x?q" for h in hosts] + [None, "no url", "a://b.org"]))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = urls.judge_urls(pages, F.regexp_extract("host", r"^h(\d+)", 1).try_cast("int") % 7 == 0)
    got = {r.page_id: r for r in got.collect()}
    assert all((got[i].verdict == "block") == (h in listed) for i, h in enumerate(hosts))
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (3000, 3001, 3002)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow")]


def test_url_rules_longest_wins(spark):
    asked = {"http://a.example.org/es/1": ("example.org/es/", "block"), "http://x.org/": ("org/", "allow"),
             "http://example.org/en/2": ("org/", "allow"), "http://notorg/": (None, "allow"),
             "http://b.com/de/": ("com/de/", "block"), "http://casino-x.com/fr/": ("com/fr/", "allow"),
             "http://casino-x.com/en/": (None, "block")}
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(asked))] == list(asked.values())


def test_licences(spark):
    texts = [*ODD, "Text.\nReleased under the MIT License.\nMore.", "A licence to fish.",
             "This work is licensed under the GNU General Public License, version 3. "
             "All rights reserved.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of it."]
    got = {r.doc_id: r.licences for r in licenses.recognise_licences(_docs(spark, texts)).collect()}
    assert [got[i] for i in range(6, 10)] == [["MIT"], [], ["GPL-3.0", "all rights reserved"], ["MIT"]]
    assert all(got[i] == [] for i in range(6))


# Licence texts as files carry them; the holder is made up for the test.
BSD_3 = """Copyright (c) 2020, Ann Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """ISC License
Copyright (c) 2020 Ann Example
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU General Public License for more details.
"""
MIT = """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def test_licences_wrapped_over_lines(spark):
    full = {BSD_3: ["BSD-3-Clause"], ISC: ["ISC"], GPL_3: ["GPL-3.0-or-later"], MIT: ["MIT"],
            MPL_2: ["MPL-2.0"], GPL_3.replace("Foundation, either version 3", "Foundation; either version 2"):
            ["GPL-2.0-or-later"], " ".join(GPL_3.split()): ["GPL-3.0-or-later"]}
    signs = ["", "# ", " * ", "// ", ";; ", "; ", "-- ", "! ", "% "]
    cases = [("\n".join(sign + line for line in text.split("\n")), names)
             for text, names in full.items() for sign in signs]
    cases += [(BSD_3.replace("\n", "\r\n"), ["BSD-3-Clause"]),
              ("MIT License\nApache License 2.0\nMozilla Public License 2.0", ["Apache-2.0", "MIT", "MPL-2.0"]),
              ("Creative Commons Attribution-NonCommercial 4.0", ["CC-BY-NC"]),
              ("GNU General Public License. Either version 3 or any later version.", ["GPL-3.0-or-later"]),
              ("All rights\nreserved", ["all rights reserved"])]
    docs = _docs(spark, [text for text, _ in cases])
    got = {r.doc_id: r.licences for r in licenses.recognise_licences(docs).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    parts = {"aa": "ba ne ti lo", "bb": "kur zak vog dri", "cc": "née çat ûle oèt"}
    rows = [(i, " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(list(parts) * 20)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None)],
                                 "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert languages.learn_languages(docs.limit(0)).decide("text") == ("und", 0.0)


def test_toxicity_learns_beyond_its_voters(spark):
    rng = random.Random(2)
    # "blarg" is an invented insult that no voter knows
    rows = [(i, _sentence(rng, 30) + (" you stupid blarg" if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert model.score("what a Blarg!") > model.score("what a day") < 0.5
    assert model.score("stupid blarg") > 0.5
    odd = _docs(spark, ODD).select(toxicity.toxicity(model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert toxicity.learn_toxicity(docs.drop("toxic").limit(0), docs.limit(0)).score("x") == 0


def test_label_model_equals_one_document_after_another():
    """Patterns with counts against single documents, and judgements that don't vote."""
    rng = random.Random(5)
    truth = [i % 4 == 0 for i in range(2000)]
    cast = [[int(rng.random() < (0.6, 0.5, 0.4)[v] * (1 if t else 0.03)) for v in range(3)] for t in truth]
    judged = [int(t) if i < 600 else None for i, t in enumerate(truth)]
    patterns = sorted(set(map(tuple, cast)))
    counts = Counter((tuple(c), j) for c, j in zip(cast, judged))
    got = dict(zip(patterns, toxicity.posterior_labels(
        np.array(patterns, float), np.array([[counts[p, j] for j in (None, 0, 1)] for p in patterns]))))
    share = [(151) / (610)] * 2000
    for _ in range(25):
        mass = [s if j is None else j for s, j in zip(share, judged)]
        n = sum(mass), 2000 - sum(mass)
        rates = [[(sum(m * c[v] for m, c in zip(side, cast)) + 0.02) / (total + 1) for v in range(3)]
                 for side, total in ((mass, n[0]), ([1 - m for m in mass], n[1]))]
        odds = [math.log((n[0] + 1) / (n[1] + 1)) + sum(
            math.log(rates[0][v] / rates[1][v]) for v in range(3) if c[v]) for c in cast]
        share = [1 / (1 + math.exp(-o)) for o in odds]
    assert all(abs(got[tuple(c)] - s) < 1e-6 for c, s in zip(cast, share))
    hidden = [got[tuple(c)] > 0.5 for c in cast[600:]]
    assert sum(h for h, t in zip(hidden, truth[600:]) if t) > 0.8 * sum(truth[600:])


def test_voters_find_toxic_texts_that_nobody_judged(spark):
    rng = random.Random(3)
    # "gnarf" and its endings are invented insults that no lexicon has
    rows = [(i, _sentence(rng, 30) + (rng.choice([" stupid idiot", " gnarfel gnarfix"]) if i % 5 == 0 else ""),
             int(i % 5 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    found = {r.doc_id: r.score >= 0.5 for r in docs.select("doc_id", toxicity.toxicity(model).alias("score")).collect()}
    assert sum(found[i] == bool(t) for i, _, t in rows) >= 0.97 * len(rows)


def test_lines_go_from_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "the same line", "x", 7) for i in range(2)],
                                 "doc_id long, text string, gone string, lines_removed int")
    got = sorted(map(tuple, repeated_lines.drop_repeated_lines(docs).collect()))
    assert got == [(0, "the same line", "x", 0), (1, "", "x", 1)]


def test_nearest_vectors_equal_brute_force_with_ties(spark):
    x = np.random.default_rng(0).standard_normal((300, 16))
    x[100:140] = x[7]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [math.nan] * 16), (1003, [None] * 16), (1004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for query in range(0, 300, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query),
                                         key=lambda r: r.rank)] == list(np.lexsort((range(300), -score))[:5])
    assert {r.query_id for r in got} == set(range(0, 300, 50))


def test_text_probabilities(spark):
    rng = random.Random(4)
    texts = ["a b c d " * rng.randrange(3, 9) + _sentence(rng, 20) for _ in range(80)] + ODD
    docs = _docs(spark, texts)
    training = F.expr("doc_id % 4 > 0")
    words = [(text or "").encode().lower().split() + [b""] for text in texts]
    counts = Counter(w for i, x in enumerate(words) if i % 4 for w in x)
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    for i, x in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(x), sum(w in counts for w in x), total)
    # the model uses what came before
    held_out = [got[i] for i in range(0, 80, 4)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_stages_tell_rows_apart_without_ids(spark, tmp_path):
    """Null and repeated ``doc_id`` s."""
    rng = random.Random(7)
    a, b, c, leak = (_sentence(rng, 30) for _ in range(4))
    rows = [(None, a), (1, b), (1, b), (None, a), (1, c), (None, leak)]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)],
                                 "doc_id long, text string, row_id long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    assert sorted(r.row_id for r in left.collect()) == [0, 1, 4, 5]
    left = corpus_pipeline.without_benchmark(spark, left, str(tmp_path))
    assert {r.row_id: (r.doc_id, r.text) for r in left.collect()} == {0: rows[0], 1: rows[1], 4: rows[4]}


def test_pipeline_returns_the_tokens_of_each_text_once(spark, tmp_path):
    """Null and repeated ``doc_id`` s included."""
    from tokenizers import Tokenizer

    rng = random.Random(6)
    kept = [(None, _sentence(rng, 40)), (None, _sentence(rng, 3000)), (1, _sentence(rng, 40)),
            (1, _sentence(rng, 50)), (2**60 + 1, _sentence(rng, 30))]
    leak, copied = _sentence(rng, 20), _sentence(rng, 40).split()
    # near copies: several words changed, so that their lines aren't taken for the same
    near = copied[:1] + ["other"] + copied[2:-2] + ["words"] + copied[-1:]
    documents = [*kept, kept[2], kept[0], (None, leak), (1, leak + " more"),
                 (3, " ".join(copied)), (3, " ".join(near))]
    tables = {"documents": (documents, "doc_id long, text string"),
              "labels": ([(1, 0), (1, 0)], "doc_id long, toxic int"),
              "benchmark": ([(1, leak)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, lengths = {}, Counter()
    for r in sorted(got, key=lambda r: (r.row_id, r.piece)):
        found.setdefault((r.row_id, r.doc_id), []).extend(r.ids)
        lengths[r.sequence_id] += r.length
    assert [(doc_id, ids) for (_, doc_id), ids in found.items()] == [
        (doc_id, plain.encode(text, add_special_tokens=False).ids + [0])
        for doc_id, text in [*kept, (3, " ".join(copied))]]
    assert max(lengths.values()) <= 2048
