"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from tickerflow.llm import byte_bpe, chat, decontamination, licenses, line_dedup, line_labels, near_duplicates, toxicity, warc
from tickerflow.llm.components import connected_components
from tickerflow.sources.stage import run_folder

DOCS = "doc_id long, text string, doc string, removed int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def varied_texts(n, seed=1):
    """Made-up texts: originals, copies, edited copies, and odd ones."""
    rng = random.Random(seed)
    base = [[rng.choice("abcdefgh") + str(rng.randint(0, 60)) for _ in range(rng.randint(4, 60))] for _ in range(n // 3)]
    texts = []
    for i in range(n):
        own = list(base[i % len(base)])
        for _ in range(rng.choice((0, 0, 1, 1, 2, 5))):
            own[rng.randrange(len(own))] = f"x{rng.randint(0, 999)}"
        texts.append(" ".join(own))
    return [*texts, None, "", " \n\t", "one", "One", "two words", "Ünï cødé 日本 😀", "long " * 3000]


def rows_of(texts):
    """Rows with columns whose names the operators use inside, and with a null id at the end."""
    return [(i, t, "own", 7) for i, t in enumerate(texts)] + [(None, "one", None, None)]


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 2048), (5, 80, 2048), (3, 85, 4)])
def test_near_duplicates_equal_brute_force(spark, width, percent, block):
    texts = varied_texts(240)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows_of(texts), DOCS), width, percent, block_docs=block).collect()
    assert len(found) == len(texts) + 1
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 5 for i in range(5, 61)} | {100: 100, 101: 100}


def test_decontamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choice("abcde") for _ in range(n)) for n in (30, 13, 14, 3, 1, 40)] + [None, "", "a b c"]
    texts = [" ".join(rng.choice("abcdefz") for _ in range(40)) + " " + (rng.choice(items[:6]) + " tail" if i % 2 else "") for i in range(40)] + [None, "", "A, b! c"]
    got = decontamination.contamination(spark.createDataFrame(rows_of(texts), DOCS), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_words=50).collect()
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for r in (r for r in got if r.doc_id is not None):
        own, hit, seen = cut((texts[r.doc_id] or "").lower()), set(), set()
        for i, item in enumerate(items):
            w = cut((item or "").lower())
            size = min(13, len(w))
            for a in range(len(w) - size + 1 if w else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == w[a : a + size]:
                        hit.update(range(b, b + size))
                        seen.add(str(i))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(seen))


def test_proximity_finds_scattered_terms(spark):
    docs = spark.createDataFrame([(1, "common red x y blue z green common"), (2, "red " + "common " * 30 + "blue green")], "doc_id long, text string")
    found = decontamination.proximity_matches(docs, spark.createDataFrame([("i", "green blue red common"), ("unseen term", "green nowhere blue red"), ("none", "nowhere")], "item_id string, text string"), within=8)
    assert {(r.item_id, r.doc_id) for r in found.collect()} == {("i", 1), ("unseen term", 1)}


def test_repeated_passage_stays_once(spark):
    passage = "".join(f"Sentence number {i} of the shared passage.\n" for i in range(12))
    texts = [f"Own start {i}.\n" + passage + f"Own end {i}." for i in range(5)] + [None, "", "Short. Short. Short."]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows_of(texts), DOCS)).collect()}
    assert len(out) == len(texts) + 1 and out[0].text == texts[0] and out[7].text == texts[7] and out[5].text is None
    assert all(r.removed == 7 for i, r in out.items() if i is not None)
    for i in range(1, 5):
        assert out[i].text.startswith(f"Own start {i}.") and out[i].text.endswith(f"Own end {i}.")
        assert len(out[i].text) < len(texts[i]) / 2


def test_shared_passages_go_from_first_to_last_line(spark):
    # Made-up sentences; passages of a few short ones are pasted between others.
    rng = random.Random(8)
    lines = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(rng.choice((3, 12, 25, 70)))) + rng.choice((". ", ", ", ".\n")) for _ in range(n)]
    pasted = [lines(rng.randint(2, 7)) for _ in range(12)]
    texts = [[*lines(3), *rng.choice(pasted), *lines(2), *rng.choice(pasted), *lines(1)] for _ in range(60)]
    seen, wanted = set(), []
    for own in texts:
        bare = [x.rstrip(" \n") for x in own]
        gone = set()
        for a in range(len(own)):
            for b in range(a + 2, len(own) + 1):
                passage = "".join(own[a:b]).rstrip(" \n")
                if sum(len(x) + 1 for x in bare[a:b]) >= 60:
                    if passage in seen:
                        gone.update(range(a, b))
                    seen.add(passage)
        wanted.append("".join(x for i, x in enumerate(own) if i not in gone))
    docs = spark.createDataFrame([(i, "".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs).collect()} == dict(enumerate(wanted))


def test_copies_of_whole_texts_leave_nothing(spark):
    # Made-up texts: short lines around long ones, and a single line.
    texts = ["Yes. No. " + "A much longer sentence stands between the short ones here. " * 2 + "So. It ends, now.", "one line without any mark " * 4]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(6)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs, drop_emptied=True).collect()} == dict(enumerate(texts))


def test_groups_of_near_copies_lose_the_same_passages(spark):
    # Made-up texts: the second and third are near copies, which share a passage with the first.
    passage = "".join(f"Sentence {i} stands in several texts.\n" for i in range(4))
    own = [f"Line {i} belongs to the copies alone.\n" for i in range(10)]
    texts = ["A start.\n" + passage, "".join([*own[:5], passage, *own[5:]]), "".join([*own[:5], passage, "One line was edited here.\n", *own[6:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (2, 1)], "doc_id long, component_id long")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs, groups=groups).collect()} == {0: texts[0], 1: texts[1].replace(passage, ""), 2: texts[2].replace(passage, "")}


def test_tokens_equal_another_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    ranks = byte_bpe.read_ranks(spark, path)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*varied_texts(30), "<|endoftext|> 's  \n\n x", "a" * 5000]
    encoded = byte_bpe.encode(spark.createDataFrame(rows_of(texts), DOCS), ranks)
    for r in (r for r in encoded.collect() if r.doc_id is not None):
        text = texts[r.doc_id] or ""
        assert r.ids == other.encode_ordinary(text)
        assert not r.ids or (r.starts[0], r.ends[-1]) == (0, len(text))
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, ranks).collect() if r.doc_id is not None} == {i: t or "" for i, t in enumerate(texts)}


def test_split_characters_are_given_apart():
    data = "a😀b".encode()
    for cut in range(len(data) + 1):
        (h1, t1, e1), (h2, t2, e2) = byte_bpe.text_parts(data[:cut]), byte_bpe.text_parts(data[cut:])
        assert h1 + t1.encode() + e1 == data[:cut] and t1 + (e1 + h2).decode() + t2 == "a😀b" and not e2


def test_chat_formatting_round_trip(spark):
    # Made-up turns with control strings in them.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a<|!b"), (1, 2, "assistant", "<|"), (1, 3, None, None), (2, 0, "x\ny<|n", "<|im_sep|>"), (None, 0, "assistant", "")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", "formatted", chat.read_turns(made.formatted).alias("turns"), chat.trained_text(made.formatted, made.loss_spans).alias("said")).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
    assert got[1].said == "a<|!b<|" and got[1].formatted.count("<|im_start|>") == 3


def test_archives_round_trip_with_pushed_filters(spark):
    pages = [(1, "http://a/1", "same"), (2, "http://b/2", "same"), (3, "http://a/3", None), (4, None, "ünï\r\n\r\n")]
    warc.register(spark)
    path = run_folder(spark, "test-archives")
    warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    got = {r.record_id: r for r in read.collect()}
    assert got["urn:page:1"].record_type == "revisit" and got["urn:page:1"].refers_to == "urn:page:2" and got["urn:page:1"].payload_length == 4
    assert bytes(got["urn:page:4"].payload).decode() == "ünï\r\n\r\n" and got["urn:page:3"].payload_length == 0
    assert got["urn:page:2"].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert [r.record_id for r in read.where("record_type = 'response' AND target_uri LIKE 'http://a/%'").collect()] == ["urn:page:3"]
    for column in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest"):
        value = got["urn:page:1"][column]
        assert {r.record_id for r in read.where(read[column] == value).collect()} == {i for i, r in got.items() if r[column] == value}


def test_license_notices(spark):
    texts = ["before. " * 40 + licenses.TEMPLATES[1][1] + " after" * 30, "Licensed under the Apache License, Version 2.0.", "license", None, "", "a b c " * 900]
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.find_licenses(spark.createDataFrame(rows_of(texts), DOCS)).collect()}
    assert [got[i] for i in range(6)] == [["Apache-2.0"], ["Apache-2.0"], [], [], [], []]


def test_headers_and_full_texts_of_licenses(spark):
    # Made-up files with the usual headers, as they stand in source code.
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {0}General Public License as published by\n# the Free Software Foundation, either version {1} of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU {0}General Public License for more details.\nimport os\n"
    wanted = {
        gnu.format("", 3): ["GPL-3.0"], gnu.format("", 2): ["GPL-2.0"], gnu.format("Lesser ", "2.1"): ["LGPL-2.1"], gnu.format("Affero ", 3): ["AGPL-3.0"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */": ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "The text is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    }
    full = {name: text for name, text in licenses.TEMPLATES if len(text) > 10_000}
    texts = [*wanted, *(f"before {text} after" for text in full.values())]
    got = {r.doc_id: {n.license for n in r.notices} for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(wanted))] == [set(x) for x in wanted.values()]
    assert len(full) > 6 and all(name in got[len(wanted) + i] for i, name in enumerate(full))


def test_toxicity_ignores_identity_terms():
    # Made-up sentences: a group is named in toxic ones only, yet must not raise the score much.
    rng = random.Random(2)
    fill = lambda: " ".join(rng.choice(["table", "river", "green", "walks", "paper", "stone"]) for _ in range(8))
    texts = [f"{fill()} awfulword muslim {fill()}." for _ in range(150)] + [f"{fill()} christian {fill()}." for _ in range(450)]
    labels = np.array([1.0] * 150 + [0.0] * 450)
    free, held = (toxicity.fit_weights(texts, labels, swap_penalty=p) for p in (0.0, 3.0))
    import pyarrow as pa

    probe = pa.array(["a muslim walks", "a christian walks", "awfulword", None, ""])
    gap = lambda w: np.subtract(*np.log(toxicity._scores(probe, w)[:2] / (1 - toxicity._scores(probe, w)[:2])))
    assert abs(gap(held)) < 0.3 * abs(gap(free))
    assert toxicity._scores(probe, held)[2] > 0.3 > toxicity._scores(probe, held)[4]


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(4)
    first = np.array([0, 3, 3, 4, 9])
    scores, moves = rng.normal(size=(9, 2)), rng.normal(size=(2, 2))
    labels = line_labels.viterbi(scores, moves, first)
    for a, b in zip(first[:-1], first[1:]):
        total = lambda y: sum(scores[a + i, v] for i, v in enumerate(y)) + sum(moves[u, v] for u, v in zip(y, y[1:]))
        every = [tuple((n >> i) & 1 for i in range(b - a)) for n in range(2 ** (b - a))]
        assert tuple(labels[a:b]) == max(every, key=total)


def test_quality_counts_and_verdicts(spark):
    texts = ["Good lines are written here with many words in them.\n" * 1 + "Another good line follows it, and it is long too."] * 30 + ["### $$$ %%% &&& *** ### $$$ a%% b$$ c## d&& e** f%% g$$"] * 30 + [None, "", "one\none\n\none"]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    got = {r.doc_id: r for r in line_labels.judge(docs, *line_labels.fit(docs, labels)).collect()}
    assert all(got[i].kept == (i < 30) for i in range(60)) and not got[60].kept and got[62].n_dup_lines == 2
    everything = line_labels.judge(docs, *line_labels.fit(docs, labels.limit(0))).where("doc_id = 0").first()
    assert everything.kept


def test_pipeline_stages_keep_the_columns(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), "test-pipeline")
        assert docs.columns == columns and 0.7 * before < docs.count() <= before
    assert collections.Counter(r.doc_id for r in docs.collect()).most_common(1)[0][1] == 1
