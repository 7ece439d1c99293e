"""Phrases, spelling variants and SentencePiece against brute-force versions and the library, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tickerflow.llm import phrases, sentence_pieces, spelling

DOCS = "doc_id long, text string, lang string, word string, n int"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows_of(texts, langs=("en",)):
    """Rows with columns whose names the operators use inside; every tenth row is repeated."""
    rows = [(i, t, langs[i % len(langs)], "own", 7) for i, t in enumerate(texts)]
    return rows + rows[::10]


def test_collocations_equal_brute_force(spark):
    rng = random.Random(4)
    draw = lambda: rng.choice(["new york city", "New York", "of the", *"abcdefg", "x, y", "a. b", "é日本", "stop\ngo\t on"])
    texts = [" ".join(draw() for _ in range(rng.randint(0, 40))) for _ in range(120)] + [None, "", " \t.,", "one"]
    docs = rows_of(texts, ("en", "de", None))
    # A small trie spills often, so phrases are merged from many runs.
    got = phrases.collocations(spark.createDataFrame(docs, DOCS).repartition(3), least_count=8, top=25, trie_phrases=50).collect()
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    wanted = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 8}
        held = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] <= a}
        scored = []
        for p, a in found.items():
            if p not in held:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        wanted += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:25])]
    assert len(wanted) > 40
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_burst_trie_keeps_all_counts():
    rng = random.Random(1)
    trie, wanted, got = phrases.BurstTrie(container_phrases=4), collections.Counter(), collections.Counter()
    for step in range(3000):
        phrase = b"".join(rng.choice(b"abcdef").to_bytes(8, "little") for _ in range(rng.randint(1, 5)))
        trie.add(phrase, 2)
        wanted[phrase] += 2
        if step % 700 == 0:
            left = trie.size // 2
            for p, n in trie.spill(keep=left):
                got[p] += n
            assert trie.size <= left
    rest = list(trie.spill())
    assert trie.size == 0
    got.update(dict(rest))
    assert got == wanted


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["letter", "letters", "lettres", "señora", "senora", "ångström", "backward", "aaaaaaa"]
    letters = "etsaéñ"
    for word in list(words):
        for _ in range(12):
            i = rng.randrange(len(word))
            words.append(word[:i] + rng.choice(["", letters[i % 6], letters[i % 6] + word[i]]) + word[i + 1 :])
    texts = [" 1".join(rng.choice(words[: rng.choice([4, 20, 200])]) for _ in range(30)).title() for _ in range(90)] + [None, "", "12 . -"]
    docs = rows_of(texts)
    counts = collections.Counter(w for _, t, *_ in docs for w in re.findall("[a-zÀ-ÿ]+", lower_ascii(t or "")))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(v, key=lambda x: (-known[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if known[b] >= 3 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.variants(spelling.vocabulary(spelling.letter_runs(spark.createDataFrame(docs, DOCS)), least_count=2), dominance=3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert len(form) > 10 and any(form[w] in form for w in form)
    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_spelling_variants_of_no_words(spark):
    assert spelling.variants(spelling.vocabulary(spelling.letter_runs(spark.createDataFrame([], DOCS)))).count() == 0


ODD_TEXTS = ["Hello  world ", "ﬁne Ａ½ é é ﷺ", "\x01​ tab\tline\r\n", "日本語が 각각 😀", "▁x ▁", " ", "", None, "<s> </s> <unk>", "a" * 3000, "long words " * 2000]


@pytest.fixture(scope="module")
def model(spark):
    return sentence_pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_pieces_equal_the_library_and_cover_their_bytes(spark, model, rule):
    if rule:
        # The same pieces behind one of the character maps that the library brings along.
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True)
        changed = ModelProto.FromString(model)
        changed.normalizer_spec.CopyFrom(ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec)
        model = changed.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode(spark.createDataFrame(rows_of(ODD_TEXTS), DOCS), model)
    rows = encoded.collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text)
        assert all(0 <= a <= b <= len(text.encode()) for a, b in zip(r.starts, r.ends))
        assert r.starts == sorted(r.starts) and r.ends == sorted(r.ends)
        if not rule:
            # A piece is the text it covers, but for blanks and characters that are cut into bytes.
            whole = [(library.id_to_piece(i), text.encode()[a:b]) for i, a, b in zip(r.ids, r.starts, r.ends) if not library.is_byte(i)]
            assert [p.replace("▁", " ").encode()[-len(t) :] if t else b"" for p, t in whole] == [t.replace("▁".encode(), b" ") for _, t in whole]
    back = sentence_pieces.decode(encoded, model).collect()
    assert all(r.text == library.decode(library.encode(ODD_TEXTS[r.doc_id] or "")) for r in back)


def test_pieces_of_an_empty_table(spark, model):
    assert sentence_pieces.decode(sentence_pieces.encode(spark.createDataFrame([], DOCS), model), model).count() == 0
