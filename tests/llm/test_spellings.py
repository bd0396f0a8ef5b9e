"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from newsflow.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def table(spark, words):
    return spark.createDataFrame(list(words.items()), "word string, n long")


@pytest.mark.parametrize("longest", [spellings.LONGEST, 6])
def test_variants_equal_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(spellings, "LONGEST", longest)
    rng = random.Random(longest)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))): rng.choice([1, 2, 20, 300, 4000])
             for _ in range(350)}
    words |= {"a" * k: 3 ** (k % 9) for k in range(28, 40)} | {"ab" * 20 + "c" * k + "ba" * 20: 5 for k in range(4)}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    got = spellings.variants(table(spark, words)).collect()
    assert len(got) == len(words)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root, r.form_n) == (
            words[r.word], len(near[r.word]), form[r.word], root, words.get(form[r.word])), r


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straßen STRASSEN straßen", "x" * 5000 + " short", "ÉCLAIRS Éclairs éclairs", "abcdefg1abcdefg"] * 2
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]", lambda m: m[0].lower(), w)]
                   if len(w) > 6)
    assert {r.word: r.n for r in spellings.word_counts(docs).collect()} == want
    assert want["Éclairs"] == 4 and want["éclairs"] == 2
    assert spellings.variants(spellings.word_counts(docs.limit(0))).collect() == []
