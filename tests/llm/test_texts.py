"""Text operators against plain Python versions, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from newsflow.llm import byte_bpe, byte_network, chat, jaccard, licences, packing, quality_rules, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n ", "a", "x " * 40, "one two three four five six seven eight nine " * 3, "É\n\nÉ\nb", "ab\n" * 5]


def docs(spark, texts):
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def statistics(text):
    words = WORD.findall(text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {k for v in places.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("ab") for _ in range(rng.randrange(30))) for _ in range(60)]
    got = quality_rules.text_statistics(docs(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == statistics(r.row.text)


def test_rules_find_shouting(spark):
    # Made-up good and bad texts.
    rng = random.Random(2)
    words = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(40)) for _ in range(300)]
    rows = docs(spark, [t.upper() + "!" if i % 3 == 0 else t for i, t in enumerate(words)])
    labels = rows.selectExpr("doc_id", "int(doc_id % 3 != 0) as quality")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(rows, labels))
    judged = quality_rules.text_statistics(rows).select("row.doc_id", rules.verdict().alias("good")).collect()
    assert all(r.good == (r.doc_id % 3 != 0) for r in judged)
    assert quality_rules.learn_rules(quality_rules.labelled_statistics(rows, labels.where("false"))).rules == ()


def grouped(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_groups(spark, words, percent):
    rng = random.Random(words)
    texts = ODD + [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 5, 11, 12, 20, 22, 40, 90])))
                   for _ in range(60)]
    for _ in range(400):
        w = (rng.choice(texts) or "").split()
        if w and rng.random() < 0.8:
            w[rng.randrange(len(w))] = f"e{rng.randrange(5)}"
        texts.append(" ".join(w))
    got = jaccard.similar_groups(docs(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == grouped(texts, words, percent)


def test_licences(spark):
    texts = ["Released under the MIT License.", "the mit\nlicense, MIT LICENSE", "All rights reserved.", *ODD]
    scanned = licences.scan(docs(spark, texts))
    order = licences.token_order(scanned)
    got = {r.i: r for r in scanned.selectExpr("row.doc_id as i", "places", "lines", "n_words").select(
        "i", "n_words", "places.at", licences.containment(order, 0.9)["label"].alias("notices")).collect()}
    assert (got[0]["at"], got[0].notices) == ([3], ["mit"])
    assert (got[1]["at"], got[1].notices, got[1].n_words) == ([1, 3], [], 5)
    assert got[2].notices == ["all-rights-reserved"]


def test_licence_notices_wrap_and_stay_together(spark):
    bsd = ("Copyright (c) 2020\n * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions are met:")
    mpl = "This file is subject to the terms of the Mozilla Public\nLicense, version 2.0."
    texts = [bsd, mpl, "all of us " + "x " * 50 + "have rights " + "y " * 50 + "reserved", "All\nrights reserved", *ODD]
    scanned = licences.scan(docs(spark, texts)).select("row.doc_id", "lines")
    got = {r.doc_id: r.notices for r in scanned.select(
        "doc_id", licences.containment(licences.token_order(scanned), 0.9)["label"].alias("notices")).collect()}
    assert [got[i] for i in range(5)] == [["bsd"], ["mpl"], [], ["all-rights-reserved"], []]


#: Openings of licence texts and file headers as they stand in source files.
HEADERS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "apache": "// SPDX-License-Identifier: Apache-2.0",
    "apache,mit": "# SPDX-License-Identifier: MIT OR Apache-2.0",
    "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "": "You can redistribute this program to any person free of charge, and the terms of use are in the files.",
}


def plain_labels(text, threshold):
    """Labels of notices found by comparing every block of the text with every notice."""
    words, found = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (text or "").lower()), set()
    for label, notices in licences.NOTICES.items():
        for notice in map(str.split, notices):
            size = math.ceil(len(notice) / threshold - 1e-9)
            if any(len(set(notice) & set(words[k : k + size])) >= threshold * len(set(notice)) - 1e-9
                   for k in range(len(words))):
                found.add(label)
    return sorted(found)


def test_licence_headers_equal_brute_force(spark):
    rng = random.Random(8)
    notices = [n.split() for some in licences.NOTICES.values() for n in some]
    mixed = []
    for _ in range(150):
        # Made-up texts: notices with words left out, exchanged or pushed apart.
        words = [w for n in rng.sample(notices, 2) for w in n if rng.random() > 0.05]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice(["the", "x", "license", "software"]))
        mixed.append(" ".join(words))
    texts = [*HEADERS.values(), *mixed, *ODD]
    scanned = licences.scan(docs(spark, texts)).select("row.doc_id", "lines").checkpoint()
    got = {r.doc_id: r.labels for r in scanned.select(
        "doc_id", licences.containment(licences.token_order(scanned), 0.9)["label"].alias("labels")).collect()}
    assert [",".join(got[k]) for k in range(len(HEADERS))] == list(HEADERS)
    assert got == {k: plain_labels(t, 0.9) for k, t in enumerate(texts)}


def test_positional_filter(spark):
    rows = spark.createDataFrame([("b", ["a", "b", "c"]), ("b", ["b", "c", "d"]), ("c", ["b", "c", "d"])],
                                 "token string, near array<string>")
    able = licences.can_begin(rows.token, rows.near, ["b", "c", "d"], ["a", "b", "c", "d"], 3)
    assert [r[0] for r in rows.select(able).collect()] == [False, True, False]


def test_keys_of_texts_move_once(spark, tmp_path):
    # Texts 1 and 2 may share enough under key 7; text 3 has too few elements left, and nobody else has key 8.
    rows = [(7, 10, 1, 10), (7, 9, 2, 10), (7, 3, 3, 10), (8, 10, 1, 10)]
    path = str(tmp_path / "keyed")
    (spark.createDataFrame([([{"key": k, "rest": r}], d, n) for k, r, d, n in rows],
                           "e array<struct<key:bigint,rest:int>>, doc_id long, size long").write.parquet(path))
    keyed = spark.read.parquet(path).selectExpr("inline(e)", "doc_id", "size")
    lists = jaccard._shared_lists(keyed, 80)
    assert sorted(map(tuple, lists.collect())) == [(7, 9, 2, 10), (7, 10, 1, 10)]
    plan = lists._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") == 2 and plan.count("ReusedExchange") == 1


def test_byte_bpe_equals_tiktoken():
    data = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    ranks = byte_bpe.read_ranks(data)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    cache, tokens, _ = byte_bpe.encoder(data)
    rng = random.Random(6)
    parts = ["ing", " ", "  ", "\n", "tion", "é", "日本", "😀", "'s", "42", "==", "a", "B", " ", "̀"]
    for text in ["", "a" * 3000, *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000))]:
        ids = np.frombuffer(cache.ids(text), "<u4").tolist()
        assert ids == plain.encode_ordinary(text)
        assert "".join(byte_bpe.decode(ids, tokens, step=3)) == text


def test_packing_places_every_token_once(spark):
    rng = random.Random(7)
    texts = [None, "", *("x" * int(rng.paretovariate(0.6) * 9) for _ in range(700))]
    cache = lambda text: np.frombuffer(text.encode(), np.uint8).astype("<u4").tobytes()
    rows = packing.pack(packing.token_pieces(docs(spark, [t and t[:9000] for t in texts]), cache, 64), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {i: sum(n for _, n, _ in v) for i, v in by_doc.items()} == {i: len((t or "")[:9000]) + 1 for i, t in enumerate(texts)}
    for pieces in (*by_doc.values(), *by_sequence.values()):
        at = 0
        for start, length, *_ in sorted(pieces):
            assert start == at
            at += length
    filled = [sum(n for _, n in v) for v in by_sequence.values()]
    assert max(filled) <= 64 and sum(64 - n for n in filled) <= 0.02 * sum(filled) + 64
    assert packing.pack(packing.token_pieces(docs(spark, ["a"]).where("false"), cache, 64), 64).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns whose texts are marks of chat templates.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|><<SYS>>", "", None, "a\nb"]
    assert all(chat.unescape(chat.escape(t)) == t for t in texts if t)
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    r = chat.conversation_digests(chat.format_turns(chat.text_turns(turns))).first()
    learned = "".join(t or "" for t in texts[1::2])
    assert (r.n_turns, r.loss_chars, r.loss_sha256) == (6, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_attachments():
    visitor = chat.PartVisitor()
    parts = [{"type": "text", "text": "see <|"}, {"type": "image", "ref": "a.png", "width": 56, "height": 29},
             {"type": "audio", "seconds": 2.0}, {"type": "document", "pages": 2}, None]
    assert "".join(map(visitor.visit, parts)) == "see <\\|<|image:1|><|audio:2|><|document:3|>"
    assert [a["tokens"] for a in visitor.attachments] == [4, 50, 3000]
    # Made-up texts that form a mark of the template only together.
    split = [{"type": "text", "text": "x<"}, {"type": "other", "text": "|end|"}, None, {"type": "text", "text": ">"}]
    flat = chat.PartVisitor().flatten([*split, parts[1], *split])
    assert flat == "x<\\|end|><|image:1|>x<\\|end|>"
    assert chat.unescape(flat.split("<|image:1|>")[0]) == "x<|end|>"


def test_surrogates(spark):
    # Made-up personal data.
    texts = ["write to ann.lee7@mail.example.com or 12.34.56.78", "ANN: ann.lee7@mail.example.com, +1 (386) 555-3733",
             "card 4111111111111111 and Mrs. Keller met Mr. Stone", "nothing here, version 2.0", None, ""]
    rows = surrogates.replace_private(docs(spark, texts), b"key").orderBy("doc_id").collect()
    assert [r.text for r in rows[3:]] == texts[3:] and {r.n_words for r in rows} == {"z"}
    mail = re.search(r"\S+@\S+\.example", rows[0].text)[0]
    assert mail in rows[1].text and not re.search("ann.lee7|12.34.56.78|386|4111111111111111|Keller|Stone", str(rows))
    card = re.search(r"\d{16}", rows[2].text)[0]
    assert surrogates._check_digit(list(card[:-1])) == int(card[-1])
    assert re.search(r"Mrs\. \w+ met Mr\. \w+", rows[2].text)
    own = surrogates.Surrogates(b"key")
    assert len({own.of("secret", f"{i:03d}") for i in range(1000)}) == 1000


def test_mentions_of_one_name_agree(spark):
    # Made-up names.
    texts = ["John Stone came. Mr. John Stone spoke; Mr. Stone's dog and Dr. Stone left. Stone, John.", "Mrs. Stone"]
    first, second = (r.text for r in surrogates.replace_private(docs(spark, texts), b"key").orderBy("doc_id").collect())
    given, family = first.split()[:2]
    assert first == texts[0].replace("John", given).replace("Stone", family) and second == f"Mrs. {family}"
    assert given != "John" and family != "Stone"


@pytest.mark.parametrize("value", [
    # Made-up numbers and secrets.
    "415-555-0123", "(415) 555-0123", "415.555.0123", "+33 1 23 45 67 89", "01 23 45 67 89", "+44 (0)20 7946 0958",
    "+1 (743) 555-3824", "+49 30 1234567", "030 1234567", "8 (495) 123-45-67", "DE89 3704 0044 0532 0130 00",
    "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606", "078-05-1120", "12345678Z", "AB 12 34 56 C",
    "112-233-445 95"])
def test_forms_of_numbers(value):
    assert [value] == [m.value for m in surrogates.find(f"call {value}, or write")]
    changed = surrogates.Surrogates(b"key").of(surrogates.find(value)[0].kind, value)
    assert changed != value and re.sub(r"\w", "x", changed) == re.sub(r"\w", "x", value)


@pytest.mark.parametrize("before", ["api_key: ", "secret = ", "password=", "token = \"", "\"api_key\": \"", "API-KEY='", "Secret:"])
def test_forms_of_secrets(before):
    # A made-up secret.
    assert [m.value for m in surrogates.find(f"x {before}hunter2hunter2\" y")] == ["hunter2hunter2"]


def test_names_with_one_surrogate_draw_again(spark):
    # Made-up names, enough of them for some to draw the same surrogate.
    rng = random.Random(10)
    names = sorted({"Mr. " + "".join(rng.choices("abcdefghijk", k=6)).capitalize() for _ in range(500)})
    rows = docs(spark, names)
    assert surrogates.clashing(rows, b"key").count() > 0
    assert len({r.text for r in surrogates.replace_private(rows, b"key").collect()}) == len(names)


def test_network_learns_held_out_texts():
    # Made-up good and bad texts.
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("etaoin", k=5)) + ("%%" if i % 2 else "") for _ in range(60)) for i in range(240)]
    labels = np.array([1 - i % 2 for i in range(240)])
    network = byte_network.train(texts[:160], labels[:160])
    assert ((byte_network.score(texts[160:], network) > 0.5) == labels[160:]).mean() > 0.95
    assert len(byte_network.score([None, "", "é" * 200_000], network)) == 3


def test_any_number_of_family_names_finds_surrogates(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("abcdefgh") for _ in range(8)).capitalize() for _ in range(10_000)}
    rows = docs(spark, [f"Mr. {n}" for n in names]).withColumnRenamed("n_words", "_new")
    assert len({r.text for r in surrogates.replace_private(rows, b"key").collect()}) == len(names)


def test_only_capitalised_words_are_names():
    # Made-up sentences.
    for text in ("Madame était là. Il était tard.", "Frau öffnete die Tür", "г-жа ёлка"):
        assert surrogates.find(text) == []
    assert [m.value for m in surrogates.find("Mr. J. Stone met Dr. Martin L. King.")] == ["m Stone", "m Martin", "m King"]
    own = surrogates.Surrogates(b"newsflow")
    for (_, gender), names in surrogates._NAMES.items():
        assert all(own.of("given", f"{gender} {name}") != name for name in names.split())
