"""Licence scan: text blocks that contain a known licence notice.

An exact containment join between blocks of every text and a fixed set of
notices. Blocks overlap, run across line breaks and are about as long as the
notice (length filter). Tokens are ordered by how often they occur in the whole
corpus, rarest first. A block that shares enough tokens with a notice holds one
of the notice's rarest (prefix filter), and enough tokens from the first shared
one on, in that order (positional filter). Only blocks around such places are compared.

Separately, places where a licence's name stands in the text are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names whose words, standing consecutively, name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by label, as authors put them into texts: file headers, openings of licence texts and identifiers.
NOTICES = {
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "spdx license identifier mit",
    ],
    "apache": [
        "licensed under the apache license version 2 0",
        "spdx license identifier apache 2 0",
        "spdx license identifier mit or apache 2 0",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        "spdx license identifier gpl",
    ],
    "lgpl": [
        "gnu lesser general public license",
        "spdx license identifier lgpl",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "spdx license identifier bsd",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "spdx license identifier isc",
    ],
    "mpl": [
        "subject to the terms of the mozilla public license version 2 0",
        "spdx license identifier mpl",
    ],
    "cc-by-nc": [
        "licensed under cc by nc 4 0",
        "licensed under a creative commons attribution noncommercial",
    ],
    "cc-by-sa": [
        "licensed under cc by sa 4 0",
        "licensed under a creative commons attribution sharealike",
    ],
    "all-rights-reserved": ["all rights reserved"],
}

#: ASCII characters that stand between words: all but digits and letters.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def _phrase_places(words: str, phrases: dict[str, str]) -> Column:
    """(at, label) structs of every place where a phrase starts, in text order."""
    def starts(word: Column, i: Column) -> Column:
        found = F
        for phrase, label in phrases.items():
            first, *rest = phrase.split()
            here = word == first
            for k, other in enumerate(rest, 1):
                here = here & F.coalesce(F.get(words, i + k) == other, F.lit(False))
            found = found.when(here, F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
        return found

    return F.filter(F.transform(words, starts), lambda place: place.isNotNull())


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
         notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``row``, each input row as a struct, with its words, phrase places and notice tokens.

    Letters A-Z are lower-cased. ``places`` is null where no phrase occurs;
    ``lines`` holds the notices' tokens of all lines in one sequence, each with its
    word number in the text. Null texts count as empty.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    known = sorted({w for some in notices.values() for notice in some for w in notice.split()})
    last_words = {phrase.split()[-1] for phrase in phrases}
    lower = docs.select(F.struct("*").alias("row"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("t"))
    named = F.lit(False)
    for word in sorted(last_words):
        named = named | F.col("t").contains(word)
    words = lower.select("row", named.alias("named"), _words(F.col("t")).alias("w"))
    return words.select(
        "row", F.size("w").cast("long").alias("n_words"),
        F.when(F.col("named"), _phrase_places("w", phrases)).alias("places"),
        F.filter(F.transform("w", lambda word, i: F.when(word.isin(known), F.struct(i.alias("at"), word.alias("token")))),
                 lambda mark: mark.isNotNull()).alias("lines"))


def token_order(scanned: DataFrame) -> list[str]:
    """The notices' tokens by how often they occur, rarest first; ties by name."""
    counts = (scanned.select(F.explode("lines.token").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "token").collect())
    return [r.token for r in counts]


def containment(order: list[str], threshold: float, notices: dict[str, list[str]] | None = None) -> Column:
    """(label, share) of every licence with a notice of which some block holds ``threshold`` or more of the tokens.

    A block has as many words as the notice, divided by the threshold. ``share``
    is that of the licence's best notice."""
    place = {token: k for k, token in enumerate(order)}
    found = []
    for label, some in sorted((notices or NOTICES).items()):
        shares = []
        for notice in some:
            tokens = sorted(set(notice.split()), key=lambda t: (place.get(t, -1), t))
            need = math.ceil(threshold * len(tokens) - 1e-9)
            longest = math.ceil(len(notice.split()) / threshold - 1e-9)
            # Most texts lack some of the tokens altogether, and no block of them is looked at.
            enough = F.size(F.array_intersect("lines.token", F.lit(tokens))) >= need
            shares.append(F.when(enough, _best_share(tokens, order, need, longest)))
        found.append(F.struct(F.lit(label).alias("label"), F.array_max(F.array(*shares)).alias("share")))
    return F.filter(F.array(*found), lambda m: m["share"] >= threshold)


def can_begin(token: Column, near: Column, tokens: list[str], order: list[str], need: int) -> Column:
    """Whether ``token`` can be the rarest that a block among the tokens ``near`` shares with a notice.

    ``tokens`` are the notice's, rarest first. From that token on, both the notice
    and the block must have ``need`` tokens left."""
    possible = F.lit(False)
    for first in tokens[: len(tokens) - need + 1]:
        if first in order:
            left = F.array_intersect(near, F.lit(order[order.index(first):]))
            possible = possible | ((token == first) & (F.size(left) >= need))
    return possible


def _best_share(tokens: list[str], order: list[str], need: int, longest: int) -> Column:
    """The largest share of ``tokens`` in a block of ``longest`` words; null where the filters rule all blocks out."""
    def block_share(first: Column) -> Column:
        # A block of n words holds at most n marks.
        marks = F.slice("lines", first + 1, longest)
        inside = F.filter(marks, lambda mark: mark["at"] < F.get("lines", first)["at"] + longest)
        return F.size(F.array_intersect(inside["token"], F.lit(tokens)))

    def around(mark: Column, i: Column) -> Column:
        start = F.greatest(i - (longest - 1), F.lit(0))
        starts, near = F.sequence(start, i), F.slice("lines", start + 1, 2 * longest - 1)["token"]
        return F.when(can_begin(mark["token"], near, tokens, order, need), F.array_max(F.transform(starts, block_share)))

    return F.array_max(F.transform("lines", around)) / F.lit(float(len(tokens)))
