"""Token counts and token alignment against the tokenizer libraries and plain Python."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from newsflow.llm import alignment, byte_bpe, token_counts
from newsflow.session import new_work_dir

FOLDER = Path(os.environ.get("TOKENIZER_DIR", ""))
TEXTS = [None, "", " ", "a", "Hello  there \n friends", "<|endoftext|> and <s>", "x▁y", "naïve café — 東京タワー", "ab" * 500,
         " lead", "trail ", "tab\tand no-break   spaces", "Don't they're 12,345.67", "\x00 \x1c \x85", "🙂 🙂🙂 é"]


def texts():
    rng = random.Random(5)
    return TEXTS + ["".join(rng.choice("ab cé \n'sZ7▁<") for _ in range(rng.randrange(60))) for _ in range(150)] + TEXTS[3:6]


def docs(spark, rows):
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame([(i if i else None, t, "z") for i, t in enumerate(rows)], "doc_id long, text string, digest string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    file = (FOLDER / name).read_bytes()
    if name.endswith("json"):
        own = Tokenizer.from_buffer(file)
        count = lambda t: len(own.encode(t, add_special_tokens=False).ids)
    else:
        own = sentencepiece.SentencePieceProcessor(model_proto=file)
        count = lambda t: len(own.encode(t))
    rows, store = texts(), new_work_dir(spark, "test_counts")
    got = {r.doc_id: r for r in token_counts.token_counts(docs(spark, rows), file, store).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(rows):
        r = got[i if i else None]
        assert (r.n_bytes, r.n_tokens) == (len((t or "").encode()), count(t or "")), t


def test_stored_counts_are_used_again(spark):
    file, store = (FOLDER / "byte_bpe_50k.json").read_bytes(), new_work_dir(spark, "test_counts")
    token_counts.token_counts(docs(spark, ["one", "two", "two", None]), file, store).collect()
    path = f"{store}/{hashlib.sha256(file).hexdigest()}"
    assert spark.read.parquet(path).count() == 3
    # A count that no tokenizer gives shows whether the stored one is taken.
    spark.createDataFrame([(hashlib.sha256(b"three").digest(), 77)], token_counts.STORED).write.mode("append").parquet(path)
    got = token_counts.token_counts(docs(spark, ["two", "three", "four", "two"]), file, store)
    assert sorted(r.n_tokens for r in got.collect()) == [1, 1, 1, 77]
    assert spark.read.parquet(path).count() == 5
    other = (FOLDER / "word_bpe_49k.json").read_bytes()
    assert [r.n_tokens for r in token_counts.token_counts(docs(spark, ["three"]), other, store).collect()] == [1]
    assert token_counts.token_counts(docs(spark, ["a"]).limit(0), file, store).collect() == []


def plain_alignment(rows):
    """Groups and links by walking over all bytes."""
    ranks = byte_bpe.read_ranks((FOLDER / "byte_bpe_50k.tiktoken").read_bytes())
    first = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    found = []
    for text in rows:
        whole, a = (" " + (text or "")).encode(), first.encode_ordinary(" " + (text or ""))
        b, of_a = second.encode(text or ""), b""
        piece = lambda t: bytes([int(p[3:5], 16)]) if (p := second.id_to_piece(t)).startswith("<0x") else p.replace("▁", " ").encode()
        if not text or b"".join(map(piece, b)) != whole:
            found.append(([], []))
            continue
        owners = [[t for t, token in enumerate(side) for _ in range(len(size(token)))]
                  for side, size in ((a, first.decode_single_token_bytes), (b, piece))]
        links = sorted(set(zip(*owners)))
        groups = [([], [])]
        for at, (x, y) in enumerate(zip(*owners)):
            if at and owners[0][at - 1] != x and owners[1][at - 1] != y:
                groups.append(([], []))
            for side, token in zip(groups[-1], (x, y)):
                if token not in side:
                    side.append(token)
        names = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h) for g, h in groups)
        found.append(([(a[x], b[y]) for x, y in links], names))
    return found


@pytest.mark.parametrize("sent", [alignment.SENT_PAIRS, 0])
def test_alignment_equals_a_walk_over_bytes(spark, sent):
    rows = texts()
    want = plain_alignment(rows)
    counts = Counter(pair for links, _ in want for pair in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    aligned = alignment.align(docs(spark, rows), (FOLDER / "byte_bpe_50k.tiktoken").read_bytes(),
                              (FOLDER / "piece_bpe_32k.model").read_bytes())
    got = {r.doc_id: r for r in alignment.add_scores(aligned, alignment.pair_counts(aligned, 100), sent).collect()}
    assert len(got) == len(rows)
    for i, (links, names) in enumerate(want):
        r = got[i if i else None]
        assert (r.groups or []) == (names or []), rows[i]
        assert r.n_groups == (names.count(";") + 1 if names else 0)
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[p] for p in links))
        assert r.n_best == sum(counts[p] == most[p[1]] for p in links)
    empty = alignment.align(docs(spark, ["a"]).limit(0), b"", b"")
    assert alignment.add_scores(empty, alignment.pair_counts(empty), sent).collect() == []


def test_groups_of_long_words():
    a, b = list(range(1, 5001)), list(range(2, 5001, 2))
    assert sorted(alignment.groups(a, b)) == [(k, k + 2, k // 2, k // 2 + 1) for k in range(0, 5000, 2)]
    assert alignment.groups([1, 3, 5, 6], [2, 4, 6]) == [(0, 4, 0, 3)]
