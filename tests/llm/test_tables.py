"""Archives and vectors against plain Python versions, odd rows included."""

import hashlib
from collections import defaultdict

import numpy as np

from newsflow.llm import vectors, warc
from newsflow.session import new_work_dir


def test_archives_reject_records_inside_payloads(spark):
    # Made-up page that holds a whole archive record.
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["x" * 1500, "x" * 1500, fake, f"a{fake}b WARC/1.0\r\n", None, "", fake * 3, fake + "y" * 2000,
             fake + "y" * 2000, "WARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n", "é\r\n\r\n"]
    by_text = defaultdict(list)
    for i, page in enumerate(pages):
        by_text[page or ""].append(i)
    want = {}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        holder = by_text[page or ""][-1] if len(data) >= 1000 else i
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if holder == i else "revisit",
                   None if holder == i else holder)
    rows = spark.createDataFrame([(i, None if i % 2 else "http://a/\r\nb", p) for i, p in enumerate(pages)],
                                 "page_id long, url string, html string").coalesce(1)
    path = new_work_dir(spark, "test_archives")
    warc.write_archive(rows, path)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.read_archive(spark, path).collect()}
    assert got == want


def test_archives_split_otherwise_while_reading(spark, monkeypatch):
    # Made-up pages that hold the start of a record.
    pages = [f"{i} WARC/1.0\r\n" + "x" * 300 for i in range(20)]
    path = new_work_dir(spark, "test_archives")
    warc.write_archive(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)],
                                             "page_id long, url string, html string").coalesce(1), path)
    setting, reachable = "spark.sql.files.maxPartitionBytes", warc.reachable
    before = spark.conf.get(setting)

    def with_smaller_splits(places):
        found = reachable(places)
        spark.conf.set(setting, "1000")
        return found

    monkeypatch.setattr(warc, "reachable", with_smaller_splits)
    try:
        got = {r.page_id: r.payload_digest for r in warc.read_archive(spark, path).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == {i: hashlib.sha1(p.encode()).hexdigest() for i, p in enumerate(pages)}


def test_similar_vectors(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:30] + 0.2 * rng.standard_normal((30, 16)), np.repeat(base[:1], 150, 0)]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.similar_vectors(table, window=32).collect()}
    assert len(got) == len(rows) + len(odd)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.98 * links.sum() <= found <= links.sum()
    assert got[210].component_id == 0 and all(got[len(rows) + k].n_links == 0 for k in range(len(odd)))
    assert vectors.similar_vectors(table.where("false")).count() == 0


def test_similar_vectors_in_a_dense_region(spark):
    # Any two vectors have a cosine of about 0.75, and each has one partner above 0.9.
    rng = np.random.default_rng(12)
    own = rng.standard_normal((2000, 64)) / 8
    partner = 0.65 * own + 0.76 * rng.standard_normal((2000, 64)) / 8
    common = np.full(64, 0.75**0.5 / 8)
    rows = (common + 0.5 * np.concatenate([own, partner])).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(table).collect()}
    assert links.sum() > 1000 and sum(got.values()) >= 0.99 * links.sum()
    assert all(got[i] <= n for i, n in enumerate(links))


def test_similar_vectors_of_several_lengths(spark):
    rows = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [2.0, 0.1, 0.0], [3.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}
