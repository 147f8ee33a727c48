"""Web archives: exact round trips and ordered histories. All pages are made up for the tests."""

import hashlib
import os
import random

from depletion.llm.archives import capture_histories, merged, merged_order, read_archives, write_archives

TEXTS = [None, "", "short", "é" * 60, "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 3,
         "x" * 99, "y" * 100, "\r\n\r\n" * 50, "z" * 3_000_000]


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for runs in (1, 2, 3, 5, 8, 13):
        parts = [sorted(rng.randrange(50) for _ in range(rng.randrange(0, 30))) for _ in range(runs)]
        keys = sum(parts, [])
        starts = [sum(map(len, parts[:k])) for k in range(runs)]
        order = list(merged_order(keys, starts))
        assert order == sorted(range(len(keys)), key=lambda i: keys[i])
    assert list(merged_order([], [])) == []


def test_pages_come_back_from_archives(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "http://a.example/x\r\ny", "https://www.b.example/é?q=1"]), rng.choice(TEXTS), "clash", 1)
            for i in rng.sample(range(10_000), 60)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, size int").repartition(7)
    path = os.path.join(scratch_dir, "warc")
    write_archives(df, path, file_bytes=4 << 20)
    got = {int(r.record_id): r for r in read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        same = first.setdefault(data, i) if len(data) >= 100 else i
        r = got[i]
        assert (r.record_type, r.refers_to) == (("response", None) if same == i else ("revisit", str(same)))
        assert bytes(r.payload) == (data if same == i else b"")
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())

    index = capture_histories(spark, path)
    keys = [(r.url_key, r.captured_at, r.record_id) for r in index.collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert {k[0] for k in keys} <= {"", "example,a)/x%0d%0ay", "example,b)/é?q=1"}
    r = index.where("record_type = 'response'").first()
    with open(r.file.removeprefix("file:"), "rb") as f:
        f.seek(r.offset)
        assert f.read(r.length).startswith(b"WARC/1.1\r\n")


def test_one_frequent_payload_is_spread_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 'same', string(id)) digest", "id")
    order = merged(rows.repartition(9), ["digest", "id"])
    assert [tuple(r) for r in order.collect()] == sorted(("same" if i % 3 == 0 else str(i), i) for i in range(20_000))


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert capture_histories(spark, path).collect() == []
