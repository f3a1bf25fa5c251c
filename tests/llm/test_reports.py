"""The reports over whole tables against plain restatements of their rules, on texts and pages made up for the test."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from funnelkit.llm.decontamination import contamination_report
from funnelkit.llm.personal_data import personal_data_report
from funnelkit.llm.sharding import shard_report
from funnelkit.llm.warc import archive_report
from funnelkit.session import new_work_dir

WORDS = [a + b for a in "ba de fi go lu mi no ra".split() for b in "k l m n r s t x".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ITEMS = {"q1": prose(1, 30), "q10": prose(2, 13), "q2": prose(3, 4), "q3": None, "q4": " ", "q5": prose(1, 30)}
TEXTS = [None, "", "one", prose(10, 200), prose(10, 200), f"{prose(11, 50)} {ITEMS['q1'].upper()} {prose(12, 20)}",
         f"{prose(13, 900)}\n{ITEMS['q10']}", f"{ITEMS['q2']}.", " ".join(prose(1, 30).split()[5:20]) + " end",
         "Écrire à ann@mail.example, 10.0.0.255 ou 10.0.0.256; 4111 1111 1111 1111, +49 (30) 1234-5678."]
PAGES = [None, "", "<p>same</p>", "<p>é</p>", "<p>same</p>", "<p>same</p>", "WARC/1.0\r\n\r\n", ""]


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_work_dir(spark, "report-tables")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"https://x.example/{i}", html) for i, html in enumerate(PAGES)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_benchmark_passages_by_comparing_all_windows(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    got = {r.doc_id: r for r in contamination_report(spark, tables).collect()}
    assert len(got) == len(TEXTS)
    for doc, text in enumerate(TEXTS):
        mine, hit, items = words(text), set(), set()
        for item, passage in ITEMS.items():
            theirs = words(passage)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(mine) - size + 1):
                if tuple(mine[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(item)
        row = got[doc]
        assert (row.n_words, row.n_hit, row.n_items) == (len(mine), len(hit), len(items)), doc
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(mine))


def test_personal_data_is_listed_by_place(spark, tables):
    got = {r.doc_id: r for r in personal_data_report(spark, tables).collect()}
    text, row = TEXTS[-1], got[len(TEXTS) - 1]
    found = [("email", "ann@mail.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    base = [f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in found]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert set(base) <= set(row.spans.split(","))
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_shards_hold_every_row_once(spark, tables):
    rows = shard_report(spark, tables).collect()
    blob = lambda text: (text or "").encode()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(blob(t)) + 1, zlib.crc32(blob(t))) for i, t in enumerate(TEXTS)}
    counts = Counter(r.shard for r in rows)
    assert {r.law for r in rows} == {"rows"} and all(0 <= s < 16 for s in counts)
    assert max(counts[s] for s in range(16)) - min(counts[s] for s in range(16)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_archives_name_the_last_of_equal_pages(spark, tables):
    got = {r.page_id: r for r in archive_report(spark, tables).collect()}
    assert len(got) == len(PAGES)
    for page, html in enumerate(PAGES):
        body, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        last = max(i for i, other in enumerate(PAGES) if (other or "") == (html or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if last == page else ("revisit", last))
