"""Pages, archives, shards and packed sequences: exact round trips and hand-worked cases. All rows are made up."""

import os
import zlib
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelkit.llm.main_text import main_text, with_main_text
from funnelkit.llm.packing import CAPACITY, TOKENIZER, TokenReader, cut, pack, sequences
from funnelkit.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from funnelkit.llm.url_trust import host_scores, judge_urls
from funnelkit.llm.warc import MAGIC, read_archives, write_archives
from funnelkit.sources.files import list_files

PAGES = "page_id long, url string, html string, host string, found_rule string"
TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.mark.parametrize("split", ["128m", "100"])
def test_archives_give_back_every_payload(spark, scratch, split):
    inner = "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = {1: f"a{MAGIC}b", 2: "same", 3: None, 4: "same", 5: MAGIC + inner, 6: MAGIC * 3, 7: "é\r\n\r\n", 8: MAGIC + "Content-Length: 9999\r\n\r\n"}
    pages = spark.createDataFrame([(i, f"http://x/{i} \r\n", h, "", "") for i, h in html.items()], PAGES)
    write_archives(pages.repartition(2), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        rows = {r.page_id: r for r in read_archives(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {i: r.payload for i, r in rows.items() if r.record_type == "response"} == {i: h or "" for i, h in html.items() if i != 2}
    assert (rows[2].refers_to, rows[2].payload_bytes, rows[2].payload_digest) == (4, 4, rows[4].payload_digest)
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_compressed_archives_take_less_room(spark, scratch):
    html = "<p>the same words again</p>\r\n" * 2000
    write_archives(spark.createDataFrame([(i, "http://a.example/", f"{i} {html}", "", "") for i in (1, 2)], PAGES), scratch, compression="gzip")
    assert sum(r.length for r in list_files(spark, scratch).collect()) < len(html) / 10
    assert {r.page_id: r.payload for r in read_archives(spark, scratch).collect()} == {i: f"{i} {html}" for i in (1, 2)}


def test_no_address_hides_a_page(spark, scratch):
    odd = [chr(c) for c in [*range(0x21), *range(0x7F, 0xA1), 0x1680, *range(0x2000, 0x2010), *range(0x2028, 0x2030), 0x205F, 0x3000, 0xFEFF]]
    urls = [f"http://x/{c}{end}Content-Length:5{c}{end}WARC-Type: revisit" for c in odd for end in ("", "\r\n")]
    write_archives(spark.createDataFrame([(i, u, f"page {i}", "", "") for i, u in enumerate(urls)], PAGES), scratch)
    rows = {r.page_id: r for r in read_archives(spark, scratch).collect()}
    assert {i: r.payload for i, r in rows.items()} == {i: f"page {i}" for i in range(len(urls))}
    assert {unquote(r.url) == urls[i] for i, r in rows.items()} == {True}


def test_empty_archives(spark, scratch):
    write_archives(spark.createDataFrame([], PAGES), scratch)
    assert read_archives(spark, scratch).count() == 0


ARTICLE = "This is the text of an article, and it is long enough to be the main one of the page that it is on. " * 2


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>open", "open"),
    ("<title>T</title><script>var a='</p>'</script><style>p{}</style><p title='a>b'>ok<!-- no --></p>", "ok"),
    ("<nav><a href=x>Home</a></nav><article><header><h1>Title</h1></header><p>One <b>bold</b><br>word&nbsp;&eacute;</p></article>"
     "<aside>Side</aside><footer>&copy;</footer>", "Title\nOne bold word é"),
    (f"<article><p>{ARTICLE}</p><section class='comments'><p>{ARTICLE}</p></section><form><p>Mail</p></form><p>End.</p></article>",
     f"{ARTICLE.strip()}\nEnd."),
    (f"<body class='has-sidebar'><div id='cookie-notice'>{ARTICLE}</div><div><h2>Head</h2><p>{ARTICLE}</p><p>Tail.</p></div>"
     "<ul><li><a href=a>More</a></li></ul>", f"Head\n{ARTICLE.strip()}\nTail."),
    (f"<div class='content has-sidebar'><p>{ARTICLE}</p></div><div class='site-footer'>{ARTICLE[:90]}</div>", ARTICLE.strip()),
    (f"<article><p>{ARTICLE}</p><section id='legal-history'><p>Law.</p></section><section id=related-work><p>{ARTICLE}</p></section></article>",
     f"{ARTICLE.strip()}\nLaw.\n{ARTICLE.strip()}"),
    ("<div><p>It rained today.</p></div><footer>Copyright</footer>", "It rained today."),
    (f"<div class=legal><h2>Law</h2><p>{ARTICLE}</p></div><div class=banner>Buy</div>", f"Law\n{ARTICLE.strip()}\nBuy"),
])
def test_main_text(page, text):
    assert main_text(page) == text


# Made-up paragraphs in languages whose stop words aren't listed.
@pytest.mark.parametrize("article", [
    "Весной жители города собираются на берегу реки, чтобы посадить молодые деревья и послушать рассказы старых рыбаков. " * 2,
    "Wiosną mieszkańcy miasta spotykają się nad rzeką, żeby posadzić młode drzewa oraz posłuchać opowieści starych rybaków. " * 2,
    "春天，城里的居民聚集在河边，种下小树，听老渔夫讲故事。孩子们在草地上奔跑，大人们准备午餐，直到太阳下山才回家。",
])
def test_main_text_in_other_languages(article):
    page = f"<div><a href=a>Menu</a></div><nav>Nav</nav><div><p>{article}</p><p>{article}</p></div><footer>Foot</footer>"
    assert main_text(page) == f"{article.strip()}\n{article.strip()}"


@pytest.mark.parametrize("name", "button select svg math object audio video canvas noscript template".split())
def test_unclosed_elements_do_not_hide_the_article(name):
    closed = f"<{name}>Gone</{name}>"
    assert main_text(f"<article><{name}><p>{ARTICLE}</p></article>") == ARTICLE.strip()
    assert main_text(f"<article><{name}><p>{ARTICLE}</p>{closed}<p>End.</p></article>") == f"{ARTICLE.strip()}\nEnd."
    assert main_text(f"<article><{name}>{closed} gone</{name}><p>{ARTICLE}</p></article>") == ARTICLE.strip()


def test_main_text_of_a_table_and_of_a_very_long_page(spark):
    pages = spark.createDataFrame([(1, "u", "<p>" + "word " * 200_000, "", ""), (1, "u", None, "", "")], PAGES)
    assert sorted(r.n for r in with_main_text(pages).select(F.length("text").alias("n")).collect()) == [0, 999_999]
    assert with_main_text(pages.limit(0)).count() == 0


def test_longest_rule_wins_and_trust_decides_the_rest(spark):
    link = "<a href='https://bad.example.com/x'>x</a>"
    urls = {1: ("https://A.example.org/es/1?q", None), 2: ("http://example.org/en/1/", ""), 3: ("http://example.org/en/2", ""), 4: ("http://notexample.com/de/", ""),
            5: (None, None), 6: ("no address", ""), 7: ("http://bad.example.com/de/1", ""), 8: ("http://friend.example.net/a", link), 9: ("http://x.example.org", ""),
            10: ("http://good.example.com/fr/", "<a href=//liked.example.net>x</a>"), 11: ("http://liked.example.net/", "")}
    rows = judge_urls(spark.createDataFrame([(i, *u, "?", "?") for i, u in urls.items()], PAGES)).collect()
    found = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert found == {1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"), 4: ("com/de/", "block"),
                     5: (None, "allow"), 6: (None, "allow"), 7: ("com/de/", "block"), 8: (None, "block"), 9: (None, "allow"),
                     10: ("com/fr/", "allow"), 11: (None, "allow")}
    assert {r.page_id: (r["host"], r["path"]) for r in rows}[1] == ("a.example.org", "/es/1")
    assert judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_host_scores_follow_and_oppose_links(spark):
    links = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("s", "x", 1), ("x", "x", 9)], "source string, target string, n long")
    seeds = spark.createDataFrame([("a", 1, 0), ("x", 0, 2)], "host string, trusted long, blocked long")
    scores = {r.host: (round(r.trust, 6), round(r.distrust, 6)) for r in host_scores(links, seeds).collect()}
    assert scores == {"a": (0.3, 0), "b": (0.21, 0), "c": (0.147, 0), "x": (0, 0.3), "s": (0, 0.21)}


def test_distrust_reaches_distant_hosts(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(30)], "source string, target string, n long")
    seeds = spark.createDataFrame([("h30", 0, 1)], "host string, trusted long, blocked long")
    scores = {r.host: r.distrust for r in host_scores(links, seeds).collect()}
    assert scores == {f"h{i}": pytest.approx(0.3 * 0.7 ** (30 - i)) for i in range(31)}


def test_hypergeometric_draws_have_the_right_chances(spark):
    draws = spark.range(4000).select(hypergeometric(F.lit(5).cast("long"), F.lit(7).cast("long"), F.lit(20).cast("long"), (F.col("id") + 0.5) / 4000).alias("x"))
    found = Counter(r.x for r in draws.collect())
    ways = lambda n, k: 0 if k < 0 or k > n else int(np.prod([(n - i) / (i + 1) for i in range(k)]) + 0.5)
    for x in range(6):
        assert found[x] / 4000 == pytest.approx(ways(7, x) * ways(13, 5 - x) / ways(20, 5), abs=1e-3)


def test_matrix_has_the_given_margins(spark):
    sizes = [7, 0, 5000, 1, 300] * 300
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(sizes) if n], "part int, n long")
    room = [sum(sizes) // 4 + (i < sum(sizes) % 4) for i in range(4)]
    rows = {r.part: r.counts for r in communication_matrix(frame, room, 1).collect()}
    assert all(sum(rows[i]) == n for i, n in enumerate(sizes) if n)
    assert [sum(c) for c in zip(*rows.values(), strict=True)] == room


def test_shards_are_even_and_hold_every_row_once(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 2, F.col("id")).alias("id"), F.lit("x").alias("part"), F.lit(1).alias("shard"))
    placed = shuffle_into_shards(rows.repartition(7), 5).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [200, 200, 201, 201, 201]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.id for r in placed) == Counter([None] * 3 + list(range(3, 1003)))
    assert shuffle_into_shards(rows.limit(0)).count() == 0


def test_cuts_cover_a_document_and_waste_little():
    for n in [1, 2, 15, 16, 17, 2048, 2049, 4095, 4096, 4097, 100_000]:
        pieces = cut(n)
        assert sum(pieces) == n and max(pieces) <= CAPACITY and min(pieces) > 0


def test_words_of_letters_need_only_the_model():
    reader = TokenReader(TOKENS)
    odd = ["\u0130stanbul ΣΑΣ ſtraße", "e\u0301te\u0301 ŉ ǅ", "it's 12th don'T", "한국어 \u1112\u1161\u11ab 日本語", "ªº µ ΐ ϴ a\u00a0b", None]
    plain = ["Häuser UND Straßen", "Привет ΚΟΣΜΕ", "the The THE"]
    wanted = [reader.tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd + plain]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in reader.read(pa.array(odd + plain))] == wanted
    reader = TokenReader(TOKENS)
    reader.tokenizer = None
    assert [np.frombuffer(ids, "<u4").tolist() for ids in reader.read(pa.array(plain))] == wanted[len(odd):]


def test_sequences_give_back_every_token(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello, World!\n\nDon't  stop.", "É́. İ. x²! <|endoftext|>.", "It's 'tis DON'T l'été, dogs'. a1b2 x-y=\u0338z –!a\t(b)\r\n", "<|endoftext|>", "a<|startoftext|>b, <|endoftext|", "word. " * 9000, *[f"text {i} " * (i * 7 % 300) for i in range(150)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    pieces = pack(docs, TOKENS, with_ids=True)
    packed = {r.sequence_id: r.ids for r in sequences(pieces).collect()}
    tokenizer = Tokenizer.from_file(TOKENS)
    found, used = defaultdict(dict), Counter()
    for r in pieces.collect():
        ids = packed[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        found[r.doc_id][r.start] = ids
        used[r.sequence_id] += r.length
    for i, text in enumerate(texts):
        whole = [t for _, ids in sorted(found[i].items()) for t in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert all(len(ids) == CAPACITY or len(ids) == used[s] and len(ids) & (len(ids) - 1) == 0 for s, ids in packed.items())
    assert pack(docs.limit(0), TOKENS).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and docs.count() > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}
