"""The document operators against plain versions, on small made-up texts with odd rows among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import near_duplicates
from funnelkit.llm.boosting import fit_trees
from funnelkit.llm.decontamination import drop_contaminated, item_hits, item_windows
from funnelkit.llm.frames import row_key
from funnelkit.llm.line_spread import drop_widespread_lines
from funnelkit.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from funnelkit.llm.personal_data import estimate_truth, find_personal_data, fixed_spans, proposed_spans
from funnelkit.llm.quality import COUNTS, fit_quality_trees, quality_rules, with_statistics
from funnelkit.operators.components import components

# Columns that the operators use for themselves must not disturb them in the input.
SCHEMA = "doc_id long, text string, source string, n_chars long, kept boolean, row string, node string"
WORDS = [a + b for a in "ba de fi go lu mi no ra su te".split() for b in "k l m n r s t x".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    rows = [(i, t, f"s{(i or 0) % 12}", len(t or ""), None, "r", "n") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 60)), (4, prose(1, 60)), (None, prose(2, 60)), (5, "é" * 5000 + " ß"),
       (6, prose(3, 6000)), (7, "one"), (8, "a\n\nb\na")]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_equal_a_plain_count(spark):
    line = prose(5, 9)
    texts = [t for _, t in ODD] + [f"{line}\n{line}\n {line}\n\n\nx", " ".join(["go"] * 30), "a# b$ c %%", prose(6, 20) + " " + prose(6, 20)]
    docs = table(spark, enumerate(texts))
    for row in with_statistics(docs, "found").select("text", "found.*").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [row[c] for c in COUNTS] == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_trees_learn_and_keep_their_constraint():
    rng = np.random.default_rng(1)
    rows = rng.random((2000, 3))
    labels = (rows[:, 0] + 0.1 * rng.standard_normal(2000) < 0.5).astype(float)
    trees = fit_trees(rows[:1000], labels[:1000], np.array([-1, 0, 1]))
    assert ((trees.scores(rows[1000:]) > 0.5) == labels[1000:]).mean() > 0.85
    for feature, sign in ((0, -1), (2, 1)):
        moved = np.repeat(rows[:50], 40, axis=0)
        moved[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(trees.scores(moved).reshape(50, 40)) >= -1e-12).all()


def test_quality_rules_on_held_out_documents(spark, odd, empty):
    shout = lambda i: " ".join(w.upper() + "!!" for w in prose(i, 40).split())
    docs = table(spark, [(i, shout(i) if i % 5 == 0 else prose(i, 40)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(200)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    kept = quality_rules(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 5}
    assert fit_quality_trees(docs, labels.limit(0)) is None
    assert quality_rules(empty, labels).count() == 0
    assert sorted(str(r.doc_id) for r in quality_rules(odd, labels.limit(0)).collect()) == ["4", "4", "6", "None"]


@pytest.mark.parametrize("block_texts", [4, 512])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    texts = []
    for _ in range(6):
        # Copies whose similarity to each other lies on both sides of the limit.
        base = [word() for _ in range(120)]
        for _ in range(25):
            copy = list(base)
            for at in draw.sample(range(120), draw.randrange(4)):
                copy[at] = word()
            texts.append(" ".join(copy + ["again and again"] * draw.randrange(3)))
    texts += ["", " ! ", "one", "one two", "one, TWO"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    weights = near_duplicates.shingle_weights(docs)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    similar = near_duplicates.weighted_similarity(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)), weights)
    least = list(range(len(texts)))
    for _ in texts:
        for (i, j), s in zip(pairs, similar):
            if s >= near_duplicates.SIMILARITY or texts[i] == texts[j]:
                least[i] = least[j] = min(least[i], least[j])
    assert 12 < len(set(least)) < 140
    classes = near_duplicate_classes(docs).collect()
    assert len(classes) == len(set(texts))
    assert [r.class_id for r in classes] == [least[r.doc_id] for r in classes]


def test_near_copies_share_a_class(spark, odd, empty):
    texts = []
    for group in range(12):
        words = prose(group, 150).split()
        for copy in range(1 + group):
            changed = list(words)
            if copy:
                changed[(11 * copy) % 150] = f"w{group}x{copy}"
            texts.append((100 * group + copy, " ".join(changed)))
    # Shares a third of its words with group 0, and so is no copy of it.
    texts.append((5000, " ".join(prose(0, 150).split()[:50]) + " " + prose(99, 100)))
    docs = table(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes == {i: i // 100 * 100 for i, _ in texts}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(0, 1200, 100), 5000}
    assert drop_near_duplicates(empty).count() == 0
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(odd).collect()) == ["1", "3", "4", "5", "6", "7", "8", "None"]


def test_each_class_keeps_a_document_whatever_its_id(spark):
    texts = [prose(i, 80) for i in range(6)]
    near = " ".join(texts[0].split()[:-1] + ["changed"])
    docs = table(spark, [*[(None, t) for t in texts[:3]], (None, near), (None, texts[1]), (7, texts[3]), (7, texts[4]), (7, texts[4]), (8, texts[5]), (None, texts[5])])
    kept = Counter((r.doc_id, r.text if r.text != near else texts[0]) for r in drop_near_duplicates(docs).collect())
    assert kept == Counter([*[(None, t) for t in texts[:3]], (7, texts[3]), (7, texts[4]), (8, texts[5])])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(119, 200), (7, 7), (1, 0), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in [*range(101, 120), 200]}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_widespread_lines_stay_once(spark, odd, empty):
    texts = [(i, f"own {i}\nshared\n  shared\nrare\n" if i < 9 else f"own {i}\nshared\n") for i in range(24)]
    clean = drop_widespread_lines(table(spark, texts), min_sites=10, length="n_chars", removed_lines="gone")
    for row in clean.collect():
        lines = dict(texts)[row.doc_id].split("\n")
        first = row.doc_id == 0
        kept = [x for i, x in enumerate(lines) if x.strip() != "shared" or (first and i == 1)]
        assert (row.text, row.n_chars, row.gone) == ("\n".join(kept), len("\n".join(kept)), len(lines) - len(kept))
    assert drop_widespread_lines(empty).count() == 0
    same = drop_widespread_lines(odd)
    assert same.columns == odd.columns and Counter(same.select("doc_id", "text").collect()) == Counter(odd.select("doc_id", "text").collect())


def test_long_lines_stay_once_from_two_sites_on(spark):
    spaced, short, unspaced, own = prose(70, 50), prose(71, 49), "".join(chr(0x4E00 + i) for i in range(100)), prose(72, 60)
    # Documents 0 and 12 are of one site, the others of one each.
    texts = [(0, f"{own}\n{spaced}"), (1, f"{short}\n {spaced}"), (2, f"{short}\n{unspaced}"), (3, f"{unspaced}\nend"), (12, own)]
    clean = {r.doc_id: r.text for r in drop_widespread_lines(table(spark, texts)).collect()}
    assert clean == {0: f"{own}\n{spaced}", 1: short, 2: f"{short}\n{unspaced}", 3: "end", 12: own}


def test_item_passages_are_found_word_by_word(spark, odd, empty):
    items = {1: prose(50, 40), 2: prose(51, 13), 3: "Short One", 4: None, 5: "...", 6: prose(50, 40), 7: "solo", 8: prose(52, 25)}
    cut = lambda i, a, b: " ".join(items[i].split()[a:b])
    texts = [(1, prose(60, 30) + " " + cut(1, 5, 30).upper() + ", " + prose(61, 10)), (2, cut(1, 0, 12)), (3, items[2]), (4, "a short, one b"),
             (5, "solo! solo"), (6, cut(8, 0, 13) + " zz " + cut(8, 12, 25)), (7, prose(62, 900) + " " + items[2]), (8, None), (9, "shortone")]
    docs = table(spark, texts)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {r.row: r for r in item_hits(docs, bench).collect()}
    bad = set()
    for doc_id, text, key in docs.select("doc_id", "text", row_key()).collect():
        words, hit, ids = word.findall((text or "").lower()), set(), set()
        for item, passage in items.items():
            own = word.findall((passage or "").lower())
            width = min(13, len(own))
            windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    ids.add(str(item))
        assert (found[key].n_words, found[key].n_hit, found[key].item_ids) == (len(words), len(hit), sorted(ids))
        if hit and 20 * len(hit) >= len(words):
            bad.add(doc_id)
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {i for i, _ in texts} - bad
    assert drop_contaminated(empty, bench).count() == 0
    assert drop_contaminated(odd, bench.limit(0)).count() == len(ODD)


def test_items_keep_their_places_beside_empty_ones():
    texts = [None, None, "", "a", "", "Two words", None, "b", "c", ""]
    for column in (pa.array(texts), pa.array(["x", *texts]).slice(1)):
        found = item_windows(column).to_pylist()
        assert [f["words"] for f in found] == [(t or "").lower().split() for t in texts]
        assert [len(f["tokens"]) for f in found] == [int(bool(t)) for t in texts]


def _plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (p, fits) in enumerate(rules) for m in re.finditer(p, text) if fits(m[0]))


def test_fixed_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@_-+ 25(b") for _ in range(rng.randrange(30)))
        assert fixed_spans(text) == _plain_spans(text)


def test_personal_data_is_found_and_numbers_are_not(spark, odd, empty):
    # Invented contacts and secrets.
    text = "é mail jo@mail.example, call 555-234-9876 or +49 (30) 1234567; token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a0\" on 2024-05-06"
    docs = table(spark, [(i, text) for i in range(20)] + [(50, "made 12.5 and 1.2.3 in 2019-2020")])
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    spans = [(s.kind, text[s.start:s.end]) for s in rows[3].spans]
    assert spans == [("email", "jo@mail.example"), ("phone", "555-234-9876"), ("phone", "+49 (30) 1234567"),
                     ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0")]
    assert rows[50].spans == [] and rows[3].n_phone == 1
    assert rows[3].base_sha256 == hashlib.sha256(b"email:7:22,phone:45:61").hexdigest()
    assert find_personal_data(empty).count() == 0 and find_personal_data(odd).count() == len(ODD)


def test_secrets_are_proposed_whole():
    # Invented secrets and an invented address.
    value, name = "a1B2c3D4" * 200, "the_very_long_name_of_a_setting_in_some_service"
    for text in (f"token={value} end", f"x {name}_token = '{value}'", f"secret_{name}: {value}"):
        assert [text[s["start"]:s["end"]] for s in proposed_spans(text, fixed_spans(text))] == [value]
    text = f"password={value}&jo@mail.example/{value}"
    assert [text[s["start"]:s["end"]] for s in proposed_spans(text, fixed_spans(text))] == [f"{value}&", f"/{value}"]
    assert proposed_spans("token" * 100_000, []) == []


def test_estimated_truth_follows_the_reliable_labelers():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.4
    said = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.85, 0.6)], 1)
    votes, at, counts = np.unique(np.where(said, 1, 2), axis=0, return_inverse=True, return_counts=True)
    assert ((estimate_truth(votes, counts)[at.ravel()] > 0.5) == truth).mean() > 0.93
