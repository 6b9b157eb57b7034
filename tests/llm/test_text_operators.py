"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, the personal data in them too.
"""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcount.llm import (language_model, mixing, near_duplicates, packing, page_text,
                           personal_data, quality, repeated_passages, toxicity,
                           vector_duplicates)
from reelcount.llm.suffixes import suffix_order
from reelcount.llm.tables import components
from reelcount.llm.words import window_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
#: Odd rows that every operator must take: no text, no words, one word, no language or source.
ODD = [(900, None, "en", "a", 0, "x"), (901, "", None, "a", 0, None), (902, " \n\t ", "en", None, 4, ""),
       (903, "Word", None, None, None, "x"), (904, "é " * 3000, "fr", "b", 1, "x")]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, source="a"):
    """Documents with an extra column whose name an operator uses itself."""
    rows = [(i, t, "en", source, len(t), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


@pytest.fixture(scope="module")
def corpus():
    texts = [" ".join(words(i, 80 + i)) for i in range(30)]
    passage = " ".join(words(99, 120))
    for i in range(30, 45):  # near copies: a few changed words in the same base
        own = texts[3].split()
        for k in random.Random(i).sample(range(len(own)), (i - 30) // 3):
            own[k] = f"new{i}x{k}"
        texts.append(" ".join(own))
    texts += [texts[5], texts[5], texts[5].upper(), "a b", "A b", "b a"]
    texts += [f"{' '.join(words(200 + i, 60))} {passage} {' '.join(words(300 + i, 50))}"
              for i in range(8)]
    return texts


def linked_groups(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("few", [30, 1])
def test_near_duplicates_equal_all_pairs(spark, corpus, few):
    docs = table(spark, corpus)
    sets = {}
    for r in docs.collect():
        w = lowered(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = linked_groups(ids, links)
    got = near_duplicates.near_duplicates(docs, shingle=4, few=few).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in ids}


def test_near_copies_directly_before_empty_documents_are_linked(spark):
    base = words(1, 100)
    texts = [" ".join(base), None, " ".join([*base[:-2], "other", "end"]), "", " ".join(words(2, 90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.component_id for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_mix_reaches_targets(spark):
    texts = [(i, "w " * (i % 7), "en", s, 0, "") for i, s in enumerate("aaaabbbbbbbbbccccccccccc" * 20)]
    docs = spark.createDataFrame(texts + [(1000, "w " * 3000, "en", "d", 0, ""), *ODD], SCHEMA)
    rows = mixing.mixed(docs, block=16).collect()
    assert len(rows) == len(texts) + 6
    source = {r.doc_id: r.source for r in docs.collect()}
    taken = Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
        assert (r.first_block is None) == (r.taken == 0)
    # The schedule by hand: each golden-ratio point calls one block of the source it falls on.
    names = sorted(set(source.values()), key=lambda x: (x is None, x or ""))
    of = {source[r.doc_id]: r for r in rows}
    targets = [of[name].target for name in names]
    size = max(1, min(16, int(min(t for t in targets if t) / 500)))
    bounds = np.cumsum(targets) / sum(targets)
    calls = Counter()
    for t in range(math.ceil(int(sum(targets)) / size)):
        point = (t + 0.5) * mixing.GOLDEN % 1.0
        calls[names[min(sum(b <= point for b in bounds), len(names) - 1)]] += 1
    for name, target in zip(names, targets):
        assert taken[name] == min(calls[name] * size, 3 * of[name].source_size)
        assert abs(taken[name] - target) <= 4 * size and target <= 3 * of[name].source_size
    assert any(taken[name] != int(target) for name, target in zip(names, targets))
    assert rows == mixing.mixed(docs, block=16).collect() or \
        sorted(rows) == sorted(mixing.mixed(docs, block=16).collect())


def test_shared_targets_respect_bounds():
    assert mixing.shared_targets([10, 100, 100], [5, 2, 1], 3) == [30, 120, 60]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        own, toxic = words(i % 50, 60), i % 4 == 0
        if toxic:  # made-up insults
            for k in range(3):
                own[rng.randrange(60)] = rng.choice(["grumblewort", "snotface", "dimwit"])
        texts.append(" ".join(own))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame([*labels, (5000, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity(table(spark, texts), marks, F.col("doc_id") % 3 == 1).collect()
    assert len(rows) == 405 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == labels[r.doc_id][1] for r in held) >= 0.97 * len(held)


SPANS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                    for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_by_pattern_and_votes(spark):
    # Invented addresses, numbers and keys.
    texts = ["a@b.c@d.e x+y@z.w 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.4", "😀 é a.b@c.d +49 (30) 123-4567 +1",
             "4111 1111 1111 1111 4111-1111-1111-1111 41111111111111112222", "9" * 5000 + "@x.y", "a.b" * 3000]
    texts += [f'set token = "{hashlib.sha1(str(i).encode()).hexdigest()}" now' for i in range(30)]
    docs = table(spark, texts)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = personal_data.personal_spans(docs).collect()
    for r in rows:
        want = [(kind, m.start(), m.end()) for kind, pattern in SPANS
                for m in re.finditer(pattern, text[r.doc_id]) if passes(kind, m[0])]
        assert [tuple(s) for s in r.base] == want
        if 5 <= r.doc_id < 35:
            assert [text[r.doc_id][s.start:s.end] for s in r.added] == [text[r.doc_id].split('"')[1]]
    masked = (docs.join(personal_data.personal_spans(docs), "doc_id").where("doc_id = 1")
              .select(personal_data.masked(F.col("text"), F.col("base"))).first()[0])
    assert masked == "😀 é <EMAIL> <PHONE> +1"


def test_text_with_thousands_of_spans(spark):
    """Time grows with the text, not with its square; positions stay right to the end."""
    parts = [f"é u{i}@ex.org key=a{i}Zk99xLq7Pw3Tt{i}z" for i in range(20000)]
    docs = table(spark, [" ".join(parts), "no data"])
    row = personal_data.personal_spans(docs).where("doc_id = 0").first()
    at, mails, keys = 0, [], []
    for part in parts:
        mail, key = part.split(" ")[1], part.split("=")[1]
        mails.append(("email", at + 2, at + 2 + len(mail)))
        keys.append(("secret", at + len(part) - len(key), at + len(part)))
        at += len(part) + 1
    assert [tuple(s) for s in row.base] == mails
    assert {tuple(s) for s in row.added} <= set(keys) and len(row.added) > 19000


def test_masked_overlapping_spans(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = "".join(rng.choices("aé😀 b", k=900))
        starts = [rng.randrange(880) for _ in range(rng.choice([0, 1, 5, 256, 257, 600]))]
        rows.append((i, text, [(rng.choice(["email", "ip"]), a, a + rng.randint(1, 9)) for a in starts]))

    def replaced(text, spans):
        at, out = 0, ""
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            out += text[at:start] + (f"<{kind.upper()}>" if start >= at else "")
            at = max(at, end)
        return out + text[at:]

    frame = spark.createDataFrame(rows, "id int, text string, spans " + personal_data.SPAN)
    got = frame.select("id", personal_data.masked(F.col("text"), F.col("spans"))).collect()
    assert dict(map(tuple, got)) == {i: replaced(text, spans) for i, text, spans in rows}



def test_quality_statistics_and_outliers(spark):
    texts = [" ".join(words(i, 100 + i % 40)) for i in range(120)]
    texts += ["\n".join(" ".join(w + "###" for w in words(i, 20)) for i in range(5)),
              "same line here\n" * 4 + " ".join(words(7, 60)), "dog " * 80]
    docs = table(spark, texts)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for i, r in rows.items():
        w = tokens(text[i])
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text[i].split("\n") if tokens(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text[i])),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert all(rows[i].kept for i in range(120))
    assert not rows[120].base_failed and not rows[120].kept and not rows[122].kept


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + rng.normal(size=8) * 0.12).astype("float32").tolist(), i % 3)
            for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [None] + [1.0] * 7, 0),
           (404, rows[0][1], None), (405, [1.0, 2.0], 0), (406, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(close, False)
    want = linked_groups([*ids.tolist(), *(r[0] for r in odd)],
                         [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(close))])
    count = dict(zip(ids.tolist(), close.sum(axis=1).tolist()))
    assert sum(count.values()) > 500
    got = vector_duplicates.near_duplicate_vectors(frame, cell=30, tile=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (count.get(i, 0), g, g == i) for i, g in want.items()}


def test_packing_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, encoder = table(spark, corpus), Tokenizer.from_file(path)
    ids = {r.doc_id: encoder.encode(r.text or "", add_special_tokens=False).ids + [1]
           for r in docs.collect()}
    rows, length = packing.packed(docs, path, length=256).collect(), 256
    covered, filled = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) == r.ids_crc32
        assert r.offset == filled[r.sequence_id] and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += r.length
        filled[r.sequence_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
    assert max(filled.values()) <= length
    assert len(filled) <= 1.1 * sum(covered.values()) / length + 1


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><a href=/x>Menu entry</a></nav><div class="ad">Buy now</div><div class="post-{n}"><h1>Head {n}</h1>
<p><b>First &amp; best<br><p>Second  line
goes on for some time here</p></div><div class="comments"><p>{comment}</p></div><footer>&copy; us</footer>"""


def test_page_text(spark):
    pages = [(n, "https://site.example.org/" + str(n), PAGE.format(n=n, comment="Nice. " * 50 * (n % 2)))
             for n in range(6)]
    odd = [(10, None, None), (11, "x", ""), (12, "https://site.example.org/", "plain text &lt; only")]
    got = {r.page_id: r for r in page_text.main_text(
        spark.createDataFrame(pages + odd, "page_id long, url string, html string")).collect()}
    for n in range(6):
        assert got[n].text == f"Head {n}\nFirst & best\nSecond line goes on for some time here"
    assert [got[n].text for n in (10, 11, 12)] == ["", "", "plain text < only"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_page_text_of_pages_built_from_divs(spark):
    story = "<p>" + "A long story. " * 40 + "</p>"
    page = ("<body><div class=menu><a href=/a>One</a> <a href=/b>Two</a></div><div class='post'><h1>Head</h1>"
            "<div class=intro>An intro in a few words.</div><div class='wrap'><div class='story'>{}</div></div>"
            "</div><div class=links><a href=/c>Other pages of this site</a></div><div class=footer>Imprint</div>")
    inner = "<article><header><h1>Title</h1></header><section class='search'>On search.</section><p>{}</p></article>"
    odd = '<div title="5 > 4" data-x=a"b>x &gt; y</div><p>1 < 2</p> <b'
    texts = [page.format(story), inner.format("Text " * 9), odd]
    pages = spark.createDataFrame([(i, f"http://h{i}/", t) for i, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    got = [r.text for r in page_text.main_text(pages).orderBy("page_id").collect()]
    assert got[0] == "Head\nAn intro in a few words.\n" + ("A long story. " * 40).strip()
    assert got[1] == "Title\nOn search.\n" + ("Text " * 9).strip()
    assert got[2].startswith("x > y")


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<", "</p", '<b c="', "<!--", "<p>x</div>"])
def test_page_reading_takes_time_in_proportion(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        page_text.text_in(*page_text.page_blocks(piece * n), [])
        return time.process_time() - start
    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(4000), 0.01)


def test_language_model_counts_and_gain(spark):
    rng = random.Random(1)
    phrases = [words(i, 5) for i in range(12)]
    texts = [" ".join(w for _ in range(30) for w in rng.choice(phrases)) for _ in range(100)]
    docs = table(spark, texts)
    rows = language_model.scored(docs, F.col("doc_id") % 5 == 1).collect()
    streams = {r.doc_id: [*lowered(r.text), "\n"] for r in docs.collect()}
    count = Counter(w for i, s in streams.items() if i % 5 != 1 for w in s)
    total = sum(count.values())
    for r in rows:
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1)))
                   for w in streams[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(streams[r.doc_id]), total)
        assert r.n_known == sum(w in count for w in streams[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in rows if r.held_out and r.doc_id < 100]
    # Each phrase's first word predicts the others.
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_language_model_is_the_same_however_texts_are_spread(spark):
    # Each text is a partition of its own and holds the phrase once.
    phrase = words(7, 6)
    texts = [" ".join([*words(100 + i, 20), *phrase]) for i in range(40)]
    docs = table(spark, texts)
    held = F.col("doc_id") % 5 == 1
    together, apart, joined = ({r.doc_id: r.score for r in rows.collect()} for rows in (
        language_model.scored(docs.coalesce(1), held),
        language_model.scored(docs.repartitionByRange(45, "doc_id"), held),
        language_model.scored(docs, held, hot_share=1.0)))
    for i, score in together.items():
        assert math.isclose(score, apart[i], rel_tol=1e-9)
        assert math.isclose(score, joined[i], rel_tol=1e-9)


def test_language_model_stores_no_keys_of_texts(spark):
    # Every word is rare and looked up; what is stored of a text are sums, not its keys.
    docs = table(spark, [" ".join(words(1000 + i, 500)) for i in range(300)])
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(glob.glob(f"{folder}/scores-*"))
    rows = language_model.scored(docs, F.col("doc_id") < 0, hot_share=1.0).collect()
    assert all(r.n_known == r.n_tokens for r in rows)
    new, = set(glob.glob(f"{folder}/scores-*")) - before
    assert sum(map(os.path.getsize, glob.glob(f"{new}/*.parquet"))) < 4 * 300 * 500


def test_language_model_bit_map_leaves_out_other_keys(spark):
    # Half of the keys are in the map; few of the others may pass.
    keys = spark.range(400_000).select((F.col("id") < 200_000).alias("own"), F.xxhash64("id").alias("key"))
    bits = language_model.bit_map(keys.where("own"))
    own, others = (keys.where(F.col("own") == own).toArrow().column("key").to_numpy().view(np.uint64)
                   for own in (True, False))
    assert language_model.may_have(bits, own).all()
    assert language_model.may_have(bits, others).mean() < 0.02


@pytest.mark.parametrize("size", [2, 3, 4])
def test_language_model_codes_stand_for_sequences(size):
    rng = np.random.default_rng(size)
    common = language_model.CommonWords(rng.integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2))
    tokens = rng.choice(common.words, 5000)
    numbers, known = common.numbers(tokens)
    assert known.mean() > 0.95
    start = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(known, size).all(axis=1))
    codes = language_model.spread(common.codes(numbers, start, size), size)
    hashes, contexts, tails = common.hashes(language_model.spread(codes, size, back=True), size)
    parts = tokens
    for _ in range(size - 2):
        parts = window_hashes(parts, 2)
    assert (contexts == parts[start]).all() and (tails == parts[start + 1]).all()
    assert (hashes == window_hashes(parts, 2)[start]).all()


def test_language_model_keeps_contexts_in_a_large_corpus(spark):
    phrase = words(7, 6)
    docs = table(spark, [" ".join(phrase)] * 12 + [" ".join(reversed(phrase))])
    filler = spark.range(1000, 1010).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 1_000_000).alias("text"))
    rows = language_model.scored(docs.select("doc_id", "text").unionByName(filler),
                                 F.col("doc_id").isin(0, 12)).where("doc_id in (0, 12)")
    known, turned = (r.score for r in rows.orderBy("doc_id").collect())
    # The words are the same; only their order tells the texts apart.
    assert known > turned / 2


@pytest.mark.parametrize("most_apart", [2000, 1])
def test_repeated_passages_equal_brute_force(spark, corpus, most_apart):
    docs, length = table(spark, [*corpus, "xyz " * 400]), 400
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i:i + length] for t in raw.values() for i in range(len(t) - length + 1))
    rows = repeated_passages.without_repeats(docs, most_apart=most_apart).collect()
    assert len(rows) == len(raw)
    for r in rows:
        own, gone = raw[r.doc_id], np.zeros(len(raw[r.doc_id]), dtype=bool)
        for i in range(len(own) - length + 1):
            if seen[own[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(own), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_repeated_passage_far_into_a_long_text(spark):
    passage = " ".join(words(5, 200))[:600]
    letters = np.random.default_rng(1).integers(97, 123, (1 << 24) + 5000, np.uint8)
    docs = spark.createDataFrame([(1, letters.tobytes().decode() + "-" + passage + "-"),
                                  (2, "+" + passage + "+")], "doc_id long, text string")
    rows = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in rows} == {1: (600, 1), 2: (600, 1)}


def test_suffix_order_equals_plain_sort():
    rng = np.random.default_rng(1)
    for trial in range(200):
        text = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 60)).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_order(text, 1000).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    never = F.col("doc_id") < 0
    for found in (near_duplicates.near_duplicates(docs), mixing.mixed(docs),
                  toxicity.toxicity(docs, labels, never), personal_data.personal_spans(docs),
                  quality.quality_verdicts(docs), packing.packed(docs, path),
                  language_model.scored(docs, never), repeated_passages.without_repeats(docs),
                  page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
                  vector_duplicates.near_duplicate_vectors(spark.createDataFrame(
                      [], "vec_id long, embedding array<float>, label int"))):
        assert found.collect() == []
