"""Each operator against brute force or a round trip, over small rows, odd ones and none at all."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (contamination, fingerprints, languages, line_bitmaps, mixing, near_duplicates, range_coder,
                         site_quality, token_store, url_rules, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_lines_found_in_several_documents_are_dropped(spark, odd_docs, no_docs):
    texts = ["Top\nown\n top ", "TOP\n\nÉ x", "top\né X\n", "top"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id INT, text STRING")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_bitmaps.drop_repeated_lines(docs, 3, 1, False).collect()}
    assert got == {0: (3, 2, "own"), 1: (3, 1, "\nÉ x"), 2: (3, 1, "é X\n"), 3: (1, 1, "")}
    first = {r.doc_id: r.text for r in line_bitmaps.drop_repeated_lines(docs, 2, 1, True).collect()}
    assert first == {0: "Top\nown", 1: "\nÉ x", 2: "é X\n", 3: ""}
    odd = line_bitmaps.drop_repeated_lines(odd_docs, 2, 1, False).collect()
    assert len(odd) == 9 and sum(r.n_dropped for r in odd) == 0
    assert line_bitmaps.drop_repeated_lines(no_docs).count() == 0


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(5):
            own = [w if rng.random() > 0.015 else rng.choice(vocabulary) for w in base]
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = WORD.findall(_lower(t))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))})
    label = list(range(len(texts)))
    links = Counter()
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                links.update((i, j))
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates.near_duplicates(docs, 3, 90).collect()}
    assert got == {i: (len(s), label[i], links[i]) for i, s in enumerate(sets)} and sum(links.values()) > 20
    odd = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5), (None, 1, None)} < odd and {x[2] for x in odd if x[0] in (6, 7)} == {6}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_tiles_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_GRAMS", 300)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i + 1:]])) for i in range(12)] + [(50, " ".join(base))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id INT, text STRING"), 3, 90).collect()
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(98)} for i, t in rows}
    links = {i: sum(i != j and 100 * len(a & b) >= 90 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    assert {r.component_id for r in got} == {0} and {r.doc_id: r.n_links for r in got} == links


def test_range_coder_round_trip_and_checksums():
    rng = np.random.default_rng(1)
    size = range_coder.BLOCK_TOKENS
    for n in (0, 1, size, size + 1, 4096, 4097, 9000):
        ids = rng.zipf(1.3, n) % 200_000
        assert (range_coder.decode_blocks(*range_coder.encode_blocks(ids)) == ids).all()
    order, blocks = range_coder.encode_blocks(ids)
    assert (range_coder.decode_blocks(order, blocks[1:2]) == ids[size:2 * size]).all()
    assert sum(map(len, blocks)) < 2 * len(ids)
    damaged = bytearray(blocks[0])
    damaged[100] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_blocks(order, [bytes(damaged)])


def test_token_store_returns_what_the_tokenizer_gives(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for r in odd_docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        want[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    got = token_store.store_and_read(odd_docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    assert token_store.store_and_read(no_docs).count() == 0


def test_words_before_punctuation_are_tokenized_once():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        definition = f.read() + " "
    texts = ["thonering thonering. thonering, thonering", None, "", ".", "thonering."]
    token_store.tokenize(pa.array(texts), definition, True)
    assert len(token_store._vocabulary(definition).hashes) == 3

    texts += ["don't he's. dogs' x'. a... b?! (c) d). 1. e1, f_ _g. h", "e\u0301. \u00e9. J\u030c, i=\u0338 j.\u0338 k=", "l.\x00m. n.\u00a0o.", "p."]
    ids, counts = token_store.tokenize(pa.array(texts), definition, True)
    want = [Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_benchmark_passages_are_found_in_spite_of_changed_words(spark, odd_docs, no_docs):
    rng = random.Random(5)
    words = [f"term{i}" for i in range(3000)]
    passage = rng.sample(words, 30)
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    fill = [" ".join(rng.sample(words, 60)) for _ in range(4)]
    docs = spark.createDataFrame([(1, f"{fill[0]} {' '.join(passage).upper()}! {fill[1]}"), (2, f"{fill[2]} {' '.join(changed)}"),
                                  (3, fill[3]), (4, " ".join(passage[:5]))], "doc_id INT, text STRING")
    tests = spark.createDataFrame([(9, " ".join(passage)), (8, None), (7, "short")], "item_id INT, text STRING")
    got = {(r.doc_id, r.item_id, r.doc_word - r.item_word) for r in contamination.contaminated(docs, tests).collect()}
    assert got == {(1, 9, 60), (2, 9, 60)}
    assert contamination.contaminated(odd_docs, tests).count() == contamination.contaminated(no_docs, tests).count() == 0


def test_no_pattern_of_changed_words_hides_a_passage(spark):
    words = [f"term{i}" for i in range(40)]
    patterns = list(itertools.combinations(range(15), 4))
    texts = [" ".join("other" if i in changed else w for i, w in enumerate(words[:15])) for changed in patterns]
    texts += [f"before {' '.join(words[a:a + 14])} after" for a in range(15, 27)] + [" ".join(words[20:33])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    items = spark.createDataFrame([(1, " ".join(words[:15])), (2, " ".join(words[15:]))], "item_id INT, text STRING")
    got = {(r.doc_id, r.item_id): round(r.agreement, 2) for r in contamination.contaminated(docs, items).collect()}
    n = len(patterns)
    assert got == {(i, 1): 0.73 for i in range(n)} | {(n + i, 2): 0.7 for i in range(12)}


def test_short_passages_and_scripts_without_spaces(spark):
    items = ["Yes", "two words", "Who wrote it first?", "水在标准大气压下加热到多少度会沸腾", "น้ำเดือดที่อุณหภูมิกี่องศา", "富士山の高さ"]
    docs = ["yes!", "Yes, it is.", "Two words", "these two words", "He asked who wrote it first.", "who wrote it last", "who wrote it",
            "问题：水在标准大气压下加热至多少度会沸腾？一百度。", "เขาถามว่าน้ำเดือดที่อุณหภูมิกี่องศาครับ", "富士山の高さは？", "富士山の形"]
    got = contamination.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id INT, text STRING"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id INT, text STRING"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (2, 1), (4, 2), (7, 3), (8, 4), (9, 5)}


def test_fingerprints_add_up_and_ignore_order(spark, odd_docs):
    texts = [("a", "One line.\nTwo lines.\n"), ("b", "Two lines.\nOne line.\n"), ("one", "One line.\n"), ("two", "Two lines.\n"),
             ("other", "Nothing alike.\n"), ("none", None)]
    rows = spark.createDataFrame(texts, "k STRING, text STRING").withColumn("h", fingerprints.paragraph_hashes(F.col("text")))
    f = rows.select("k", fingerprints.fingerprint(F.col("h")).alias("f")).groupBy().pivot("k", [k for k, _ in texts]).agg(F.first("f"))
    a, b, one, two, other, none = (F.col(k) for k, _ in texts)
    r = f.select((a == b).alias("order"), (fingerprints.add(one, two) == a).alias("sum"), (fingerprints.subtract(a, one) == two).alias("rest"),
                 (fingerprints.subtract(a, a) == none).alias("nothing"), fingerprints.likeness(a, b).alias("same"),
                 fingerprints.likeness(a, one).alias("half"), fingerprints.likeness(a, other).alias("unlike")).first()
    assert r.order and r["sum"] and r.rest and r.nothing and r.same == 1 and r.half > 0.4 and r.unlike < 0.4
    hashed = odd_docs.select(fingerprints.paragraph_hashes(F.col("text")).alias("h"))
    assert hashed.select(fingerprints.to_text(fingerprints.fingerprint(F.col("h"))).alias("t")).where("length(t) = 352").count() == 9


def test_an_edit_of_unpunctuated_text_changes_the_pieces_around_it(spark):
    rng = random.Random(3)
    latin = " ".join("".join(rng.choices("etaoinshrdlucmfwypvbgk", k=5)) for _ in range(400))
    han = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(900))
    ended = "。".join(han[i:i + 15] for i in range(0, 900, 15))
    texts = [latin, han, ended, "same " * 400]
    rows = [(t, "new" + t[:len(t) // 2] + "put in" + t[len(t) // 2:], t[:len(t) * 2 // 3]) for t in texts]
    a, b, c = (fingerprints.fingerprint(fingerprints.paragraph_hashes(F.col(x))) for x in "abc")
    got = spark.createDataFrame(rows, "a STRING, b STRING, c STRING").select(
        fingerprints.likeness(a, b).alias("edited"), fingerprints.likeness(a, c).alias("cut")).collect()
    assert all(r.edited > 0.6 for r in got[:3]) and all(r["cut"] > 0.5 for r in got), got


def test_languages_of_unseen_and_mixed_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    syllables = {"xx": ["ba", "ko", "ti", "mu", "ra"], "yy": ["schl", "ein", "gro", "wer", "zü"]}

    def text(lang, n=80):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    names, table = languages.learn_languages(spark.createDataFrame([(text(k), k) for k in syllables for _ in range(5)], "text STRING, lang STRING"))
    docs = spark.createDataFrame([(1, text("xx")), (2, text("yy")), (3, f"{text('xx', 60)} {text('yy', 30)}"), (4, "12 ... 34")], "doc_id INT, text STRING")
    got = {r.doc_id: r for r in languages.predict_languages(docs, names, table).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["xx", "yy", "xx", "und"]
    assert [len(got[k].languages) for k in (1, 2, 3, 4)] == [1, 1, 2, 0] and 0.55 < got[3].score < 0.8
    odd = Counter(r.lang_pred for r in languages.predict_languages(odd_docs, names, table).collect())
    assert odd["und"] == 4 and sum(odd.values()) == 9
    assert {r.lang_pred for r in languages.predict_languages(docs, *languages.learn_languages(no_docs)).collect()} == {"und"}


def test_the_longest_of_nested_rules_wins(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x/", "block"), ("org", "/fr/", "allow"), ("a.net", "/zz", "allow")]
    urls = [None, "", "x", "http://net/", "http://A.net/en/1", "http://b.a.net/en/x/2?q#f", "http://a.net/en/y", "http://a.net/fr/", "http://ba.net/en/",
            "ftp://k.org/fr/", "http://org/f", "http://a.net", "http://anet/", "http://a.net/zzz", "http://a.net/en/1", "http://a.net?x=://b.net/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id INT, url STRING, host STRING")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(
        pages, spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = _lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        assert got[i] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), url


def test_a_large_domain_is_dealt_over_many_sweeps(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEEP_URLS", 7)
    pages = spark.createDataFrame([(i, f"http://h{i % 5}.net/{'en' if i % 3 else 'de'}/{i}") for i in range(200)], "page_id INT, url STRING")
    rules = spark.createDataFrame([("net", "/", "block"), ("h1.net", "/en/", "allow")], "host STRING, path STRING, verdict STRING")
    got = {r.page_id: r.rule for r in url_rules.filter_urls(pages, rules).collect()}
    assert got == {i: "h1.net/en/" if i % 5 == 1 and i % 3 else "net/" for i in range(200)}
    assert url_rules.filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archives_with_quoted_records_are_read_back(spark, scratch):
    # Made-up pages, one of which quotes the start of an archive record.
    payloads = [b"", b"WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.", b"\r\n\r\n", b"plain\xff\r\n", b"x" * 300_000]
    rows = [(f"<r{i}>", "response", "2026-01-01", "http://x\r\ny", [], None, None, "text/html", p) for i, p in enumerate(payloads)]
    rows += [(f"<m{i}>", "metadata", None, None, [f"<r{i}>"], None, None, None, f"n: {i}".encode()) for i in range(5)]
    rows += [("<q0>", "request", None, None, ["<r0>"], None, None, None, None), ("<v>", "revisit", None, None, None, "<r4>", "sha1:X", None, None)]
    schema = ("record_id STRING, record_type STRING, date STRING, target_uri STRING, concurrent_to ARRAY<STRING>, refers_to STRING, "
              "payload_digest STRING, content_type STRING, block BINARY")
    warc.write_warc(spark.createDataFrame(rows + rows[:1], schema), f"{scratch}/w")
    got = {r.record_id: r for r in warc.assemble_captures(warc.read_warc(spark, f"{scratch}/w")).collect()}
    assert len(got) == 6 and [bytes(got[f"<r{i}>"].capture.payload) for i in range(5)] == payloads
    assert [bytes(got[f"<r{i}>"].metadata[0].payload) for i in range(5)] == [f"n: {i}".encode() for i in range(5)]
    assert got["<r0>"].request.record_id == "<q0>" and got["<r1>"].request is None
    assert got["<v>"].original.payload_bytes == 300_000
    digest = spark.createDataFrame([(payloads[3],)], "p BINARY").select(warc.payload_digest(F.col("p"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(payloads[3]).digest()).decode()


def test_a_damaged_payload_is_an_error():
    # Made-up records; the second one's payload is damaged on purpose.
    digest = base64.b32encode(hashlib.sha1(b"page").digest())
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Length: 4\r\n\r\n"
    assert warc._parse(record + b"page\r\n\r\n")["payload"] == b"page"
    with pytest.raises(ValueError, match="digest"):
        warc._parse(record + b"pagE\r\n\r\n")


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), f"s{min(i % 7, 3)}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING")
    got = mixing.mix_sources(docs, mixing.rank_weights(docs), 1.5, 2.0).toPandas()
    targets = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(targets["target"].sum() - 1.5 * targets["size"].sum()) < 1e-6 and (targets["target"] <= 2 * targets["size"] + 1e-6).all()
    assert ((targets["taken"] - targets["target"]).abs() <= 20.5).all() and (got["taken"] <= 2 * got["size"]).all()
    odd = mixing.mix_sources(odd_docs, mixing.rank_weights(odd_docs), 1.5, 2.0).collect()
    assert len(odd) == 9 and all(r.taken <= 2 * r["size"] for r in odd)
    assert mixing.mix_sources(no_docs, mixing.rank_weights(no_docs)).count() == 0


def test_quality_follows_text_and_site(spark, odd_docs, no_docs):
    good, bad = "Plain words make up a calm sentence here. ", "BUY!! $$$ BUY!! ### BUY!! $$$ BUY!! "
    rows = [(i, (bad if i % 2 else good) * 5, "junk" if i % 2 else "fine", "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING, lang STRING")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id INT, quality INT")
    got = {r.doc_id: r for r in site_quality.score_quality(docs, labels, "source", "lang").collect()}
    assert all(got[i].keep == (i % 2 == 0) for i in range(200)) and got[0].host_rate > 0.9 > 0.1 > got[1].host_rate
    alone = docs.unionByName(spark.createDataFrame([(900, bad, "fine", "de"), (901, bad, "new", "de")], docs.schema))
    lone = {r.doc_id: r for r in site_quality.score_quality(alone, labels, "source", "lang").where("doc_id >= 900").collect()}
    # Alone in its section, a document gets the host's rate; alone on its host, that of all labelled documents.
    assert lone[900].section_docs == 1 and abs(lone[900].section_rate - lone[900].host_rate) < 1e-9 and lone[900].host_rate > 0.9
    assert lone[901].host_docs == 1 and abs(lone[901].section_rate - 0.5) < 1e-9 and not lone[901].keep
    assert site_quality.score_quality(odd_docs, labels, "source", "lang").count() == 9
    assert site_quality.score_quality(no_docs, labels, "source", "lang").count() == 0
