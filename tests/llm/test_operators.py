"""The corpus operators against plain Python over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from velodata.llm import (bpe, credentials, exact_dedup, line_dedup, near_dedup, packing, quality, suffix_dedup, topk,
                          url_filter)
from velodata.llm.components import connected_components

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards box and nine jocks quiz in the deep fog of it"
DOCS = "doc_id long, text string, kept string, component string"


def odd_texts() -> list:
    """Texts made up for these tests: null, empty, blank, repeated, very long, and other scripts."""
    words = PROSE.split()
    varied = [" ".join(words[i:] + words[:i]) + f". Number {i}" for i in range(12)]
    return [None, "", " \n\t ", "a", PROSE, PROSE, PROSE.upper(), "  " + PROSE, *varied, "é漢字🙂 " * 40, "ab" * 4000,
            (PROSE + "\n") * 3, "x<|endoftext|>y", " ".join(varied) + "\n" + PROSE, PROSE * 60]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return bpe.tokenizer_path()


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def without_repeated_strings(texts) -> list[tuple[int, int, str]]:
    """Bytes, removed bytes and digest of the rest for each text, by comparing all strings of 100 bytes."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            cut[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        found.append((len(data), int(cut.sum()), sha(np.frombuffer(data, np.uint8)[~cut].tobytes())))
    return found


@pytest.mark.parametrize("frequent", [suffix_dedup.FREQUENT, 1])
def test_repeated_strings_are_cut(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    rows = suffix_dedup.drop_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, sha(bytes(r.kept))) for r in rows} == dict(
        zip(texts, without_repeated_strings(texts.values())))


def test_one_of_several_rows_with_the_same_id_keeps_a_string(spark):
    """Made-up rows: ids repeat with equal and with other texts, or are missing."""
    other = PROSE[::-1]
    rows = [(7, PROSE), (None, PROSE), (7, PROSE), (7, other), (8, other + "!"), (None, None)]
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    want = [(i, *found) for (i, _), found in zip(ordered, without_repeated_strings(text for _, text in ordered))]
    cut = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, sha(bytes(r.kept))) for r in cut), key=str) == sorted(want, key=str)


def test_smallest_id_keeps_a_string_whatever_order_documents_arrive_in():
    text = " ".join(f"word{i}" for i in range(40))
    anchors = suffix_dedup.anchor_runs(np.frombuffer(text.encode(), np.uint8))[1].view(np.int64)
    batches = [pd.DataFrame({"doc_id": [i], "text": [text], "anchors": [anchors]}) for i in (3, 1, 2)]
    found = pd.concat(suffix_dedup._shards(iter(batches)))
    assert set(found.loc[found["anchor"].isna(), "doc_id"]) == {2, 3}
    assert set(found.loc[found["anchor"].notna(), "doc_id"]) == {1}


def test_pieces_cover_every_id_once(docs, texts, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, size=64).orderBy("doc_id", "start").collect():
        assert r.start == len(found[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        found[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == ids
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0, *[n for _, n in pieces[:-1]]]).tolist()
        assert sum(n for _, n in pieces) in (1, 2, 4, 8, 16, 32, 64)


def test_level_with_the_smallest_sum_of_squares():
    rng = np.random.default_rng(5)
    packer = packing.Packer(16)
    for _ in range(300):
        packer.levels[1:16] = rng.integers(0, 4, 15)
        n = int(rng.integers(1, 16))

        def squares(level):
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 16
            return int((after[1:16] ** 2).sum())

        allowed = [h for h in range(17 - n) if h == 0 or packer.levels[h]]
        assert squares(packer.choose(n)) == min(map(squares, allowed))


@pytest.mark.parametrize("max_words", [url_filter.MAX_WORDS, 6])  # one group of hosts, and several
def test_every_host_is_answered_exactly(spark, max_words):
    urls = [f"http://H{i}.example.net/en/{i}?q#f" for i in range(800)] + [None, "", "no url", "https://x.org", "a://b.org/",
            "http://example.org/es/1", "http://m.example.org/en/12", "http://example.com/de/", "http://badexample.org/es/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([(f"h{i}.example.net",) for i in range(0, 800, 7)], "key string")
    rows = url_filter.judge_urls(pages, listed, max_words=max_words).orderBy("page_id").collect()
    assert [r.listed for r in rows] == [i < 800 and i % 7 == 0 for i in range(len(urls))]
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[800:]] == [
        ("", "", None, "allow")] * 3 + [("x.org", "", None, "allow"), ("b.org", "/", "org/", "allow"),
        ("example.org", "/es/1", "example.org/es/", "block"), ("m.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.com", "/de/", "com/de/", "block"), ("badexample.org", "/es/", "org/", "allow")]


def test_verdicts_equal_plain_rules_and_a_set_of_hosts(spark):
    hosts = ["org", "ORG", "a.org", "example.org", "www.Example.org", "notexample.org", "com", "x.com", "com.x", "É.com", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/2", "/en/12?x=/es/", "/fr/a", "/de/#b", "?/de/", "#/fr/", "/DE/", "//x://y/"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    listed = {"x.com", "a.org", "notexample.org"}

    def judged(url):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fitting = [rule for rule in url_filter.RULES
                   if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)]
        if fitting:
            longest = max(fitting, key=lambda rule: len(rule.host + rule.path))
            return host, path, longest.host + longest.path, longest.verdict
        return host, path, None, "block" if host in listed else "allow"

    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame([(h,) for h in listed], "key string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: judged(u) for i, u in enumerate(urls)}


def test_classifier_tells_junk_on_held_out_labels(spark, small_dir):
    scored = quality.score_quality(spark.read.parquet(os.path.join(small_dir, "documents.parquet")))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    rows = scored.join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def test_classifier_takes_odd_texts(docs, texts):
    rows = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert len(rows) == len(texts) and not any(rows[i].kept for i in (0, 1, 2))
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    key, digest, random = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "x9Kd82Lmq0ZtR4vW7pYs3BnC"
    texts = [None, "", f"é password = 'hunter22' and {key}.", f"token: abc token=secret=abcdefgh {digest}", f"see {random}!",
             "zzzzzzzzzzzzzzzzzzzzzzzz1 plain-words-2024", "api_key=short"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in credentials.secret_report(docs).collect()}
    assert spans[0] == spans[1] == spans[5] == spans[6] == ""
    assert spans[2].startswith("assign:2:22,access:28:50")
    assert "assign:11:32" in spans[3] and f"hex:33:{33 + len(digest)}" in spans[3]
    assert spans[4] == f"entropy:4:{4 + len(random)}"
    masked = {r.doc_id: r.text for r in credentials.redact_secrets(docs).collect()}
    assert masked[0] is None and masked[4] == "see [secret]!" and masked[2] == "é [secret]' and [secret]."


def test_ids_and_decoded_texts_equal_the_library(docs, texts, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    for r in bpe.round_trip(docs, vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_transducer_emits_only_final_tokens(vocabulary):
    with open(vocabulary, "rb") as file:
        encoder = bpe.Encoder(file.read())
    rng = np.random.default_rng(7)
    for _ in range(20):
        data = bytes(rng.choice(list(b"aehtinosrl"), 3000).astype(np.uint8))
        parts = encoder.transduce(data[i:i + 37] for i in range(0, len(data), 37))
        assert [i for part in parts for i in part] == encoder.merged(data)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: exact_dedup.F.substring(exact_dedup.sha256(c), 1, 1)])
def test_longest_of_equal_texts_stays(docs, texts, digest):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    rows = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 120])
def test_near_copies_are_connected(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "one", "ONE", *[" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(0, 60, 4)], " ".join(words)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[j:j + 3]) for j in range(max(len(w) - 2, 1))} if w else set())
    label = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, 3, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), x) for s, x in zip(sets, label)]


def test_near_copies_meet_among_documents_with_shared_passages(spark):
    # Documents made up of passages that many others share, each with a near copy.
    rng = np.random.default_rng(11)
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(20)]
    texts = []
    for i in range(400):
        text = " ".join(passages[j] for j in rng.permutation(20)[:10])
        texts += [text, " ".join([text, *[f"end{i}w{j}" for j in range(12)]])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_no_task_holds_more_than_two_blocks_of_a_loose_group(spark, monkeypatch):
    # Pages made up on one template, too different to be near copies.
    rng = np.random.default_rng(4)
    texts = []
    for i in range(100):
        words = [f"w{j}" for j in range(100)]
        for j in rng.choice(24, 3, replace=False):
            words[4 * j + 2] = f"new{i}at{j}"
        texts.append(" ".join(words))
    confirm = near_dedup._confirm

    def bounded(k, threshold):
        run = confirm(k, threshold)

        def checked(batches):
            rows = pd.concat(batches)
            assert rows.groupby(["component", "block"]).size().max() <= 50
            return run(iter([rows]))

        return checked

    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(near_dedup, "_confirm", bounded)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert all(r.kept for r in near_dedup.near_duplicates(docs, 3, 85).collect())


def test_sketches_rarely_lose_a_pair_at_the_threshold():
    rng = np.random.default_rng(3)
    for threshold in (0.8, 0.85):
        differing = rng.binomial(near_dedup.SKETCH, (1 - threshold) / 2, 1_000_000)
        assert (differing > near_dedup.loosest(threshold)).mean() <= 1e-5


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_best_matches_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(90)]
    odd = [(100, None), (120, [float("nan")] * 6), (121, [None] * 6), (122, [float("inf")] * 6)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    rows = topk.top_matches(frame, k=5, query_every=20).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    want = [(q, n + 1, i, -s) for q in range(0, 90, 20)
            for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert [tuple(r) for r in rows] == want


def test_scores_of_large_components_are_exact(spark):
    rng = np.random.default_rng(4)
    for scale in (2.0 ** 20, 2.0 ** 40):
        vectors = [(i, (rng.normal(size=6 if i % 7 else 4) * scale).tolist()) for i in range(60)]
        vectors += [(200, [300000.0 * scale]), (201, [400000.0 * scale]), (202, [-1.0])]
        frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
        rows = topk.top_matches(frame, k=4, query_bytes=200).collect()
        whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
        want = set()
        for q in (i for i in whole if i % 20 == 0):
            dots = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                          if i != q and len(v) == len(whole[q]))
            want |= {(q, n, i, -s if -(1 << 63) <= -s < 1 << 63 else None) for n, (s, i) in enumerate(dots[:4], 1)}
        assert {tuple(r) for r in rows} == want


def test_repeated_passages_stay_with_the_smallest_id(spark):
    passage = " ".join(f"Sentence {i} of a passage, which several documents hold." for i in range(6))
    chinese = "中文的段落没有空格" * 25
    texts = {9: f"A start. {passage} An end.", 3: f"{passage}\nMore.", 5: f"x\n{chinese}", 6: f"{chinese}\ny", 7: None,
             8: "", 4: "Stock phrase.\nOne.", 10: "Stock phrase.\nTwo.", 11: f"{passage.upper()}\n\n{passage}"}
    rows = [*texts.items(), (3, f"{passage}\nMore.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    want = {i: t or "" for i, t in texts.items()} | {9: "A start. An end.", 6: "y", 11: ""}
    assert {r.doc_id: r.text for r in found} == want
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.text == "".join(c for i, c in enumerate(text) if not any(a <= i < b for a, b in r.removed))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_random_strings_are_found_by_entropy(spark):
    rng = np.random.default_rng(5)
    letters = np.array([*"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"])
    # Strings made up for this test: plain paths, and random ones over few or many characters.
    plain = ["com/2019/05/quick-brown-fox-jumps", "/usr/lib/python3/dist-packages/numpy", "org/wiki/World_War_2_casualties",
             "a/b-" * 20000 + "1"]
    drawn = ["".join(rng.choice(letters[:size], 30)) for size in (3, 8, 16, 52, 62) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(plain + drawn)], "doc_id long, text string")

    def random(string):
        if string in plain or re.search(credentials.PLAIN_PART, string):
            return False
        bits = (credentials.HEX_BITS if re.fullmatch("[0-9a-f]+|[0-9A-F]+", string) else
                credentials.LETTER_BITS if string.isalpha() else credentials.MIXED_BITS)
        windows = [string[i:i + 20] for i in range(len(string) - 19)]
        return any(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) >= bits - 1e-9 for w in windows)

    found = {r.doc_id: "entropy:0:" in r.spans for r in credentials.secret_report(docs).collect()}
    assert found == {i: random(s) for i, s in enumerate(plain + drawn)} and sum(found.values()) > 30


def test_a_million_blanks_are_packed(spark, vocabulary):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_100_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
    assert ids == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids + [packing.END]
