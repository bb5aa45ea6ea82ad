"""Benchmark passages, phrases and the Merkle manifest against plain Python over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from velodata.llm import decontamination, manifest, phrases
from velodata.llm.tables import stored

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def drawn(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


def lower(text) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("set_bytes", [decontamination.SET_BYTES, 3000])
def test_benchmark_passages_are_found_and_cut(spark, set_bytes):
    rng = np.random.default_rng(1)
    items = [("a", drawn(rng, 25)), ("b", drawn(rng, 25)), ("b", "short item"), ("c", "ÉTÉ"), ("d", None), ("e", "... !"),
             (None, drawn(rng, 12)), ("f", drawn(rng, 30))]
    passages = [text for _, text in items if text]
    texts = [None, "", "?!", "Été", "été ÉTÉ", passages[0], passages[0].upper() + passages[1], "short, ITEM; short",
             " ".join(passages[0].split()[:9]), passages[5], *(
                 f"{drawn(rng, 40)} x-{passages[i % 2]}, {drawn(rng, 8)} {passages[-1][:90]}" for i in range(12))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(5, passages[0], "clash")],
                                 "doc_id long, text string, items string").repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_passages(docs, bench, set_bytes=set_bytes).cache()

    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for at in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[at:at + 10])].add(item)
    for r in found.collect():
        places = [(m.start(), m.end()) for m in word.finditer(lower(texts[r.doc_id]))]
        words, hit, held = word.findall(lower(texts[r.doc_id])), set(), set()
        for n in {*map(len, windows)}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= {*range(at, at + n)}
                    held |= windows[tuple(words[at:at + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(held - {None}))
        inside = {i for i, (a, b) in enumerate(places) if any(s.start <= a and b <= s.stop for s in r.spans)}
        assert inside == hit
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(found).collect()}
    assert cut[0] is None and cut[5] == "" and cut[7] == "; short" and cut[2] == "?!"
    assert {r.doc_id for r in decontamination.drop_contaminated(found).collect()} == {0, 1, 2, 3, 8}
    assert decontamination.find_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0


def test_phrases_equal_plain_counting(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " . ,", "É é.É é\tÉ é", *(f"{drawn(rng, 30)}. New York City, {drawn(rng, 5)}\nnew york city" for _ in range(40))]
    rows = [(i, t, [None, "und", "en", ""][i % 4]) for i, t in enumerate(texts)]
    found = phrases.mine_phrases(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least=6, listed=15)

    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[at:at + n]) for n in range(1, 6) for at in range(len(words) - n + 1))
    want = set()
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if a >= 6}
        inner = {q[at:at + n] for q, b in often.items() for n in range(2, len(q)) for at in range(len(q) - n + 1)
                 if b >= often[q[at:at + n]]}
        best = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * total[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        want |= {(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(best)[:15], 1)}
    assert {tuple(r) for r in found.collect()} == want and want


def test_clashing_keys_start_the_phrases_over(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "a b c d " * 20)] * 3, "lang string, text string")
    want = {tuple(r) for r in phrases.mine_phrases(docs, least=5).collect()}
    word_key = phrases._word_key
    monkeypatch.setattr(phrases, "_word_key", lambda lang, word, seed: word_key(lang, word if seed else b"same", seed))
    with pytest.raises(phrases.PhraseKeyClash):
        phrases.frequent_phrases(docs, least=5)
    assert {tuple(r) for r in phrases.mine_phrases(docs, least=5).collect()} == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_frequent_phrases_take_no_more_rows_to_count(spark, monkeypatch):
    """Rows for each frequent phrase and each task would grow with the square of a corpus."""
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([("en", drawn(rng, 30)) for _ in range(40)], "lang string, text string").repartition(4)
    frame, made = type(docs), []
    map_in_arrow = frame.mapInArrow

    def counting(df, func, schema, *args, **kwargs):
        out = map_in_arrow(df, func, schema, *args, **kwargs)
        if "place" in df.columns and "n" in out.columns:
            made.append(out.count())
        return out

    monkeypatch.setattr(frame, "mapInArrow", counting)
    rows = []
    for least in (5, 50):
        _, (_, pairs) = phrases.frequent_phrases(docs, longest=2, least=least)
        rows.append((pairs.count() > 0, sum(made)))
        made.clear()
    assert rows == [(True, rows[0][1]), (False, rows[0][1])]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("levels", [manifest.LEVELS, 2])
def test_proofs_lead_to_the_root(spark, levels):
    lots = [None] * 5 + ["en"] * 37 + ["de"] + [""] * 2 + ["é"] * 16
    rows = [(i, lot, sha(str(i)), sha(str(i) if i % 5 else "forged")) for i, lot in enumerate(lots)] + [(None, "en", sha(""), sha(""))]
    leaves = spark.createDataFrame(rows, "id long, lot string, leaf string, claim string").repartition(5)
    found = {r.id: r for r in manifest.merkle_proofs(leaves, levels).withColumn(
        "folded", manifest.fold(F.col("claim"), F.col("proof"))).collect()}

    def root(level: list[str]) -> str:
        while len(level) > 1:
            level = [sha("".join(level[at:at + 2])) for at in range(0, len(level), 2)]
        return level[0]

    order = sorted({*lots}, key=lambda lot: (lot is not None, (lot or "").encode()))
    roots = {lot: root([leaf for i, of, leaf, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]) if of == lot])
             for lot in order}
    whole = root([roots[lot] for lot in order])
    assert len(found) == len(rows)
    for i, lot, leaf, claim in rows:
        r = found[i]
        assert (r.leaf, r.claim, r.subroot, r.root) == (leaf, claim, roots[lot], whole)
        assert (r.folded == whole) == (leaf == claim)
    assert manifest.merkle_proofs(leaves.limit(0)).count() == 0
    assert manifest.merkle_proofs(leaves.where("lot = 'de'")).first().root == sha("42")


def test_row_digests_tell_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "-", "é")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == sha("1:7-1:-2:é")


def test_relations_of_long_blocks_are_stored_in_small_row_groups(spark):
    """A reader unpacks a whole row group in each task, so its size must not follow that of a task's input."""
    blocks = spark.range(0, 2000, 1, 1).selectExpr("transform(sequence(1, 4096), x -> xxhash64(id, x)) as phrase")
    path = stored(blocks, "blocks", phrases.GROUP_BYTES).inputFiles()[0]
    groups = pq.ParquetFile(path.removeprefix("file:")).metadata
    assert groups.num_rows == 2000
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 2 * phrases.GROUP_BYTES
