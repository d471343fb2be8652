"""Token alignment and collocations against plain versions, and the quality model on held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm import jobs
from feedgate.llm.collocations import RANKS, Frequent, count_pairs, mine_collocations
from feedgate.llm.quality_model import measure_texts, score_quality, train_quality_model
from feedgate.llm.token_alignment import ID_BITS, align_tokenizers, rate_links

R = random.Random(8)
WORDS = "the of new york city a in Time series data lake über été 東京 12 x1".split()
SCHEMA = "doc_id int, text string, lang string, score string, n bigint"


def prose(n):
    return "".join(R.choice(WORDS[:R.choice([3, 6, 16])]) + R.choice([" ", " ", " ", " ", ", ", ".\n", "\t"]) for _ in range(n))


TEXTS = [prose(R.randint(1, 90)) for _ in range(60)]
TEXTS += [TEXTS[0], TEXTS[0], None, "", " ", "\n", "a", "z" * 5000, "<|endoftext|> </s> <0x41>", "two  spaces ▁ mark", "ﬁ ½ \u0000 👍🏽", "no_space" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], "own", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).cache()


def plain_alignment(text, a, b):
    """The groups of one text, or none."""
    if not text:
        return []
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(s): s for s in signs} | {chr(256 + i): s for i, s in enumerate(sorted(set(range(256)) - set(signs)))}
    left, ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    left = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(left.ids, left.tokens)]
    right = [(i, bytes([int(p[3:5], 16)]) if b.IsByte(i) else p.replace("▁", " ").encode()) for i, p in zip(ids, map(b.id_to_piece, ids))]
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == (" " + text).encode():
        return []
    groups, own, ends = [], ([], []), [0, 0]
    while left or right:
        side = int(ends[0] > ends[1])
        i, t = (left, right)[side].pop(0)
        own[side].append(i)
        ends[side] += len(t)
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("max_common", [1 << 18, 40, 0])
def test_token_links_equal_plain_alignment(docs, max_common):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    groups = [plain_alignment(t, a, b) for t in TEXTS]
    assert sum(map(bool, groups)) >= len(TEXTS) - 5
    links = [Counter((x, y) for p, q in own for x in p for y in q) for own in groups]
    held = Counter(pair for own in [*links, links[3]] for pair in own)      # row 3 stands twice
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    aligned = align_tokenizers(docs)
    for r in aligned.collect():
        assert {(k >> ID_BITS, k & (1 << ID_BITS) - 1): n for k, n in zip(r["links"], r["times"])} == links[r["doc_id"]]
    got = sorted(tuple(r) for r in rate_links(aligned, max_common).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())
    want = [(i, sum(len(p) for p, _ in own), sum(len(q) for _, q in own), len(own), sum(links[i].values()),
             ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in own),
             sum(n for pair, n in links[i].items() if held[pair] == best[pair[0]]),
             sum(n * held[pair] for pair, n in links[i].items())) for i, own in enumerate(groups)]
    assert got == sorted([*want, want[3]])


def plain_collocations(rows, top, min_count=10):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in often.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in often.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_plain_counts(docs, top):
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    want = plain_collocations(rows, top)
    assert len(want) > 10 and sorted(tuple(r) for r in mine_collocations(docs, top=top).collect()) == want


def test_tiles_and_coordinates_count_alike():
    r = np.random.default_rng(3)
    h = r.integers(0, 1 << 63, 3 * RANKS, dtype=np.uint64)
    order = np.argsort(h[:RANKS])
    known = Frequent(np.zeros(1, np.uint64), h[:RANKS][order], order)
    at = np.minimum((r.pareto(0.6, (2, 400_000)) * 20).astype(int), len(h) - 1)
    a, b, n = count_pairs(h[at[0]], h[at[1]], known, known)
    want = Counter(zip(h[at[0]].tolist(), h[at[1]].tolist()))
    assert len(a) == len(want) and dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want


def test_quality_on_held_out_rows(spark, data_root, docs):
    scored = jobs.quality_scores(spark, f"{data_root}/sf0.1").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out")
    right = {r["quality"]: r["right"] for r in scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.85
    assert score_quality(docs, None).where("score = 0.5").count() == docs.count()


def test_quality_learns_a_pair_of_measures(spark):
    """Digits or capitals alone are fine; both together, or neither, are not."""
    def text(k):
        word = ("WORD" if k & 1 else "word") + ("7" if k & 2 else "x")
        return " ".join(f"{word}{'abcdefgh'[R.randrange(8)]}" for _ in range(40))
    table = spark.createDataFrame([(k, text(k), int(k % 4 in (1, 2))) for k in range(600)], "doc_id int, text string, quality int")
    model = train_quality_model(table.where("doc_id < 400"), table)
    new = score_quality(table.where("doc_id >= 400"), model).join(table, "doc_id")
    assert new.where((F.col("score") > 0.5).cast("int") != F.col("quality")).count() == 0


def test_odd_texts_and_empty_tables(spark, docs):
    x = measure_texts([None, "", " \n", "a", "b " * 100_000])
    assert np.isfinite(x).all() and (x[0] == x[1]).all()
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert train_quality_model(docs, labels) is None and score_quality(none, None).count() == 0
    assert rate_links(align_tokenizers(none)).count() == mine_collocations(none).count() == 0
