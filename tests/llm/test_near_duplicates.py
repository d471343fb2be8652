"""Texts that share passages without being near duplicates cost few comparisons."""

import random

from feedgate.llm import jaccard_join


def test_variants_below_the_threshold_are_told_apart_without_their_texts(spark, monkeypatch):
    # Made-up texts: 60 variants of one text, any two of which have two thirds of their runs of 5 words in common.
    r = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    variants = []
    for v in range(60):
        words = list(base)
        for i in r.sample(range(5, 295, 10), 6):
            words[i] = f"v{v}-{i}"
        variants.append(" ".join(words))
    rows = list(enumerate(variants)) + [(100, variants[7] + " end")]
    compared, verify = [], jaccard_join._verify

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verify", counted)
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {x["doc_id"]: x["component_id"] for x in jaccard_join.jaccard_components(docs, words=5, percent=80).collect()}
    assert got == {**{k: k for k in range(60)}, 100: 7}
    assert sum(compared) < 60


def test_a_large_group_of_near_copies_is_joined_by_few_comparisons(spark, monkeypatch):
    # Made-up texts: 150 near copies of one text, and a longer one that shares most with all of them but is
    # similar to none. Its other words stand in 200 further texts.
    r = random.Random(3)
    base, notice = [f"w{i}" for i in range(400)], [f"n{i}" for i in range(60)]
    rows = [(0, " ".join(base + notice))]
    for k in range(1, 151):
        words = list(base)
        for i in r.sample(range(400), 3):
            words[i] = f"v{k}-{i}"
        rows.append((k, " ".join(words)))
    rows += [(k, " ".join(notice + [f"o{k}-{i}" for i in range(60)])) for k in range(1000, 1200)]
    compared, verify = [], jaccard_join._verify

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verify", counted)
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {x["doc_id"]: x["component_id"] for x in jaccard_join.jaccard_components(docs).collect()}
    assert got == {k: 1 if 1 <= k <= 150 else k for k, _ in rows}
    assert sum(compared) < 10 * 150
