"""The text operators against brute force, round trips and held-out labels, odd rows included.

All texts here, credentials and addresses among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedgate.llm.automaton import compile_patterns, parse
from feedgate.llm.decontamination import find_benchmark_items
from feedgate.llm.jaccard_join import jaccard_components
from feedgate.llm.language_id import identify_language, train_language_model
from feedgate.llm.packing import byte_level_encoding, pack_documents
from feedgate.llm.personal_data import find_personal_data, known_formats, redacted
from feedgate.llm.quality_rules import judge_quality, text_statistics
from feedgate.llm.repeated_spans import remove_repeated_spans
from feedgate.llm.secret_scan import DEFAULT_RULES, SecretScanner, find_secrets
from feedgate.llm.sharding import shard_documents
from feedgate.llm.toxicity import score_toxicity, train_toxicity_model

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kind string"
WORDS = [f"w{i}" for i in range(60)]
R = random.Random(4)
BASE = " ".join(R.choice(WORDS) + R.choice(["", "", "", "."]) for _ in range(120))
PASSAGE = " ".join(f"p{i}" + ("." if i % 9 == 8 else "") for i in range(63))
TEXTS = [(1, BASE), (2, BASE), (2, BASE), (3, BASE.replace("w7", "w8", 1)), (4, None), (5, ""), (6, " \n\t "), (7, "One."),
         (8, f"Some start here. {PASSAGE} The end is other."), (9, f"Another start. {PASSAGE} And more."), (None, "no id at all"),
         (10, "long " * 60_000), (11, "x" * 300_000), (12, "été 👍 mail a.b@c.example.com, +1 (555) 123-4567")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), "own", "own") for i, t in TEXTS]
    return spark.createDataFrame(rows, DOCS).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, k):
    w = words(text)
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def test_near_duplicates_equal_all_pairs(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()}
    sets = {i: shingles(t, 3) for i, t in TEXTS if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {(i, len(s), root[i]) for i, s in sets.items()} | {(None, 2, None)}


def test_benchmark_items_equal_exact_containment(spark, docs):
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "never seen words in any of the texts"), (3, "too short"), (4, None)]
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id int, text string"), items_per_block=2).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in found} == {(8, 1, 1.0), (9, 1, 1.0)}


def test_repeated_passage_stays_once(docs):
    out = {r["doc_id"]: r for r in remove_repeated_spans(docs).collect()}
    assert out[1]["text"] == BASE and out[8]["n_removed"] == 0
    assert "p20" not in out[9]["text"] and out[9]["text"].startswith("Another start.") and "And more." in out[9]["text"]
    assert out[4]["text"] is None and out[5]["text"] == "" and out[None]["text"] == "no id at all"


def test_repeated_passage_goes_to_its_last_sentence(spark):
    passage = "".join(f"{' '.join(f's{k}x{j}' for j in range(n))}. " for k, n in enumerate((12, 9, 15, 4, 3)))
    rows = [(1, passage), (2, passage), (3, f"Own start. {passage}Own end of other words.")]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert out == {1: passage, 2: "", 3: "Own start. Own end of other words."}


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for text in ["", "  a  b\n \nc", "it's  we'll", "é ü　x", TEXTS[-1][1]]:
        assert byte_level_encoding(path).encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids
    marked = "one <|endoftext|> two<|endoftext|>"
    ids = pack_documents(docs.limit(1).withColumn("text", F.lit(marked)), tokenizer=path).orderBy("start").collect()
    assert np.frombuffer(b"".join(r["ids"] for r in ids), "<u4").tolist() == [*tokenizer.encode(marked, add_special_tokens=False).ids, 0]
    rows = pack_documents(docs.where("doc_id <> 2"), tokenizer=path).toPandas().sort_values("start")
    for doc_id, own in rows.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1]) == (dict(TEXTS)[doc_id] or "")
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() in {1 << b for b in range(11)}


def test_secrets_equal_regular_expressions(docs):
    scanner = SecretScanner(DEFAULT_RULES)
    parts = ["password", "TOKEN", "api_key", "=", ":", " ", '"', "AKIA", "ABCD12345", "0123456789abcdef", "x", ".", "\n"]
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = "".join(R.choice(parts) for _ in range(R.randint(0, 20)))
        want = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [x for x in scanner.scan(text.encode()) if x[2] < 3] == sorted(want, key=lambda x: (x[0], x[2]))
    assert all(r["secrets"] == [] for r in find_secrets(docs).collect())
    one = compile_patterns([parse("a(b|cd)*e{2,3}")])
    assert [SecretScanner._reach(one, t) for t in (b"abcdeee", b"abce", b"aeex")] == [7, -1, 3]


def test_personal_data_and_labels(spark, docs):
    found = {r["doc_id"]: r for r in find_personal_data(docs).withColumn("clean", redacted(F.col("text"), F.col("known"))).collect()}
    assert found[12]["clean"] == "été 👍 mail <email>, <phone>" and found[12]["lang"] == "en"
    assert found[4]["known"] == [] and found[4]["clean"] is None and found[11]["known"] == []
    rows = [(i, f"phone: +1 555 123 {1000 + i} bye") for i in range(8)] + [(50, "my phone: 5551-2345, ok"), (51, "size: 5551-2345")]
    out = {r["doc_id"]: r["found"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [tuple(s) for s in out[50]] == [("phone", 10, 19)] and out[51] == []


def test_labelled_numbers_are_found_whole(spark):
    numbers = ["(555) 123-4567", "0207 946 0958", "01 23 45 67 89", "555.123.4567", "020 (7946) 0958"]
    rows = [(i, f"phone: +1 555 123 {1000 + i}, bye") for i in range(20)]
    rows += [(100 + i, f"phone: {n} or 2nd floor") for i, n in enumerate(numbers)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id >= 100")
    clean = found.select(redacted(F.col("text"), F.concat("known", "found")).alias("clean")).collect()
    assert [r["clean"] for r in clean] == ["phone: <phone> or 2nd floor"] * len(numbers)


def test_identifiers_are_learned_from_words_and_from_each_other(spark):
    lines = [f"please call me at +1 555 123 {1000 + i} w{i}" for i in range(20)]
    lines += [f"please call me at 5551-234{i} v{i}" for i in range(4)]
    lines += [f"u{i} ext: 5551-234{i} x{i}" for i in range(4)] + ["ext: 7770-1111", "built in 1987 there"]
    lines += [f"y{i} in {1990 + i} z{i}" for i in range(9)] + ["in +1 555 123 9999"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))
    out = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["found"]] for r in found.collect()}
    # No format stands behind "ext:", but the numbers there are also called elsewhere.
    assert {t: v for t, v in out.items() if v} == {t: [t.split()[-2] if t[0] != "e" else "7770-1111"] for t in lines[20:29]}


def test_quality_statistics_and_rules(spark, docs):
    by_id = {r["doc_id"]: r for r in text_statistics(docs).collect()}
    assert by_id[10]["n_words"] == by_id[10]["n_repeat_words"] == 60_000 and by_id[4]["n_words"] == 0
    for i, t in ((1, BASE), (9, TEXTS[9][1])):
        w = re.findall(r"\S+", t)
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert by_id[i]["n_repeat_words"] == len(covered) and by_id[i]["word_chars"] == sum(map(len, w))
    rows = [(k, " ".join(R.choice(WORDS) + ("###" if k % 3 == 0 else "") for _ in range(70))) for k in range(300)]
    more = spark.createDataFrame(rows, "doc_id int, text string")
    judged = judge_quality(more, more.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in judged if not r["base_failed"])


def test_language_and_toxicity_on_held_out_rows(spark, data_root, docs):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_language_model(table.where("doc_id % 4 > 0"))
    held = identify_language(table.where("doc_id % 4 = 0"), model).join(table.select("doc_id", "lang"), "doc_id")
    assert held.where("lang = lang_pred").count() > 0.93 * held.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, model).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" and identify_language(docs, None).where("lang_pred <> 'und'").count() == 0
    machine = train_toxicity_model(table, labels.where("doc_id % 3 > 0"))
    scored = score_toxicity(table, machine).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert scored.where("toxic = 0 and score >= 0.7").count() <= 0.01 * scored.count()
    assert scored.where("toxic = 1 and score >= 0.7").count() >= 0.6 * scored.where("toxic = 1").count()
    assert score_toxicity(docs, machine).where("score between 0 and 1").count() == len(TEXTS)


def test_toxic_words_count_wherever_they_stand(spark):
    signs = "山水火木金土日月天地人心手足東西南北中外"
    def prose(k):
        return " ".join(R.choice(WORDS) for _ in range(12)) if k % 2 else "".join(R.choice(signs) for _ in range(30))
    # Made-up insults in a quarter of the made-up texts.
    rows = [(k, prose(k) + ((" idiot " if k % 2 else "笨蛋") if k % 8 < 2 else "") + prose(k), int(k % 8 < 2)) for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train_toxicity_model(table, table)
    texts = ['w1 "idiot" w2', "w1 (idiot) w2", "w1 well,idiot w2", "山水火木金笨蛋土日月", "w1 superidiot w2", "w1 super w2", "山水火木金土日月"]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    score = [r["score"] for r in sorted(scored)]
    assert min(score[:4]) >= 0.7 and max(score[5:]) < 0.2 and score[4] > 2 * score[5]


def test_shards_are_even_and_gapless(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr(
        "repeat('x', cast(if(id % 3 = 0, 100, id % 400) as int))").alias("text"))
    out = shard_documents(many).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 2 * out["size"].max()
    assert (out.groupby("shard")["slot"].max() + 1 == out.groupby("shard").size()).all()
    assert not out.duplicated(["shard", "slot"]).any() and shard_documents(docs).count() == len(TEXTS)


def test_near_copies_of_one_text_equal_all_pairs(spark):
    """Hundreds of edited copies around the threshold, so that many stay unlinked at first."""
    base = [f"v{i}" for i in range(100)]
    texts = []
    for _ in range(260):
        own = list(base)
        for _ in range(R.randint(0, 3)):
            own[R.randrange(100)] = R.choice(WORDS)
        texts.append(" ".join(own))
    sets, root = [shingles(t, 3) for t in texts], list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_components(table).collect()}
    assert got == {k: top(k) for k in range(len(texts))} and 3 < len(set(got.values())) < 250


def test_formats_equal_regular_expressions(spark):
    """The four formats of random texts, and one text with very many numbers, against plain code."""
    def plain(text):
        digits = lambda m: [int(c) for c in m if c.isdigit()]
        luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
        rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                 ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
                 ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
                 ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
        return [(kind, m.start(), m.end()) for kind, pattern, ok in rules for m in re.finditer(pattern, text) if ok(m[0])]
    parts = ["a.b", "@", "x-1.org", ".", "10", "255.1", " ", "-", "+", "4111 1111 1111 1111", "(555)", "1", "é", "👍", "x", ", "]
    texts = ["".join(R.choice(parts) for _ in range(R.randint(0, 40))) for _ in range(1500)]
    texts.append("".join(f"+1 555 {k:07d}, 10.0.0.{k % 300} x{k}@a.org; " for k in range(33_000)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("known", known_formats(F.col("text")))
    for r in table.withColumn("clean", redacted(F.col("text"), F.col("known"))).collect():
        spans = plain(r["text"])
        assert [tuple(s) for s in r["known"]] == spans
        out, at = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in spans):
            if start >= at:
                out += [r["text"][at:start], f"<{kind}>"]
            at = max(at, end)
        assert r["clean"] == "".join(out) + r["text"][at:]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert train_language_model(none) is None and train_toxicity_model(none, labels) is None
    for out in (jaccard_components(none), find_benchmark_items(none, items), remove_repeated_spans(none), pack_documents(none),
                find_secrets(none), find_personal_data(none), judge_quality(none, labels), shard_documents(none)):
        assert out.count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:30]))], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, str(tmp_path))
        assert out.columns == docs.columns
        out = spark.createDataFrame(out.collect(), docs.schema)
        left[name] = sorted((r["doc_id"] for r in out.collect()), key=lambda x: (x is None, x))
    assert left["language"] == [1, 2, 2, 3, 7, 8, 9, 10, 11, 12, None]
    assert left["near_duplicates"] == [1, 7, 8, 10, 11, 12, None]      # 8 and 9 are one passage, mostly
    assert left["decontamination"] == left["personal_data"] == [1, 7, 10, 11, 12, None]
    assert "<email>" in out.where("doc_id = 12").first()["text"]
    assert corpus_pipeline.STAGES[-1][1](spark, out, str(tmp_path)).count() > 0


def test_stages_keep_columns_and_repeated_ids(spark, tmp_path):
    """Columns whose names the operators use themselves, and two texts under one id."""
    rows = [(1, BASE, "en", "k1", 1, 7), (1, PASSAGE, "en", "k2", 2, 8), (2, "mail a.b@c.example.com " + " ".join(WORDS), "en", "k3", 3, 9)]
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = spark.createDataFrame(rows, "doc_id int, text string, lang string, known string, _row int, _id int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, str(tmp_path))
    assert sorted((r["known"], r["_row"], r["_id"]) for r in out.collect()) == [("k1", 1, 7), ("k2", 2, 8), ("k3", 3, 9)]
    assert "<email>" in out.where("doc_id = 2").first()["text"]
