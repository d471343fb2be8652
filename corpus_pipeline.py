"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns
of the documents table; the last returns the packed sequences. ``run`` writes every stage's
result before the next begins, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.decontamination import find_benchmark_items
from feedgate.llm.jaccard_join import jaccard_components
from feedgate.llm.language_id import UNKNOWN, identify_language, train_language_model
from feedgate.llm.packing import pack_documents
from feedgate.llm.personal_data import find_personal_data, redacted
from feedgate.llm.tables import read_documents, written

LEAST_LANGUAGE_SCORE = 0.3      # short texts and those in two languages still score above it


def _with_row(docs: DataFrame) -> DataFrame:
    """row, a hash of id and text; text; and doc, the whole document, whose column names cannot clash."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.struct(*docs.columns).alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognizable language.

    These are null texts, texts without a letter, and texts for which no language is likely enough.
    """
    model = train_language_model(docs)
    if model is None:       # no labels to learn from: nothing is known, so nothing is dropped
        return docs
    rows = _with_row(docs)
    rejected = identify_language(rows, model, doc_id="row").where(
        (F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return rows.join(rejected.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps of each near-duplicate group the document with the smallest id (5 words, 0.8).

    Different texts stay apart even if they have the same id.
    """
    groups = jaccard_components(docs, words=5, percent=80)
    lone = F.when(F.col("component").isNull(), F.col("row_id"))
    first = groups.groupBy("component", lone.alias("lone")).agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")).select(F.col("first.row_id").alias("row"))
    return _with_row(docs).join(first.distinct(), "row").dropDuplicates(["row"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _with_row(docs)
    leaks = find_benchmark_items(rows, read_documents(spark, tables_dir, "benchmark"), doc_id="row")
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of data, as in <email>, in the place of personal data."""
    found = find_personal_data(docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc")))
    clean = found.select("doc", redacted(F.col("text"), F.concat("known", "found")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into 1024-token sequences of similar documents."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
