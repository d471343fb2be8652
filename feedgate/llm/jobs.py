"""Jobs over the documents of one tables folder; each takes (spark, tables_dir).

They apply the operators to all documents and add digests (counts, checksums, span lists) by
which two runs can be compared without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import personal_data
from feedgate.llm.collocations import mine_collocations
from feedgate.llm.decontamination import find_benchmark_items
from feedgate.llm.jaccard_join import jaccard_components
from feedgate.llm.language_id import identify_language, train_language_model
from feedgate.llm.packing import pack_documents
from feedgate.llm.quality_model import score_quality, train_quality_model
from feedgate.llm.quality_rules import judge_quality
from feedgate.llm.repeated_spans import remove_repeated_spans
from feedgate.llm.secret_scan import find_secrets
from feedgate.llm.sharding import shard_documents
from feedgate.llm.tables import held_out, read_documents
from feedgate.llm.token_alignment import align_tokenizers, rate_links
from feedgate.llm.toxicity import score_toxicity, train_toxicity_model

SECRET_KINDS = ("assign", "access", "hex")


def _joined(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    return judge_quality(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    documents, out = read_documents(spark, tables_dir), held_out("doc_id", 3, 1)
    model = train_toxicity_model(documents, read_documents(spark, tables_dir, "labels").where(~out))
    return score_toxicity(documents, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that already stand in an earlier one."""
    return remove_repeated_spans(read_documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, checksum and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    order = F.array(*map(F.lit, personal_data.KINDS))
    by_kind = F.transform(F.array_sort(F.transform(F.concat("known", "found"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *[_count(F.col("known"), k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(_joined(F.col("known")).cast("binary"), 256).alias("base_sha256"), _joined(by_kind).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents, nearly equal in bytes."""
    return shard_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    documents, out = read_documents(spark, tables_dir), held_out("doc_id", 4, 2)
    return identify_language(documents, train_language_model(documents.where(~out))).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by 3-word shingles and a similarity of 0.9."""
    return jaccard_components(read_documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, checksum and places of the secrets in every document."""
    found, s = find_secrets(read_documents(spark, tables_dir)), F.col("secrets")
    base = F.filter(s, lambda x: x["kind"].isin(*SECRET_KINDS))
    return found.select("doc_id", *[_count(s, k).alias(f"n_{k}") for k in SECRET_KINDS],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(s).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, each piece with its ids' checksum."""
    return pack_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies cut every document, and how common the links between their tokens are."""
    aligned = align_tokenizers(read_documents(spark, tables_dir))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return mine_collocations(read_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    documents, out = read_documents(spark, tables_dir), held_out("doc_id", 5, 0)
    model = train_quality_model(documents, read_documents(spark, tables_dir, "labels").where(~out))
    return score_quality(documents, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
