"""The text operators applied to the tables of a folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns the
operator's full result with production settings.  Classifiers learn from the
labelled rows outside a fixed fold of ids, so that the rows of that fold
(``held_out``) measure them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.llm import (alignment, bpe, chat_format, decontamination, exact_dedup, language_id, line_dedup, manifest,
                         mixing, preference_ranking, simhash, toxicity, url_filter)
from flowfit.llm.common import id_remainder
from flowfit.sources.tables import read_table

QUALITY_FOLD = (4, 2)
TEXT_FOLD = (5, 0)
URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def _held_out(fold: tuple[int, int]) -> Column:
    modulus, remainder = fold
    return id_remainder("doc_id", modulus) == remainder


def _with_fold(scored: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scored.select("doc_id", _held_out(fold).alias("held_out"), *scored.columns[1:])


def mix_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents at weights 5, 2, 1 takes from each."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents and the row of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions restated in documents."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most 4 bits apart."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(QUALITY_FOLD))
    return _with_fold(preference_ranking.quality_scores(read_table(spark, data_dir, "documents"), labels),
                      QUALITY_FOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(TEXT_FOLD))
    return _with_fold(toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), labels), TEXT_FOLD)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return _with_fold(language_id.document_languages(docs, docs.where(~_held_out(TEXT_FOLD))), TEXT_FOLD)


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts."""
    return chat_format.rendered_conversations(read_table(spark, data_dir, "conversations"))


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, by language, and what it says of the
    documents as received.  To show that the proofs notice a change, one in
    seven documents is received with another ``n_chars``."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.when(id_remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    proofs = manifest.dataset_manifest(docs, "lang", "doc_id", digest(F.col("n_chars")), {"received": digest(changed)})
    folded = manifest.folded(manifest.folded(F.col("received"), F.col("place"), F.col("path")), F.col("group_place"),
                             F.col("group_path"))
    return (proofs.withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.concat("path", "group_path"), ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two tokenizers on every document; the groups as a digest."""
    aligned = alignment.aligned_texts(read_table(spark, data_dir, "documents"))
    return aligned.select(*aligned.columns[:-1], F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
                          .alias("groups_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and the text decoded from them, as digests."""
    return bpe.coded_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
