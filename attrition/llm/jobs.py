"""One job per report: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import benchmark_leaks, byte_pairs, language_id, lexical_search, main_text, near_duplicates, phrases
from attrition.llm import quality_rules, secret_scan, source_mix, token_files, toxicity
from attrition.llm.storage import read_table, save


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and the verdict of the prose policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.withColumns(
        {
            "base_failed": ~quality_rules.passes(quality_rules.BASE_POLICY),
            "kept": quality_rules.passes(quality_rules.PROSE_POLICY),
        }
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    docs = source_mix.with_keys(read_table(spark, data_dir, "documents")).select("doc_id", "source", "size", "draw")
    docs = save(docs, "document-sizes")
    return source_mix.mix_sources(docs, source_mix.plan_sources(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def fold(n: int) -> Column:
    """The document's fold out of ``n``, from its doc_id alone."""
    return (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n).cast("int")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    return secret_scan.summarize(secret_scan.find_secrets(read_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of them; the others show how good it is."""
    docs = read_table(spark, data_dir, "documents")
    langs, learned = language_id.learn_profiles(docs.where(fold(5) != 0))
    return language_id.identify(docs, langs, learned, {"doc_id": F.col("doc_id"), "held_out": fold(5) == 0})


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the written token stream, read back from its files.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer).documents()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train(pages))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of them; the others show how good it is."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(fold(3) != 1))
    return toxicity.score(docs, model, {"doc_id": F.col("doc_id"), "held_out": fold(3) == 1})


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its byte-pair ids and of what they decode to.

    The ranks are ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 most telling phrases of two and three words."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
