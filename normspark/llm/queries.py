"""Named text jobs: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normspark.llm import (
    bpe,
    decontaminate,
    divergence,
    host_trust,
    language_model,
    lexical_search,
    near_duplicates,
    private_data,
    repeated_passages,
    secret_spans,
    token_alignment,
    token_files,
    toxicity,
)
from normspark.llm.texts import read_folder_table, tokenizer_file
from normspark.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as token files and return each document's place and checksum."""
    path = run_dir(spark, "token-files")
    docs = read_folder_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file(TOKENIZER), END_ID)
    return token_files.stored_checksums(spark, path)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to BPE ids, decode them, and return digests of both."""
    return bpe.encoding_digests(read_folder_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_spans.secret_digests(read_folder_table(spark, data_dir, "documents"))


def judge_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether its writing is usual for its language."""
    return divergence.quality_rules(read_folder_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = read_folder_table(spark, data_dir, "benchmark")
    return decontaminate.passage_digests(read_folder_table(spark, data_dir, "documents"), benchmark)


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every toxicity category for every document."""
    labels = read_folder_table(spark, data_dir, "labels")
    return toxicity.score_toxicity(read_folder_table(spark, data_dir, "documents"), labels)


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_data_digests(read_folder_table(spark, data_dir, "documents"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the links of its host."""
    return host_trust.judge_pages(read_folder_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class, near-duplicate group and number of similar documents of every document."""
    return near_duplicates.near_duplicates(read_folder_table(spark, data_dir, "documents"))


def judge_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document, and whether it is usual for its language."""
    labels = read_folder_table(spark, data_dir, "labels")
    return language_model.perplexities(read_folder_table(spark, data_dir, "documents"), labels)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, ranked."""
    items = read_folder_table(spark, data_dir, "benchmark")
    return lexical_search.search(read_folder_table(spark, data_dir, "documents"), items)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages that occur elsewhere too."""
    return repeated_passages.repeat_digests(read_folder_table(spark, data_dir, "documents"))


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    docs = read_folder_table(spark, data_dir, "documents")
    return token_alignment.align_tokens(docs, tokenizer_file(TOKENIZER), tokenizer_file(PIECES))
