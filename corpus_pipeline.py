"""From raw documents to training tokens: five stages, each a Spark job over all that the one before kept.

1. Toxic documents go.
2. Of every group of near-duplicates, one document stays.
3. Benchmark passages are cut out of the texts.
4. Personal data are masked.
5. Texts are encoded to token ids.

``STAGES`` names the stages in order. Each function takes the session, the documents and the
folder of the other tables, and returns a DataFrame. ``run`` chains them over the table
``documents``, storing each result in the shared folder before the next stage reads it.

All but the last stage keep the columns of ``documents``, whatever their names. Null and empty
texts pass every stage and have no tokens. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normspark.llm import bpe, decontaminate, near_duplicates, private_data, toxicity
from normspark.llm.queries import TOKENIZER
from normspark.llm.texts import read_folder_table, tokenizer_file
from normspark.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't reject."""
    # The scores come with columns of their own, whose names the documents may use too.
    apart = {c: f"document_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    renamed = docs.withColumnsRenamed(apart)
    scored = toxicity.score_toxicity(renamed, read_folder_table(spark, data_dir, "labels"), tuple(renamed.columns))
    return scored.where("not rejected").select(*[F.col(apart.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return near_duplicates.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages they share with benchmark items; a text of nothing else becomes empty."""
    return decontaminate.without_passages(docs, read_folder_table(spark, data_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with each piece of personal data replaced by its kind in brackets."""
    return private_data.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text in ``n_tokens`` and ``token_ids``, beside the documents' columns of other names."""
    keys = tuple(c for c in docs.columns if c not in ("text", "n_chars", "n_tokens", "token_ids"))
    return bpe.encode_texts(docs, tokenizer_file(TOKENIZER), keys)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("private data", mask_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    folder = run_dir(spark, "corpus")
    docs = read_folder_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
