"""From raw documents to training tokens, stage by stage.

Each stage is a function of ``(spark, docs, folder)``, where ``folder`` holds
the tables that the stage learns from or compares with.  It works on all
documents that the stage before has kept.  All but the last return documents
with their columns unchanged.  Documents are known by ``doc_id``: rows that
repeat one are kept or dropped together.

    from corpus_pipeline import run
    tokens = run(spark, "tables/")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpred.llm import decontamination, language_id, ngram_join, toxicity, trie_bpe
from linkpred.llm.queries import word_tokenizer
from linkpred.llm.sizes import without
from linkpred.plans.storage import new_folder
from linkpred.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letter at all."""
    net = language_id.learn(docs, F.col("text"), F.col("lang"), F.col("doc_id"))
    found = language_id.identify(docs, "doc_id", "text", net)
    return without(docs, "doc_id", found.where(F.col("language") == language_id.UNDETERMINED).select("id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learnt from the table ``labels``."""
    labels = read_table(spark, folder, "labels")
    model = toxicity.learn(toxicity.with_labels(docs, labels, "doc_id", "text", "toxic"), "text", "label")
    found = toxicity.find_toxic_passages(docs, "doc_id", "text", model)
    return without(docs, "doc_id", found.where(F.col("score") >= 0.5).select("id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a Jaccard similarity of 0.8 in runs of five words, keep that with the smallest id."""
    found = ngram_join.link_components(docs, "doc_id", "text", size=5, percent=80)
    return without(docs, "doc_id", found.where(F.col("id") != F.col("component")).select("id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    benchmark = read_table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_items(docs, "doc_id", "text", benchmark, "item_id", "text")
    return without(docs, "doc_id", found.select("id"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, token_bytes, decoded)``: the ids as little-endian unsigned 32-bit integers, and their text."""
    coded = trie_bpe.encode_and_decode(docs, "doc_id", "text", word_tokenizer())
    return coded.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
