"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpred.llm import (
    decontamination,
    inner_product,
    language_id,
    licenses,
    maxent_lm,
    merkle,
    ngram_join,
    packing,
    phrases,
    token_files,
    toxicity,
    trie_bpe,
    warc,
)
from linkpred.plans.storage import new_folder
from linkpred.sources.tables import read_table


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """A fixed, even division of documents into ``folds`` parts, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    docs = read_table(spark, folder, "documents")
    coded = trie_bpe.encode_and_decode(docs, "doc_id", "text", word_tokenizer())
    return coded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids written to token files and read back: position, number and checksum."""
    docs, out = read_table(spark, folder, "documents"), new_folder(spark, "token-files")
    token_files.write_token_files(docs, "doc_id", "text", word_tokenizer(), out)
    return token_files.read_token_files(spark, out).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined on their word trigrams at 90 % Jaccard, as link components."""
    found = ngram_join.link_components(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and record type."""
    out = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html", out)
    return warc.read_payloads(spark, out).withColumnRenamed("id", "page_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside fold 0 of 5."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.learn(
        toxicity.with_labels(docs.where(fold(5) != 0), labels, "doc_id", "text", "toxic"), "text", "label"
    )
    found = toxicity.find_toxic_passages(docs, "doc_id", "text", model).withColumnRenamed("id", "doc_id")
    return found.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents")
    net = language_id.learn(docs.where(fold(3) != 1), F.col("text"), F.col("lang"), F.col("doc_id"))
    found = language_id.identify(docs, "doc_id", "text", net).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its similarity and place."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_items(docs, "doc_id", "text", benchmark, "item_id", "text")
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("item", "item_id")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the five others with the largest inner product, in steps of 1/256."""
    table = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(finite).select("vec_id", steps.alias("steps"))
    return inner_product.top_products(vectors, "vec_id", "steps", F.col("vec_id") % 50 == 0)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a language model learnt outside fold 0 of 10."""
    docs = read_table(spark, folder, "documents")
    scores = maxent_lm.score_texts(docs, "doc_id", "text", docs.where(fold(10) != 0)).withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by language, checked against a copy in which some lengths were changed.

    Where 7 divides the checksum of the id, ``n_chars`` is one higher in the
    checked copy, so the root that follows from its leaf and the proof differs.
    """
    docs = read_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when((fold(7) == 0) & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1))
    found = merkle.build_manifest(docs, "doc_id", "lang", leaf(F.col("n_chars")), changed)
    folded = found.withColumn("folded_root", merkle.fold(F.coalesce("extra", "leaf"), F.col("way")))
    return folded.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("way")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece lies, and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), "doc_id", "text", tokenizer)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two and three words that stick together most in each language's documents."""
    found = phrases.mine_phrases(read_table(spark, folder, "documents"), "text", "lang")
    return found.select(
        F.col("group").alias("lang"), "rank", "phrase", F.col("count").alias("a"), F.col("left").alias("l"),
        F.col("right").alias("r"), F.col("words").alias("n"), "score",
    )
