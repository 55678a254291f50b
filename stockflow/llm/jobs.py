"""Training-data jobs: each reads its table from a folder and runs one operator over all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    bpe,
    classifier,
    conversations,
    mixing,
    ngrams,
    passages,
    pieces,
    privacy,
    rules,
    search,
    simhash,
    urls,
)
from stockflow.llm.shipping import ship_package
from stockflow.session import stage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(column: str, folds: int):
    """Which of ``folds`` parts a row belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret behind surrogates: the session's ``stockflow.surrogate.key``.  Without it surrogates can be guessed."""
    return spark.conf.get("stockflow.surrogate.key", "no secret key was set").encode()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occurred earlier are gone."""
    kept = passages.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, most=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a third of the labels is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = classifier.train(docs, labels.where(_fold("doc_id", 3) != 1))
    return classifier.score(docs, model, ["doc_id"]).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is blocked or allowed."""
    return urls.judge_urls(_table(spark, folder, "pages"), urls.labelled_urls(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 in turn."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), [3, 1, 2], share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules together keep it."""
    return rules.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text that they decode to."""
    tokens = bpe.round_trip(_table(spark, folder, "documents"), rank_file())
    ids = F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(","))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a model that has not seen a seventh of them."""
    docs = _table(spark, folder, "documents")
    model = ngrams.train(docs.where(_fold("doc_id", 7) != 2))
    return ngrams.score(docs, model).select(
        "doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def private_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    docs = _table(spark, folder, "documents")
    return privacy.replace_private(docs, surrogate_key(spark)).select("doc_id", "text", "n_entities")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest in words to every twentieth document, itself included."""
    docs = _table(spark, folder, "documents")
    return search.top_documents(docs.where("doc_id % 20 = 0"), docs, k=10)


def piece_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, end id included, and the digest of what they decode to."""
    tokens = pieces.round_trip(_table(spark, folder, "documents"), piece_file(), end=True)
    ids = F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(" "))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend its structure and the digest of the result."""
    ship_package(turns.sparkSession)
    audits = stage(conversations.audit_conversations(turns), "conversation-audits")
    digests = conversations.digest_conversations(conversations.repair_conversations(turns, audits))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return (audits.join(digests.withColumnRenamed("conv_id", "digest_of"), F.col("conv_id").eqNullSafe(F.col("digest_of")), "left")
            .select(*audits.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256")))
