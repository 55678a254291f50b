"""Prepares a corpus for training, from raw documents to token ids.

``run`` applies the stages to the table ``documents`` of a folder.  Each stage
is written once to the shared folder and read again by the next, so a stage that
fails or loses executors never repeats the stages before it.

Ids of documents may be missing or repeated: rows are told apart by a key of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import bpe, classifier, jobs, mixing, privacy, simhash
from stockflow.llm.shipping import ship_package
from stockflow.session import stage


#: Bytes of text that Spark hands to a Python worker at once; both sides hold such a batch more than once.
BATCH_BYTES = 4 << 20


def _prepare(spark: SparkSession) -> None:
    """Send the package to the executors and keep the batches for Python small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row in ``_row``, written once so that the keys stay."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-corpus")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _prepare(spark)
    model = classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return classifier.score(docs, model, docs.columns).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates: that with the smallest id; rows without an id come last."""
    _prepare(spark)
    rows = _with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), shingle=3, most=2, id_col="place")
    others = groups.where("place._row <> component_id._row").select("place._row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    _prepare(spark)
    return privacy.replace_private(docs, jobs.surrogate_key(spark)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it, a row for each time.

    Only the first and the last document of a shard's run are taken in part; they
    are rounded to whole documents.
    """
    rows = _with_row_keys(docs)
    # Documents without an id are spread by their text; one common place would put them all into one shard.
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    taken = mixing.mix_sources(rows.withColumn("_place", place), [3, 1, 2], share=1.5, most=2.0, id_col="_place", keep=("_row",))
    taken = taken.where("taken > 0").select(
        "_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    return rows.join(taken, "_row").withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, beside the text that they decode to."""
    _prepare(spark)
    tokens = bpe.round_trip(docs, jobs.rank_file())
    return tokens.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("personal data", replace_private_data),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
