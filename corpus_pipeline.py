"""Turn a table of documents into packed training sequences.

Every stage takes what the one before it kept, as (spark, docs, tables_dir), and
returns a DataFrame. All but the last return the columns of ``documents``, which
may have any others beside doc_id, text and source. Null texts are empty, repeated
rows are rows of their own unless a stage says otherwise, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmart.llm import line_dedup, mixing, packing, quality, simhash
from haulmart.llm.jobs import CAPACITY, END_ID, SOURCE_WEIGHTS, n_words
from haulmart.llm.tokens import tokenizer_file
from haulmart.session import ensure_checkpoint_dir, new_work_dir

LEAST_WORDS = 10  # left of a document after shared passages went


def _whole() -> Column:
    """All columns of a document in one, safe from the names that a stage uses."""
    return F.struct("*").alias("document")


def _without_text(docs: DataFrame) -> Column:
    """As ``_whole``, for stages that carry the text beside it."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are very short or repetitive, or that the quality rules together reject."""
    ensure_checkpoint_dir(spark)
    measured = docs.select(_whole(), quality.text_features("text").alias("features")).checkpoint()
    judged = quality.with_quality(measured, features="features")
    return judged.where(~quality.base_failed("features") & (F.col("quality") > quality.LEAST_QUALITY)).select("document.*")


def remove_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages that other documents have already brought out of the texts.

    Documents of which fewer than ``LEAST_WORDS`` words are left go. A column
    ``n_chars`` follows the text, if there is one.
    """
    ensure_checkpoint_dir(spark)
    cleaned = line_dedup.remove_repeated_chunks(docs.select(_without_text(docs), "doc_id", "text"))
    changed = F.col("removed_lines") > 0
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    if "n_chars" in docs.columns:
        at = docs.columns.index("n_chars")
        columns[at] = F.when(changed, F.length("text")).otherwise(columns[at]).alias("n_chars")
    return cleaned.where(~changed | (n_words() >= LEAST_WORDS)).select(*columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, then text hash.

    Documents are told apart by id and text, so ids may repeat or be missing. An id
    comes before none. Of rows equal in both, one stays.
    """
    ensure_checkpoint_dir(spark)
    row = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=3, distance=3)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.select(row.alias("row"), "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = members.join(ids, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    left = docs.select(_without_text(docs), row.alias("row"), "doc_id", "text").join(kept, "row", "left_semi")
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    return left.dropDuplicates(["row", "doc_id", "text"]).select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring each source to its target weight: documents are left out, or enter more than once."""
    ensure_checkpoint_dir(spark)
    mixed = mixing.mix(docs.select(_whole(), "doc_id", "source", n_words().alias("size")), SOURCE_WEIGHTS)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and pack them into training sequences; one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, CAPACITY)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_shared_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
