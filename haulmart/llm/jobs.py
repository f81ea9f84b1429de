"""The text operators applied to a folder of Parquet tables.

Every job takes a ``SparkSession`` and the folder that holds ``documents.parquet``
(doc_id, text, source) and ``pages.parquet`` (page_id, url, html), reads its whole
table and returns one row per document, page or piece. Columns named ``*_crc32``
and the like stand for the operators' real output (ids, files), so that results
can be compared without moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmart.llm import (
    alignment,
    class_lm,
    edited_pairs,
    line_dedup,
    mixing,
    packing,
    passages,
    quality,
    repetition,
    simhash,
    token_codes,
    warc,
    wordpiece,
)
from haulmart.llm.tokens import tokenizer_file
from haulmart.session import ensure_checkpoint_dir, new_work_dir

END_ID = 2
CAPACITY = 4096
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
WORD = r"[^ \t-\r]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def n_words(text: str = "text"):
    """Words of a text at ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a class-based bigram model."""
    return class_lm.score_documents(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into randomly addressable token files and read these back."""
    docs = _table(spark, tables_dir, "documents")
    path = tokenizer_file("byte_bpe_50k.json")
    manifest = token_codes.write_token_files(docs, new_work_dir(spark, "token-files"), path, END_ID, _partitions(spark))
    return token_codes.read_token_files(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return wordpiece.count_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare it with both and the next one."""
    return edited_pairs.edited_report(_table(spark, tables_dir, "documents"), 2 * _partitions(spark))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sized = _table(spark, tables_dir, "documents").select("doc_id", "source", n_words().alias("size")).checkpoint()
    mixed = mixing.mix(sized, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, CAPACITY)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each document and whether the weighed votes of all rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    measured = docs.select("doc_id", quality.text_features("text").alias("quality_features")).checkpoint()
    judged = quality.with_quality(measured)
    failed = quality.base_failed()
    return judged.select(
        "doc_id",
        *(f"quality_features.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") > quality.LEAST_QUALITY)).alias("kept"),
        "quality",
    )


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into seekable web archives and read every record back."""
    index = warc.write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "web-archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that occur earlier in the table."""
    docs = _table(spark, tables_dir, "documents")
    return line_dedup.remove_repeated_chunks(docs).select("doc_id", "text", "removed_lines")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' ids align within each document, and how common its links are."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.link_report(_table(spark, tables_dir, "documents"), *paths)


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier document holds, and what is left."""
    cleaned = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each text of ``docs`` (doc_id, text), the longest one, and digests of all runs and of the words left.

    Of equally long runs the first counts, then that of the smallest period.
    """
    found = repetition.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )
