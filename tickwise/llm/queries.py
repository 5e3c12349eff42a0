"""Ready jobs ``f(spark, base) -> DataFrame`` over the stored text tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_repeats, decontaminate, html_text, licenses, neardup, pieces, records, toxicity, vector_codes
from tickwise.session import read_table, work_path

END_OF_DOCUMENT = 2


def piece_round_trip(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Digests of the piece ids of every document and of the text that they decode to."""
    model = model or pieces.default_model()
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    decoded = pieces.encode_texts(documents, model, decoded="decoded")
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_records(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of every document to record files with an index, and digest what reads back."""
    documents = read_table(spark, base, "documents")
    path, index = work_path(spark, "token-records"), work_path(spark, "token-index")
    records.write_records(documents, path, tokenizer or records.default_tokenizer(), END_OF_DOCUMENT)
    records.write_index(spark, path, index)
    files = spark.read.parquet(f"{index}/files")
    return (records.read_records(spark, path).join(files, "file")
            .select("doc_id", (F.col("base") + F.col("n_before")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32")))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every paragraph of all documents that grants a licence, with its family and how sure that is."""
    documents = read_table(spark, base, "documents")
    return licenses.scan_licenses(documents, licenses.train(documents))


def toxic_severity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity grade of every document, from a model fitted on the labelled ones."""
    documents = read_table(spark, base, "documents")
    return toxicity.rate_severity(documents, toxicity.train(documents, read_table(spark, base, "labels")))


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Article text of every stored web page."""
    return html_text.extract_main_text(read_table(spark, base, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its score and place."""
    return decontaminate.find_benchmark_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of every document by the similarity of its two-word shingles."""
    return neardup.find_groups(read_table(spark, base, "documents"), words=2, percent=80)


def vector_codes_with_errors(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every stored vector, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, base, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = codes.select("source.vec_id", "source.label", "code", "error").checkpoint()
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document also stands in earlier ones, byte for byte, and a digest of the rest."""
    cut = byte_repeats.cut_repeated_bytes(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
