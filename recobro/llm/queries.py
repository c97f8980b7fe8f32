"""One job per operator, each over the whole tables in a folder of ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recobro.llm import decontamination, html_text, language_id, licenses, mixing, ngram_join, quality, repeats, source_audit, text_search, vector_dedup, vector_search, warc
from recobro.sources.storage import read_raw, work_root

QUALITY_THRESHOLD = 0.7
MIX_WEIGHTS = [5.0, 2.0, 1.0]


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a document falls into one of ``parts`` folds by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language mixture of every document, learned from two thirds of the labelled ones."""
    docs = read_raw(spark, root, "documents")
    held_out = _in_fold(3, 1)
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs, model, {"held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    labels = read_raw(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(~_in_fold(4, 2)))
    return quality.score_quality(docs, model).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    cut = repeats.remove_repeats(read_raw(spark, root, "documents"), min_bytes=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or nearly so."""
    return decontamination.find_items(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least 0.93."""
    return vector_dedup.near_duplicates(read_raw(spark, root, "embeddings"), cosine=0.93)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return ngram_join.near_duplicates(read_raw(spark, root, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def license_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are, or have a line that is, a known licence text."""
    return licenses.find_licenses(read_raw(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_raw(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page after a round trip through WARC archives."""
    folder = work_root(spark, "warc")
    warc.write_archives(read_raw(spark, root, "pages"), folder)
    return warc.read_pages(spark, folder, with_payload=False).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return text_search.rank_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"), k=10)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    found = vector_search.nearest_vectors(read_raw(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far sources of the same language differ in their use of terms, and which terms set them apart."""
    return source_audit.audit_sources(read_raw(spark, root, "documents"), min_docs=30, top_terms=50)
