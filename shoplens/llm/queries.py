"""Each corpus operator applied to a whole table: one (spark, folder) function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    clustering,
    exact_dedup,
    licences,
    mixing,
    neighbours,
    packing,
    page_text,
    passages,
    pieces,
    quality,
    simhash,
    url_rules,
)

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
RESULTS = 10
QUERY_SHARE = 100


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The classifier, fitted without any label of a held-out document."""
    return quality.train(docs, labels.where(~F.expr(HELD_OUT)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes the cut."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_texts(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.CUT).cast("int").alias("predicted"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0), RESULTS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents each pass over the mixed sources holds, and in which order."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "source", "pass_no", "pass_order", mixing.count_words(F.col("text")).alias("n_words"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, pieces.read_model(), verify=True)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and the verdict for every page's address."""
    rules = spark.createDataFrame(url_rules.PAGE_RULES, url_rules.RULES_SCHEMA)
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    cleaned = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and a digest."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    pieces_of = packing.token_pieces(_table(spark, folder, "documents"), packing.read_tokenizer())
    pieces_of = pieces_of.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces_of)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, its distance from the centroid, and how tight the clusters are."""
    clusters, _ = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    return clusters
