"""Corpus reports over a data folder: what each text operator finds or makes.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page or vector, with hashes in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillwise.llm import (bpe, chat, clusters, contamination, lines, mixing, phrases, quality,
                            similarity, substrings, topk, toxicity, warc)
from refillwise.llm.common import stored
from refillwise.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digest of each document, and the digest of its decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.round_trip("text").alias("coded"))
    return coded.select("doc_id", F.size("coded.tokens").cast("long").alias("n_tokens"),
                        sha256(F.array_join(F.col("coded.tokens").cast("array<string>"), ","))
                        .alias("ids_sha256"),
                        sha256(F.col("coded.text")).alias("decoded_sha256"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and lines lost to deduplication per document, and what is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and whose they are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def fold(doc_id: Column, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; one fold of three is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = quality.QualityModel.fit(docs, table(spark, data_dir, "labels"), ~held_out)
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic passages of each document; one fold of four is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = toxicity.ToxicityModel.fit(docs, table(spark, data_dir, "labels"), ~held_out)
    score = F.col("toxicity.score")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"), F.col("toxicity.passages").alias("passages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", topk.scaled_integers(F.col("embedding")).alias("embedding"))
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0)


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    records = warc.with_revisits(table(spark, data_dir, "pages"))
    archives = warc.write_archives(records, work_dir(spark, "archives"))
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format and pack conversations, then describe each as read back from the packs."""
    packs = stored(chat.pack_conversations(conversations), "packs", file_rows=chat.FILE_PACKS)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_packs(packs).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(turns, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha256(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat earlier text, and what is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.drop_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of each document and its links to different texts."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return similarity.similarity_classes(docs).select("doc_id", "class_id", "n_links")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(table(spark, data_dir, "documents").select("text", "lang"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of each document."""
    docs = mixing.sized_documents(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    place = F.row_number().over(Window.orderBy("unnamed", "name"))
    weighed = mixing.source_sizes(docs).withColumn("weight", F.get(F.array(*map(F.lit, (5, 2, 1))),
                                                                   (place - 1) % 3))
    queued = mixing.queue(docs, mixing.fair_targets(stored(weighed, "sources")))
    return mixing.words_taken(queued, mixing.mix(queued)).select(
        "doc_id", "size", "source_size", "target", "taken")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector after three rounds from 16 centroids, and the sums of distances."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", topk.scaled_integers(F.col("embedding"), 64).alias("embedding"))
    vectors = stored(clusters.usable_vectors(vectors, 64), "vectors")
    order = sha256(F.concat(F.lit("1:"), F.col("vec_id").cast("string")))
    centroids = clusters.fit_centroids(vectors, order)
    found = stored(clusters.assign(vectors, centroids), "clusters")
    named = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                  "cluster int, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    described = sums.join(named, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        sha256(F.col("centroid")).alias("centroid_sha256"))
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
