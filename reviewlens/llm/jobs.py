"""Runnable corpus jobs: each takes (spark, data_dir) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, divergence, html_text, identifiers, manifest, ngram_join, pieces, quality, secrets, sharding, substring_dedup, top_matches
from reviewlens.llm.tables import table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that spoils it.

    A document counts as contaminated when at least a twentieth of its words
    lie in a 13-word passage of an item.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return decontamination.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality of every document; scores from 0.7 on count as good."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all places.

    ``base_sha256`` is the digest of the places that fixed patterns find.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_secret_model(docs))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def piece_vocabulary(model_file: str | None = None) -> pieces.PieceVocabulary:
    """The vocabulary in ``model_file``, or else ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return pieces.PieceVocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they spell its text again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = piece_vocabulary()
    spelled = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary)
    return spelled.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents each one belongs to, named by its least id.

    Two documents are linked when nine tenths of their 3-word sequences agree.
    """
    found = ngram_join.group_similar(table(spark, data_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_matches.top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that a document with a smaller id has too."""
    kept = substring_dedup.remove_known_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of its proofs on altered rows.

    For about a seventh of the documents, chosen by their id, the trial adds one
    to ``n_chars`` before it follows the proof; ``verified`` tells whether the
    row still leads to the root.
    """
    docs = table(spark, data_dir, "documents")

    def digest(n_chars):
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("whole"), F.when(tried, digest(F.col("n_chars") + 1)).alias("altered"))
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    found = manifest.dataset_manifest(rows, F.col("whole"), keep=("altered",)).withColumn("folded_root", folded)
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from one another, and the 200 terms that mark each most."""
    return divergence.divergence_report(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts of the plainly written ones, and all places.

    ``base_sha256`` is the digest of the places of the plainly written ones.
    """
    found = identifiers.find_identifiers(table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("identifiers", lambda s: ~s["disguised"])

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("identifiers")).alias("spans"))
