"""Turn the documents table into token ids ready for training.

Each stage gets what the stage before it kept, writes its result and hands on
the files, so a lost machine costs one stage at most and any stage can be
inspected or rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, ngram_join, pieces, quality, secrets
from reviewlens.llm.jobs import piece_vocabulary
from reviewlens.llm.tables import table
from reviewlens.session import work_dir


def keep_well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality score puts below 0.7.

    Null and empty texts are scored like any other; without labels all stay.
    """
    model = quality.fit_quality_model(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.7").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their 5-word sequences, keep the one with the least id.

    Documents without words resemble nothing and stay, as do those without an id.
    Rows that share an id are one document and stay or go together.
    """
    groups = ngram_join.group_similar(docs, words=5, percent=80)
    others = groups.where("component != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items; null and empty texts stay."""
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return decontamination.contamination(found).where(~F.col("contaminated")).select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put ``[SECRET]`` where texts show credentials; all documents stay."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    redacted = secrets.redact_secrets(secrets.find_secrets(docs.select("text", rest), secrets.fit_secret_model(docs)))
    length = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return redacted.select(*(changed.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace texts by vocabulary pieces and confirm that these spell the text again.

    Null and empty texts have no pieces.
    """
    vocabulary = piece_vocabulary()
    spelled = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return spelled.select("doc_id", "lang", "source", "n_chars", "piece_ids", restored.alias("restored"))


STAGES = [
    ("quality classifier", keep_well_formed),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", redact_credentials),
    ("SentencePiece encoding and decoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
