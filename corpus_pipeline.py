"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. All but the last return only ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``. Every stage accepts nulls and empty input, and text
is never truncated. The deduplication stage collapses duplicate rows, the encoding stage treats them
as repeated samples of one document, and the other stages process each copy identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.frames import read_corpus_table, checkpoint_and_cleanup
from tallymark.llm.mixing import mix_sources
from tallymark.llm.ngram_join import jaccard_components
from tallymark.llm.piece_sampling import encode_mixture, read_vocabulary
from tallymark.llm.quality import score_quality
from tallymark.llm.queries import MIXTURE, quality_model, with_domain
from tallymark.llm.secret_scan import rank_words, scan_secrets

CONTENT_COLUMNS = ("text", "lang", "source", "n_chars")
DOCUMENT_COLUMNS = ("doc_id", *CONTENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier trained on the labels in ``sf_dir``.

    Documents with no words are dropped.
    """
    scored_df = score_quality(
        docs.select(*DOCUMENT_COLUMNS), quality_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Null IDs are dropped."""
    canonical_ids = (
        jaccard_components(docs).filter("doc_id = component_id").select("doc_id")
    )
    deduped_df = docs.groupBy("doc_id").agg(
        F.max(F.struct(*CONTENT_COLUMNS)).alias("content")
    )
    return deduped_df.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", "content.*"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected documents. No rows are dropped."""
    scanned_df = scan_secrets(docs.select(*DOCUMENT_COLUMNS), rank_words(docs))
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted_df = scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents according to ``MIXTURE``, with one row for each epoch that uses them.

    Documents with no words are never sampled.
    """
    mixed_df = mix_sources(with_domain(docs.select(*DOCUMENT_COLUMNS)), MIXTURE)
    return mixed_df.select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each occurrence of a document, with a different segmentation per epoch.

    Documents with no text produce no token IDs.
    """
    return encode_mixture(docs, read_vocabulary(), variants=MIXTURE.max_epochs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
