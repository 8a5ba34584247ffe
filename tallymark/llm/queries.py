"""Queries that run each corpus operator with its default settings on a directory of tables.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm import pii_labelers, secret_scan
from tallymark.llm.frames import read_corpus_table
from tallymark.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from tallymark.llm.ngram_join import jaccard_components
from tallymark.llm.piece_sampling import read_vocabulary, sample_encodings
from tallymark.llm.pii import find_pii, fit_pii_model
from tallymark.llm.quality import fit_quality_model, score_quality
from tallymark.llm.sharding import interleave_shards
from tallymark.llm.toxicity import fit_toxicity_model, score_toxicity
from tallymark.llm.training import Weights
from tallymark.llm.vector_search import quantize, top_inner_products

SHARDS = 8
NEIGHBOURS = 10
QUERY_SPACING = 100
# Per label: the number of folds and the index of the fold held out for evaluation.
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}

# The default mixture. Sources not listed under a domain fall back to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "encyclopedia": ("src4",),
    "news": ("src5", "src6", "src7", "src8"),
}
MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.45, "books": 0.2, "encyclopedia": 0.15, "news": 0.2}
        ),
        MixtureLevel(
            "lang", {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    share=0.8,
    max_epochs=2,
)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored_df.select("doc_id", _is_held_out("quality"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out("toxic"), "score", "predicted", "flagged_windows"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document without exposing the matched values."""
    docs = _read_documents(spark, data_dir)
    return _build_span_report(
        find_pii(docs, fit_pii_model(docs)), pii_labelers.RULE_KINDS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default mixture, with one row per document per epoch in which it is used."""
    return mix_sources(with_domain(_read_documents(spark, data_dir)), MIXTURE)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of document positions and checksums for eight shards of equal row count.

    Null text is treated as empty. Changing the shard count reshards the whole corpus, so
    ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return interleave_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every 100th vector id, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def sampled_piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with a round-trip check."""
    return sample_encodings(
        _read_documents(spark, data_dir), read_vocabulary(model_path)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key and password spans in each document without exposing the matched values."""
    docs = _read_documents(spark, data_dir)
    scanned_df = secret_scan.scan_secrets(docs, secret_scan.rank_words(docs))
    return _build_span_report(scanned_df, secret_scan.RULE_KINDS)


def quality_model(spark: SparkSession, data_dir: str) -> Weights:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add or replace ``domain`` using the default mixture's source-to-domain mapping."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    doc_id_hash = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (doc_id_hash % num_folds == held_out_fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _build_span_report(scanned_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Report per-kind counts and a digest of the rule-based spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
