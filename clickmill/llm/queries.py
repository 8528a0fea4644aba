"""Queries that run each operator with its default settings on a full table in a data directory.

When an operator's output is as large as the corpus, the query returns SHA-256 digests instead, so
results can be compared across runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.embedding_dedup import with_embedding_groups
from clickmill.llm.jaccard import with_near_duplicate_groups
from clickmill.llm.mixing import mix_sources
from clickmill.llm.pieces import decode_pieces, encode_pieces
from clickmill.llm.pii import BASE_RECOGNIZERS, detect_and_redact_pii
from clickmill.llm.quality import STATISTICS, evaluate_quality
from clickmill.llm.repeated_passages import remove_repeated_passages
from clickmill.llm.suffix_dedup import remove_repeated_bytes
from clickmill.llm.toxicity import score_toxicity, train_toxicity


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, token ID and decoded text digests, and aligned bytes."""
    encoded = encode_pieces(_load_documents(spark, data_dir))
    aligned_bytes = F.expr("bigint(element_at(ends, -1) - starts[0]) AS aligned_bytes")
    return decode_pieces(encoded.select("doc_id", "ids", aligned_bytes)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "aligned_bytes",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    docs = _load_documents(spark, data_dir)
    model = train_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarize the remaining text."""
    return remove_repeated_passages(_load_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, at cosine similarity 0.93 within its label."""
    groups = with_embedding_groups(load(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return with_near_duplicate_groups(_load_documents(spark, data_dir)).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detect_and_redact_pii(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter results, using source as the host."""
    quality_df = evaluate_quality(load(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize each document's remaining bytes."""
    return remove_repeated_bytes(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
