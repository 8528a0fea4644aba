"""Build a cleaned, mixed and tokenized training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Each stage consumes the full output of the previous one. All but the last return the ``documents``
schema and are materialized as Parquet, so losing an executor only requires recomputing the current
stage. Stages inherit their operators' edge-case handling, ignore extra columns, and return no rows
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.jaccard import drop_near_duplicates
from clickmill.llm.mixing import mix_sources
from clickmill.llm.pieces import encode_pieces
from clickmill.llm.pii import detect_and_redact_pii
from clickmill.llm.quality import evaluate_quality
from clickmill.llm.queries import load
from clickmill.sources.scratch import ScratchSpace, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, and strip boilerplate from the rest."""
    return _replace_text(
        evaluate_quality(docs.select(COLUMNS)).filter("kept"), "clean_text"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping each group's first."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _replace_text(detect_and_redact_pii(docs.select(COLUMNS)), "redacted_text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies share the same ``doc_id``."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as token ids and flag lossless round trips. Null text is treated as empty."""
    return encode_pieces(docs.select(COLUMNS), decode=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        previous_outputs = []
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.free(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    updated_columns = {"text": F.col(column), "n_chars": F.length(column).cast("long")}
    return docs.withColumns(updated_columns).select(COLUMNS)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, mix and tokenize a table of documents."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized corpus")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
