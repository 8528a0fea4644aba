"""Quality filtering by text statistics and boilerplate, using only built-in DataFrame functions.

Lines shared by many documents from one host (menus, footers, notices) are removed as boilerplate.
Documents that are mostly boilerplate, too short or too repetitive are rejected. Counting shuffles
line hashes rather than text, and partitions by host and line so large hosts do not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.arrays import let
from clickmill.llm.frames import WORD, PassthroughColumns, join_lookup_table, text_key
from clickmill.sources.scratch import ScratchSpace, materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value exactly at its threshold passes.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated trigrams. A line is boilerplate for a host if it appears in more than
    ``max_line_documents`` of the host's documents, regardless of host size; ``max_line_percent``
    optionally adds a percentage that must also be exceeded. Boilerplate removal may drop at most
    ``max_removed_percent`` of a document's characters before the document is rejected.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 5
    max_line_percent: float = 0
    max_removed_percent: float = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute text statistics, remove boilerplate lines and flag which documents to keep.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one), ``n_repeat_words`` and ``base_failed`` (too short or too repetitive), all
    computed on the original text, followed by ``kept``, ``n_removed_lines`` and ``clean_text``.

    Boilerplate matching normalizes case, whitespace and digits; blank lines are preserved. Rows
    with identical text count as one document, so exact duplicates do not inflate line frequencies.
    The content shared by a group of near-duplicates is preserved in its longest member.
    Null text has no words and stays null; a null host is treated as a separate host.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", host)
    row_key = F.struct("doc_id", text_key(), F.xxhash64(host).alias("host"))
    df = passthrough.rows.withColumn("row_key", row_key)
    stats_df = df.select("*", F.inline_outer(F.array(text_statistics(F.col("text")))))
    df = stats_df.join(_find_boilerplate(df, rules), "row_key", "left")

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~F.coalesce("depleted", F.lit(False)),
        "n_removed_lines": F.zeroifnull(F.array_size("removed")).cast("long"),
        "clean_text": _remove_lines(F.col("text"), F.col("removed")),
    }
    return passthrough.restore(
        df.withColumns(result_columns), *STATISTICS, *result_columns
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` for a text. All values are 0 for null text."""
    text = F.coalesce(text, F.lit(""))

    def compute_statistics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
            F.when(F.size(words) > 3, _count_repeated_words(words)).otherwise(0),
        ]
        fields = [
            value.cast("long").alias(name) for name, value in zip(STATISTICS, values)
        ]
        return F.struct(*fields)

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting the trigram hashes."""

    def build_trigram(start: Column) -> Column:
        fingerprint = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(fingerprint.alias("hash"), start.alias("start"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before = F.get(trigrams, index - 1)
            after = F.get(trigrams, index + 1)
            return (trigram["hash"] == before["hash"]) | (
                trigram["hash"] == after["hash"]
            )

        return F.filter(trigrams, is_duplicate)["start"]

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    word_indices = F.transform(
        let(trigrams, find_duplicate_starts),
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _normalize_line(line: Column) -> Column:
    collapsed = F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.lower(F.regexp_replace(F.trim(collapsed), "[1-9]", "0"))


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers for each ``row_key`` that has any.

    ``depleted`` is true if removing those lines exceeds ``max_removed_percent``.
    """
    lines = (
        docs.withColumns({"text_chars": F.length("text"), "all": F.split("text", "\n")})
        .select(
            "row_key", "text_chars", F.posexplode_outer("all").alias("number", "line")
        )
        .filter(F.col("line").rlike(WORD))
        .select(
            "row_key",
            "text_chars",
            "number",
            "row_key.host",
            F.length("line").alias("chars"),
            F.xxhash64(_normalize_line(F.col("line"))).alias("line"),
        )
    )
    doc_count = F.count_distinct("row_key.text_key.hash")
    with ScratchSpace() as scratch:
        lines = scratch.store(lines)
        host_counts = scratch.store(
            lines.groupBy("host").agg(doc_count.alias("host_documents"))
        )
        line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
        line_counts = line_counts.filter(F.col("documents") > rules.max_line_documents)
        frequent_lines = join_lookup_table(line_counts, host_counts, ["host"]).filter(
            100 * F.col("documents") > rules.max_line_percent * F.col("host_documents")
        )
        frequent_lines = scratch.store(
            frequent_lines.select("host", "line", "documents")
        )
        candidates = scratch.store(
            join_lookup_table(lines, frequent_lines, ["host", "line"]).distinct()
        )
        return materialize(
            _aggregate_removed_lines(
                _exempt_group_representatives(candidates, rules, scratch), rules
            )
        )


def _aggregate_removed_lines(
    removed_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    text_chars = F.max("text_chars").cast("long")
    exceeds_removal_limit = (
        100 * F.sum("chars") > rules.max_removed_percent * text_chars
    )
    return removed_lines.groupBy("row_key").agg(
        F.collect_list("number").alias("removed"),
        exceeds_removal_limit.alias("depleted"),
    )


def _exempt_group_representatives(
    candidates: DataFrame, rules: QualityRules, scratch: ScratchSpace
) -> DataFrame:
    """Filter boilerplate ``candidates`` so each near-duplicate group keeps a copy of its content.

    A line counts as body text if it is frequent among ``depleted`` documents alone, and they are
    the majority of the documents containing it. The longest of them keeps all its body lines.
    """
    candidates = candidates.withColumn("document", F.col("row_key.text_key.hash"))
    body_lines = scratch.store(
        candidates.join(
            _aggregate_removed_lines(candidates, rules).filter("depleted"),
            "row_key",
            "left_semi",
        )
        .groupBy("host", "line", "documents")
        .agg(
            F.count_distinct("document").alias("copies"),
            F.max(F.struct("text_chars", "document"))["document"].alias("longest"),
        )
        .filter(f"copies > {rules.max_line_documents} AND 2 * copies > documents")
    )
    representatives = body_lines.selectExpr(
        "host", "longest AS document", "true AS spared"
    ).distinct()
    body_lines = body_lines.selectExpr("host", "line", "true AS body")
    candidates = join_lookup_table(candidates, body_lines, ["host", "line"], "left")
    candidates = join_lookup_table(
        candidates, representatives, ["host", "document"], "left"
    )
    return candidates.filter("body IS NULL OR spared IS NULL")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )
