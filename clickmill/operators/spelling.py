"""Link texts at edit distance 1 using deletion variants instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.sizing import estimate_task_count

_WHOLE = -1
# Variants up to this length are built as strings. For longer ones that would take quadratic time.
_SHORT = 64
# A digest is only four numbers, so several count as one ordinary row when sizing tasks.
_DIGESTS_PER_ROW = 4
# Halving a text at its full length and at one less gives four halves, two of them identical.
_HALVES_PER_TEXT = 3
# A half is skewed if it has at least 1/8 of a task's rows, so there are at most eight per task.
_SAMPLES_PER_TASK = 256
_COMMON_SAMPLES = 32


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` connecting texts in the same block that differ by a single edit.

    ``texts`` has a ``node`` id for each distinct ``block`` and ``text``. An edit inserts, deletes
    or replaces one code point. Characters are counted eagerly, so materialize costly input first.

    Each text is expanded into variants: the original and every single code point deletion. Among
    texts that share a variant, all are one edit from the text equal to it, and those that deleted
    the same position are one edit from each other. Linking each to a single hub gives the same
    connected components as linking all pairs. The alphabet size bounds how many texts share a
    variant, regardless of block size.

    An edit leaves one half of the variant unchanged, so short texts are partitioned by their halves
    and their variants are generated and matched within a partition. Only the variants of long texts
    and skewed halves are shuffled individually.
    """
    spark = texts.sparkSession
    text_count, variant_count = texts.agg(
        F.count("*"), F.sum(F.length("text") + 1)
    ).first()
    row_count = (variant_count or 0) // _DIGESTS_PER_ROW
    tasks = max(
        estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    halves = _explode_halves(texts.filter(F.length("text") <= _SHORT + 1))
    long_texts = texts.filter(F.length("text") > _SHORT).repartition(tasks, "node")
    is_skewed = F.col("half").isin(
        _find_skewed_halves(halves, text_count * _HALVES_PER_TEXT, tasks)
    )
    unskewed = _short_digests(halves.filter(~is_skewed).repartition(tasks, "half"))
    skewed = _short_digests(halves.filter(is_skewed).repartition(tasks, "node")).drop(
        "half"
    )
    shuffled = skewed.union(_long_digests(long_texts)).repartition(tasks, "high", "low")
    return _link_to_hubs(unskewed, "high", "low", "half").union(
        _link_to_hubs(shuffled, "high", "low")
    )


def _link_to_hubs(digests: DataFrame, *keys: str) -> DataFrame:
    variant_window = Window.partitionBy(*keys).orderBy("dropped")
    exact_hub = F.expr(f"min(IF(dropped = {_WHOLE}, node, NULL))").over(variant_window)
    position_hub = F.min("node").over(variant_window.rangeBetween(0, 0))
    links = digests.select(
        F.col("node").alias("a"), F.coalesce(exact_hub, position_hub).alias("b")
    )
    return links.filter("a != b")


def _half_lengths_sql(size: str) -> str:
    """Return SQL for the lengths of both halves of ``size`` characters, with the second negated."""
    return f"({size}) DIV 2, ({size}) DIV 2 - ({size})"


def _explode_halves(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per prefix or suffix that can be half of a variant.

    ``reach`` is its length (negative for a suffix) and ``half`` is its hash.
    """
    lengths = f"array({_half_lengths_sql('length(text)')}, {_half_lengths_sql('length(text) - 1')})"
    half_text = "IF(reach < 0, right(text, -reach), left(text, reach))"
    return texts.selectExpr(
        "node",
        "block",
        "text",
        f"explode(CAST(array_distinct({lengths}) AS ARRAY<INT>)) AS reach",
    ).selectExpr("*", f"hash(block, reach, {half_text}) AS half")


def _find_skewed_halves(halves: DataFrame, row_count: int, tasks: int) -> list[int]:
    """Find skewed halves by sampling. They affect only partitioning, never the results."""
    fraction = min(1.0, tasks * _SAMPLES_PER_TASK / max(row_count, 1))
    counts = halves.sample(fraction, seed=0).groupBy("half").count()
    return [
        row.half for row in counts.filter(F.col("count") >= _COMMON_SAMPLES).collect()
    ]


def _short_digests(halves: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the block and each short variant that preserves the row's half."""
    variant = f"IF(dropped = {_WHOLE}, text, left(text, dropped) || substr(text, dropped + 2))"
    preserves_half = f"""IF(dropped = {_WHOLE}, size <= {_SHORT} AND reach IN ({_half_lengths_sql("size")}),
        reach = IF(dropped >= (size - 1) DIV 2, {_half_lengths_sql("size - 1")}))"""
    return (
        halves.withColumn("size", F.length("text"))
        .selectExpr("*", f"explode(sequence({_WHOLE}, size - 1)) AS dropped")
        .filter(preserves_half)
        .selectExpr("node", "dropped", "half", "block", f"{variant} AS remainder")
        .selectExpr(
            "node",
            "dropped",
            "xxhash64(0, remainder, block) AS high",
            "xxhash64(1, remainder, block) AS low",
            "half",
        )
    )


def _long_digests(texts: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the block and each variant longer than ``_SHORT``."""
    # Append an empty string as a sentinel. Deleting it yields the original text.
    chars_sql = "posexplode(array_append(regexp_extract_all(text, '(?s).', 0), ''))"
    chars = texts.withColumn("size", F.length("text")).selectExpr(
        "node", "block", "size", f"{chars_sql} AS (place, letter)"
    )
    digests = chars.select(
        "node",
        F.expr(f"IF(letter = '', {_WHOLE}, place) AS dropped"),
        _remainder_digest(seed=0).alias("high"),
        _remainder_digest(seed=1).alias("low"),
        "size",
    )
    return digests.filter(f"dropped = {_WHOLE} OR size > {_SHORT + 1}").drop("size")


def _remainder_digest(seed: int) -> Column:
    """Return a 64-bit hash of the block and the text with this row's character deleted.

    A text's digest is the XOR of its (position, character) hashes, so each deletion takes constant
    time. Characters before the deleted one keep their positions, and later ones shift left by one.
    """
    preceding = Window.partitionBy("node").rowsBetween(Window.unboundedPreceding, -1)
    prefix = F.expr(f"bit_xor(xxhash64({seed}, place, letter))").over(
        preceding.orderBy("place")
    )
    shifted_hash = F.expr(f"IF(letter = '', 0, xxhash64({seed}, place - 1, letter))")
    suffix = F.bit_xor(shifted_hash).over(preceding.orderBy(F.desc("place")))
    return F.xxhash64(F.zeroifnull(prefix).bitwiseXOR(F.zeroifnull(suffix)), "block")
