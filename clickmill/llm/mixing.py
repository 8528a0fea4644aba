"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's sampling *rate* is its target size divided by its input size. Each document's copy count
is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the
document. Documents are therefore sampled independently, large sources cause no skew, and results
are deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import PassthroughColumns, join_lookup_table
from clickmill.sources.scratch import materialize, materialized

# Copies are generated in blocks of this size, which are repartitioned when rates are high.
_BLOCK_COPIES = 256
# The tail mass beyond this many standard deviations is negligible at double precision.
_TAIL_DEVIATIONS = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight and randomize the row order.

    Weights are proportions of the expected output size, measured as text bytes plus one per
    document. They need not sum to 1. Sources without a weight are dropped, and weights for missing
    sources are ignored. The default is each source's size to the power of ``1 / temperature``. The
    expected output size is ``epochs`` times the input size.

    Adds a zero-based ``copy`` index and ``shuffle_key``, by which the result is sorted. Null is
    treated as a separate source, and null and empty texts are sampled as usual. Rows with the same
    id, source and text get the same random draw.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    rates = source_rates(passthrough.rows, weights, temperature, epochs)
    df = join_lookup_table(
        passthrough.rows.withColumn("source_key", F.struct("source")),
        rates.select(F.struct("source").alias("source_key"), "rate").filter("rate > 0"),
        ["source_key"],
    )
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source", "text"))
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    blocks = df.withColumn(
        "copies", poisson_quantile(uniform, F.col("rate"))
    ).selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(0, copies - 1, {_BLOCK_COPIES}), NULL)) AS first",
    )
    if not rates.filter(F.col("rate") > _BLOCK_COPIES).isEmpty():
        blocks = blocks.repartition("draw", "first")
    copies = blocks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_BLOCK_COPIES}, copies) - 1)) AS copy",
    )
    keyed = copies.withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    return passthrough.restore(keyed, "copy", "shuffle_key").orderBy("shuffle_key")


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``bytes``, target ``share`` and ``rate`` (mean copies per document) per ``source``."""
    values = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "The temperature must be positive, and weights and epochs not negative"
        )
    sizes = docs.groupBy("source").agg(
        F.expr("sum(nvl(octet_length(text), 0) + 1L) AS bytes")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "name STRING, weight DOUBLE"
        )
        sizes = sizes.join(weights_df, F.expr("source <=> name"), "left")
    with materialized(sizes) as sizes:
        total_bytes, total_weight = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
        share = (F.zeroifnull("weight") / (total_weight or 1.0)).alias("share")
        rate = (share * (epochs * (total_bytes or 0)) / F.col("bytes")).alias("rate")
        return materialize(sizes.select("source", "bytes", share, rate))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because its first terms underflow for means above about 700.
    """

    def accumulate_mass(acc: Column, count: Column) -> Column:
        remaining = acc["left"] - F.exp(acc["log_mass"])
        return F.struct(
            (acc["log_mass"] + F.log(mean / (count + 1))).alias("log_mass"),
            remaining.alias("left"),
            (acc["below"] + (remaining >= 0).cast("long")).alias("below"),
        )

    counts = F.sequence(F.lit(0), F.ceil(mean + _TAIL_DEVIATIONS * (F.sqrt(mean) + 1)))
    initial = F.struct(
        (-mean).alias("log_mass"),
        probability.alias("left"),
        F.lit(0).cast("long").alias("below"),
    )
    return F.aggregate(counts, initial, accumulate_mass)["below"]
