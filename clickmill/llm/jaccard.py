"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are globally ordered by ascending frequency and range-partitioned into *fragments*. Each
text is split into one *segment* per fragment. Overlaps are computed per fragment and summed per
pair of texts (Rong et al., "Fast and scalable distributed set similarity joins", 2017).

Three exact filters prune the candidate pairs:

- A text with too many shingles unique to it cannot reach the threshold with any other. Counting a
  sample of the shingles rules out most texts before any sorting.
- Prefix filtering: similar texts must share a shingle early in the global order, with enough
  shingles remaining after it in both.
- When only groups are needed, texts are first compared with one *leader* per prefix shingle, then
  only with texts in other groups. A cluster of near duplicates thus costs one pair per member.

Shingles are compared by hashes of at least 56 bits.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import lengths_to_offsets, map_slices, concat_ranges
from clickmill.llm.fingerprints import PhraseHashes, TokenizedTexts
from clickmill.llm.frames import (
    TEXT_KEY,
    WORD,
    PassthroughColumns,
    distinct_texts,
    join_to_documents,
    join_lookup_table,
    text_key,
    sanitize_text,
    with_group_representatives,
)
from clickmill.operators.components import components
from clickmill.operators.dedup import dedup_by_key
from clickmill.sources.scratch import ScratchSpace, materialize

# The prefilter's sampling rate, as a multiple of the fraction of shingles a match may lack.
_SCREEN_FACTOR = 1.75
_FINGERPRINT_BITS = 56
_TILE_GROUPS = 1000
_POSTING = ["node", "size", "reach", "before"]


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts whose shingle sets have a Jaccard index of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words has none and never matches.
    ``fragments`` only controls partitioning and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    fragments: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.fragments > 0
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and both counts positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def with_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Null or blank texts form singleton groups. Rows with null or duplicate ids are matched by text
    as usual; a group with only null ids has a null ``component_id``.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    with ScratchSpace() as scratch:
        groups = _SimilarityJoin(passthrough.rows, similarity, scratch).groups()
        df = join_to_documents(
            passthrough.rows, groups.select("text_key", "size", "component_id")
        )
    df = df.withColumns(
        {
            "n_shingles": F.col("size"),
            "component_id": F.expr("IF(size = 0, doc_id, component_id)"),
        }
    )
    return passthrough.restore(df, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Null and blank texts are deduplicated by id only. Ties are broken arbitrarily but
    deterministically.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    with ScratchSpace() as scratch:
        groups = _SimilarityJoin(passthrough.rows, similarity, scratch).groups()
        duplicates = materialize(
            groups.filter("NOT leads_group").select("text_key", "leads_group")
        )
    id_key = F.expr("struct(xxhash64(doc_id) AS hash, -1L AS crc)")
    dedup_key = F.when(F.col("text").rlike(WORD), text_key()).otherwise(id_key)
    tiebreaker = F.to_json(F.struct(*passthrough.rows.drop("text").columns))
    keyed = passthrough.rows.withColumn("text_key", dedup_key)
    deduped = dedup_by_key(
        keyed, ["text_key"], [F.asc_nulls_last("doc_id"), tiebreaker]
    )
    # Spark would push an anti join below the deduplication, shuffling all copies to one partition.
    return passthrough.restore(
        deduped.join(duplicates, "text_key", "left").filter("leads_group IS NULL")
    )


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return similar pairs of distinct texts: ``doc_id``, ``other_id``, ``overlap``, ``jaccard``.

    Each text is identified by its smallest id. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer groups unless the pairs themselves are needed.
    """
    with ScratchSpace() as scratch:
        return materialize(_SimilarityJoin(docs, similarity, scratch).pairs())


class _SimilarityJoin:
    """Holds the materialized stages of a similarity join. Each ``node`` is a distinct text."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, scratch: ScratchSpace
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        self._sets = scratch.store(_build_shingle_sets(docs, similarity, scratch))
        self._segments = _segments(self._sets, similarity.fragments, scratch)
        self._postings = scratch.store(_postings(self._segments, similarity))

    def groups(self) -> DataFrame:
        """Return each distinct text with its ``size``, ``component_id`` and ``leads_group``."""
        scratch = self._scratch
        leader_components = components(
            self._links(_leader_pairs(self._postings, scratch)), scratch
        )
        postings = self._postings.join(leader_components, "node", "left")
        postings = postings.withColumn("component", F.coalesce("component", "node"))
        cross_group_edges = self._links(
            _pairs_across_groups(scratch.store(postings), scratch)
        )
        edges = cross_group_edges.select("a", "b").union(leader_components)
        return with_group_representatives(
            self._sets.drop("shingles"), edges, "text_key", scratch
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs, identifying each text by its smallest id."""
        postings = self._postings.withColumn("component", F.col("node"))
        return (
            self._links(_pairs_across_groups(postings, self._scratch))
            .join(self._sets.selectExpr("node AS a", "first_id AS one"), "a")
            .join(self._sets.selectExpr("node AS b", "first_id AS other"), "b")
            .selectExpr("array_sort(array(one, other)) AS ids", "overlap", "jaccard")
            .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "overlap", "jaccard")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and keep the pairs ``a``, ``b`` that meet the threshold."""
        numer, denom = self._similarity.ratio
        segments = self._segments.select("node", "fragment", "size", "ranks")
        return (
            candidates.distinct()
            .join(segments.toDF("a", "fragment", "size_a", "ranks_a"), "a")
            .join(
                segments.toDF("b", "fragment", "size_b", "ranks_b"), ["b", "fragment"]
            )
            .groupBy("a", "b", F.expr("size_a + size_b AS sizes"))
            .agg(F.expr("sum(size(array_intersect(ranks_a, ranks_b))) AS overlap"))
            .filter(f"{denom} * overlap >= {numer} * (sizes - overlap)")
            .selectExpr("a", "b", "overlap", "overlap / (sizes - overlap) AS jaccard")
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, ordered by text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    ends = np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
    hashes = PhraseHashes(words.hashes())(starts, ends)
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    is_distinct = np.ones(len(text_idx), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_distinct], hashes[is_distinct]


def _build_shingle_sets(
    docs: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Compute each distinct text's shingle set ``size``, and its ``shingles`` if it could match."""
    numer, denom = similarity.ratio
    sample_cutoff = min(1, _SCREEN_FACTOR * (1 - similarity.threshold)) * 0x10000

    def sample_shingles(batch: pa.RecordBatch) -> list:
        text_idx, hashes = _hash_shingles(batch["text"], similarity.shingle_words)
        is_sampled = hashes & 0xFFFF < sample_cutoff
        return [batch["text_key"].take(text_idx[is_sampled]), hashes[is_sampled]]

    def build_sets(batch: pa.RecordBatch) -> list:
        text_idx, hashes = _hash_shingles(batch["text"], similarity.shingle_words)
        sizes = np.bincount(text_idx, minlength=len(batch))
        may_match = (
            denom * (sizes - batch["own"].fill_null(0).to_numpy()) >= numer * sizes
        )
        offsets = lengths_to_offsets(sizes * may_match)
        return [sizes, pa.ListArray.from_arrays(offsets, hashes[may_match[text_idx]])]

    texts = docs.select(text_key(), sanitize_text().alias("text"))
    unshared_counts = (
        map_slices(texts, sample_shingles, f"{TEXT_KEY}, shingle BIGINT")
        .groupBy("shingle")
        .agg(
            F.expr(
                "struct(max(text_key.hash) AS hash, max(text_key.crc) AS crc) AS text_key"
            ),
            F.expr("min(text_key.hash) = max(text_key.hash) AS in_one_text"),
        )
        .filter("in_one_text")
        .groupBy("text_key")
        .agg(F.count("*").alias("own"))
    )
    shingle_sets = map_slices(
        distinct_texts(docs).join(scratch.store(unshared_counts), "text_key", "left"),
        build_sets,
        "size BIGINT, shingles ARRAY<BIGINT>",
        keep=["text_key", "first_id"],
    )
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _segments(
    shingle_sets: DataFrame, num_fragments: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the sorted ``ranks`` of shingles shared with other texts, per text and ``fragment``.

    A rank is a shingle's global sort key. The high bits hold its log-scaled frequency (three
    buckets per doubling) and the low bits hold its hash.
    """
    shingles = shingle_sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    bucket = "least(floor(3 * log2(count)), 127)"
    rank = f"shiftleft({bucket}, {_FINGERPRINT_BITS}) | shingle & {(1 << _FINGERPRINT_BITS) - 1}"
    ranks = shingles.groupBy("shingle").count().filter("count > 1")
    ranks = scratch.store(ranks.selectExpr("shingle", f"{rank} AS rank"))
    splits = ranks.approxQuantile(
        "rank", [i / num_fragments for i in range(num_fragments)], 0.01
    )
    fragment = sum(
        ((F.col("rank") >= int(split)).cast("int") for split in splits[1:]), F.lit(0)
    )
    segments = scratch.store(
        join_lookup_table(shingles, ranks, ["shingle"])
        .groupBy("node", "size", fragment.alias("fragment"))
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )
    scratch.free(ranks)
    return segments


def _postings(segments: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the prefix index: each ``rank`` that could be the first a text shares with a match.

    ``reach`` is the largest set size that could match starting at that rank. ``before`` is the
    text's previous rank, or a sentinel unique to the text if there is none.
    """
    numer, denom = similarity.ratio
    sorted_ranks = (
        "flatten(sort_array(collect_list(struct(fragment, ranks))).ranks) AS ranks"
    )
    min_overlap = f"(size * {numer} + {denom - 1}) DIV {denom}"
    return (
        segments.groupBy("node", "size")
        .agg(F.expr(sorted_ranks))
        .selectExpr("node", "size", "size(ranks) AS shared", "ranks")
        .filter(f"shared >= {min_overlap}")
        .selectExpr(
            "node",
            "size",
            "shared",
            f"slice(ranks, 1, shared - {min_overlap} + 1) AS early",
        )
        .selectExpr("*", "posexplode(early) AS (place, rank)")
        .selectExpr(
            "rank",
            "node",
            "size",
            f"((shared - place) * {denom + numer}L - size * {numer}) DIV {numer} AS reach",
            "coalesce(get(early, place - 1), -1 - node) AS before",
        )
    )


def _may_match() -> Column:
    """Check whether two postings or summaries could match with this as their first shared rank."""
    sizes_compatible = F.expr("one.size <= other.reach AND other.size <= one.reach")
    return sizes_compatible & F.expr("coalesce(one.before != other.before, true)")


def _leader_pairs(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each text with its prefix ranks' leaders: the texts with the highest reach / size."""
    posting = F.struct(*_POSTING)
    leaders = postings.groupBy("rank").agg(
        F.max_by(posting, F.expr("struct(reach / size, node)")).alias("other"),
        F.expr("min(before) < max(before) AS useful"),
    )
    leaders = scratch.store(leaders.filter("useful").drop("useful"))
    return (
        join_lookup_table(
            postings.select("rank", posting.alias("one")), leaders, ["rank"]
        )
        .filter(_may_match())
        .selectExpr("one.node AS a", "other.node AS b")
    )


def _pairs_across_groups(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return all candidate pairs whose ``component`` differs.

    Groups are first joined on per-rank summaries of their postings, so no pairs are generated
    within a group. For ranks with many groups, the self-join is split into tiles to limit skew.
    """
    summary = """struct(component, min(size) AS size, max(reach) AS reach,
        IF(min(before) = max(before), min(before), NULL) AS before) AS summary"""
    groups = scratch.store(postings.groupBy("rank", "component").agg(F.expr(summary)))
    shared_ranks = groups.groupBy("rank").count().filter("count > 1")
    shared_ranks = scratch.store(
        shared_ranks.selectExpr("rank", f"ceil(count / {_TILE_GROUPS}) AS tiles")
    )
    groups = join_lookup_table(groups, shared_ranks, ["rank"])
    tile_id = "pmod(xxhash64(component), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    left = groups.selectExpr(
        "rank", "summary AS one", f"{tile_id} AS x", f"{all_tiles} AS y"
    )
    right = groups.selectExpr(
        "rank", "summary AS other", f"{all_tiles} AS x", f"{tile_id} AS y"
    )
    pairs = left.join(right, ["rank", "x", "y"]).filter(
        "one.component < other.component"
    )
    pairs = pairs.filter(_may_match())

    for side, other_side in (("one", "other"), ("other", "one")):
        members = postings.select("rank", "component", F.struct(*_POSTING).alias(side))
        pairs = pairs.select("rank", f"{side}.component", other_side)
        pairs = pairs.join(members, ["rank", "component"]).filter(_may_match())
    return pairs.selectExpr("one.node AS a", "other.node AS b")
