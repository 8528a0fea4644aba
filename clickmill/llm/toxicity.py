"""Toxicity scoring with multiple-instance learning: sentence scores from document-level labels.

Each sentence is scored by a logistic model over the byte n-grams of its words. A document is clean
only if all its sentences are, so its score is their noisy-OR. Training on document labels
attributes each label to the sentences that explain it, which lets the model identify them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import (
    from_bytes,
    from_lists,
    map_slices,
    positions_to_rows,
    to_bytes,
    to_lists,
)
from clickmill.llm.fingerprints import (
    PhraseHashes,
    TokenizedTexts,
    byte_ngrams,
    short_hashes,
)
from clickmill.llm.frames import (
    TEXT_KEY,
    PassthroughColumns,
    join_lookup_table,
    text_key,
    sanitize_text,
)
from clickmill.sources.scratch import ScratchSpace

_NGRAM_SIZES = (4, 5, 6, 7)
_HASH_BITS = 20
_SPACE = ord(" ")
# Map non-alphanumeric ASCII bytes to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
# MinHash sketch size and words per shingle for near-duplicate detection.
_SKETCH_PHRASES = 32
_PHRASE_WORDS = 5

# A feature must be this many times as common in toxic documents as in clean ones, with a
# log-likelihood ratio that few of a million n-grams reach by chance.
_MIN_LIFT = 2
_MIN_LOG_RATIO = 10
# Assumed fraction of toxic documents mislabelled as clean. Limits the impact of one noisy label.
_OVERLOOKED = 0.02
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_BIAS = -6.0
_INITIAL_LEAK_LOGIT = -5.0
# Decay rate for Adam's first and second moment estimates.
_ADAM_BETA = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-grams, their weights, and the logit of the noisy-OR *leak* probability.

    The leak is the probability that a document is toxic without evidence in any sentence. It
    absorbs unexplained labels, so a sentence with none of the n-grams can score exactly 0, and
    length alone never makes a document toxic.
    """

    grams: np.ndarray
    weights: np.ndarray
    leak: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending``.

    ``offending`` lists the ``start`` and ``end`` byte offsets, ``score`` and text of each
    ``sentence`` that reaches the threshold or has the highest score in a toxic document. Only the
    text is read. Null or empty text has no sentences and scores the model's leak probability.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["whole"])
        rows = sentences.rows
        sentence_ids, feature_ids = sentences.features(model.grams)
        hazards = _hazard(
            np.bincount(sentence_ids, model.weights[feature_ids], len(rows))
        )
        scores = _hazard_to_probability(
            _noisy_or(hazards, rows, len(batch), model.leak)
        )
        max_hazards = np.zeros(len(batch))
        np.maximum.at(max_hazards, rows, hazards)
        is_most_toxic = (
            (scores >= threshold)[rows] & (hazards == max_hazards[rows]) & (hazards > 0)
        )
        flagged = np.flatnonzero(
            is_most_toxic | (_hazard_to_probability(hazards) >= threshold)
        )
        offending = to_lists(
            rows[flagged],
            len(batch),
            start=sentences.starts[flagged],
            end=sentences.ends[flagged],
            score=_hazard_to_probability(hazards[flagged]),
            sentence=sentences.texts.take(flagged),
        )
        return [scores, (scores >= threshold).astype(np.int32), offending]

    passthrough = PassthroughColumns(docs, "text")
    schema = """score DOUBLE, predicted INT,
        offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE, sentence: STRING>>"""
    texts = passthrough.rows.withColumn("whole", sanitize_text())
    scored = map_slices(texts, score_batch, schema, keep=passthrough.rows.columns)
    return passthrough.restore(scored, "score", "predicted", "offending")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 1 << 25,
    *,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a hash-based stratified sample of whole, distinct texts: at most ``max_examples``
    texts and ``max_bytes``, split evenly between labels and reweighted to the true class balance.
    Exact duplicates with the same label count as one example, and near-duplicates share the weight
    of one. Spark selects the n-grams associated with toxic texts, and only their occurrences are
    collected to the driver. ``penalty`` is the L1 coefficient that keeps the model sparse.

    Null labels and IDs are ignored, and an ID with both labels is treated as toxic. If either class
    is missing, no n-gram gets a weight; with no examples at all, every document scores close to 0.
    """
    with ScratchSpace() as scratch:
        sample = scratch.store(
            _sample_training_examples(docs, labels, max_examples, max_bytes, scratch)
        )
        ngrams = _select_ngram_features(sample)

        def extract_features(batch: pa.RecordBatch) -> list:
            sentences = _Sentences(batch["text"])
            sentence_ids, feature_ids = sentences.features(ngrams)
            rows = sentences.rows[sentence_ids]
            starts = sentences.starts[sentence_ids]
            return [to_lists(rows, len(batch), place=starts, feature=feature_ids)]

        schema = "hits ARRAY<STRUCT<place: BIGINT, feature: BIGINT>>"
        bags = map_slices(
            sample, extract_features, schema, keep=["example", "toxic", "weight"]
        ).toArrow()
    return _fit(bags.sort_by("example"), ngrams, penalty)


class _Sentences:
    """Texts split into sentences at each newline, or at a space following '.', '!' or '?'."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_bytes(texts)
        boundaries = np.append(False, data == ord("\n"))
        boundaries[2:] |= _IS_SENTENCE_TERMINATOR[data[:-1]] & (data[1:] == _SPACE)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        self.texts = from_bytes(data, boundaries).cast(pa.string())
        self.rows = positions_to_rows(offsets, boundaries[:-1])
        self.starts, self.ends = (
            boundaries[:-1] - offsets[self.rows],
            boundaries[1:] - offsets[self.rows],
        )
        padded = pc.binary_join_element_wise("", pc.utf8_lower(self.texts), "", " ")
        lowercased, self._bounds = to_bytes(padded)
        self._folded = _BYTE_NORMALIZATION_TABLE[lowercased]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and value of each n-gram within a space-padded word."""
        is_word_byte = self._folded != _SPACE
        count = max(len(is_word_byte) - size + 1, 0)
        interior_masks = [
            is_word_byte[offset : offset + count] for offset in range(1, size - 1)
        ]
        positions = np.flatnonzero(np.logical_and.reduce(interior_masks))
        return (
            self.rows[positions_to_rows(self._bounds, positions)],
            byte_ngrams(self._folded, size)[positions],
        )

    def features(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, ``vocab`` index) pairs of matching n-grams."""
        hash_filter = np.zeros(1 << _HASH_BITS, bool)
        hash_filter[short_hashes(vocab, _HASH_BITS)] = True
        pairs = []
        for size in _NGRAM_SIZES:
            ngrams = byte_ngrams(self._folded, size)
            positions = np.flatnonzero(hash_filter[short_hashes(ngrams, _HASH_BITS)])
            feature_ids = np.searchsorted(vocab[:-1], ngrams[positions])
            is_match = vocab[feature_ids] == ngrams[positions]
            pairs.append(
                positions_to_rows(self._bounds, positions[is_match]) * len(vocab)
                + feature_ids[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(vocab), 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log P(clean)`` for each sentence, given the sum of its feature weights."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _noisy_or(
    hazards: np.ndarray, rows: np.ndarray, num_docs: int, leak: float
) -> np.ndarray:
    """Return each document's hazard. Probabilities of being clean multiply, so hazards add."""
    return np.logaddexp(0, leak) + np.bincount(rows, hazards, num_docs)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _compute_minhash(batch: pa.RecordBatch) -> list:
    """Return each text's minimum shingle hash per bucket. Near-duplicates share most of them."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    rows, starts = words.windows(_PHRASE_WORDS)
    hashes = PhraseHashes(words.hashes())(starts, starts + _PHRASE_WORDS)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(len(batch) * _SKETCH_PHRASES, sentinel)
    np.minimum.at(min_hashes, rows * _SKETCH_PHRASES + hashes % _SKETCH_PHRASES, hashes)
    filled = np.flatnonzero(min_hashes != sentinel)
    return [to_lists(filled // _SKETCH_PHRASES, len(batch), phrase=min_hashes[filled])]


def _labelled_texts(
    docs: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per ``text_key`` and ``toxic`` label, with a representative ``doc_id``.

    ``crowd`` estimates the size of the text's near-duplicate cluster: three quarters of the hashes
    in its sketch each occur in at least that many texts with the same label.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    texts = docs.select("doc_id", text_key(), sanitize_text().alias("text"))
    texts = texts.withColumn("bytes", F.expr("octet_length(text) + 1L"))
    schema = "sketch ARRAY<STRUCT<phrase: BIGINT>>"
    keys = ["text_key", "toxic"]
    texts = scratch.store(
        map_slices(
            texts, _compute_minhash, schema, keep=["doc_id", "text_key", "bytes"]
        )
        .join(labels.filter("toxic IN (0, 1)"), "doc_id")
        .groupBy(*keys)
        .agg(*[F.min(name).alias(name) for name in ("doc_id", "bytes", "sketch")])
    )
    shingles = texts.select(*keys, F.size("sketch").alias("size"), F.inline("sketch"))
    shared_shingles = scratch.store(
        shingles.groupBy("toxic", "phrase").count().filter("count > 1")
    )
    size_expr = "get(sort_array(collect_list(count), false), int(ceil(size * 0.75)) - 1) AS crowd"
    cluster_sizes = (
        join_lookup_table(shingles, shared_shingles, ["toxic", "phrase"])
        .groupBy(*keys, "size")
        .agg(F.expr(size_expr))
    )
    return (
        texts.join(cluster_sizes, keys, "left")
        .drop("sketch", "size")
        .fillna(1, "crowd")
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each sampled ``example`` with its ``text``, ``toxic`` label, ``share`` and ``weight``.

    A text's sampling key is scaled by its cluster size, so near-duplicates cannot dominate the
    sample. The shares of a cluster's sampled texts sum to about 1, the share of a unique text.
    """
    labelled = scratch.store(_labelled_texts(docs, labels, scratch))
    class_totals = labelled.groupBy("toxic").agg(F.expr("sum(1 / crowd)")).collect()
    sampling_key = F.expr("crowd * (text_key.hash / pow(2, 64) + 0.5)")
    examples = []
    for label, class_total in sorted(class_totals):
        candidates = labelled.filter(f"toxic = {label} AND bytes <= {max_bytes // 2}")
        candidates = candidates.withColumn("turn", sampling_key).orderBy(
            "turn", "text_key"
        )
        sampled = candidates.limit(max_examples // 2).collect()
        sampled = sampled[
            : np.count_nonzero(
                np.cumsum([row.bytes for row in sampled]) <= max_bytes // 2
            )
        ]
        shares = [1 / min(row.crowd, max(sampled[-1].turn, 1)) for row in sampled]
        total_share = sum(shares)
        for row, share in zip(sampled, shares):
            weight = class_total * share / total_share
            examples.append(
                (len(examples), row.doc_id, row.text_key, label, share, weight)
            )
    schema = f"example INT, doc_id BIGINT, {TEXT_KEY}, toxic INT, share DOUBLE, weight DOUBLE"
    examples = F.broadcast(docs.sparkSession.createDataFrame(examples, schema))
    texts = docs.select("doc_id", text_key(), sanitize_text().alias("text"))
    return texts.join(examples, ["doc_id", "text_key"]).dropDuplicates(["example"])


def _select_ngram_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted n-grams associated with toxic texts by lift and log-likelihood ratio."""

    def count_documents(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        rows, ngrams = map(np.concatenate, zip(*map(sentences.grams, _NGRAM_SIZES)))
        doc_ngrams = pa.table({"gram": ngrams, "row": rows})
        doc_ngrams = doc_ngrams.group_by(
            doc_ngrams.column_names, use_threads=False
        ).aggregate([])
        for name in ("toxic", "clean"):
            doc_ngrams = doc_ngrams.append_column(
                name, batch[name].take(doc_ngrams["row"])
            )
        counts = doc_ngrams.group_by("gram", use_threads=False)
        counts = counts.aggregate([("toxic", "sum"), ("clean", "sum")])
        return [counts[name].to_numpy() for name in ("gram", "toxic_sum", "clean_sum")]

    sample = sample.selectExpr(
        "text", "share * toxic AS toxic", "share * (1 - toxic) AS clean"
    )
    toxic_total, clean_total = sample.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return np.empty(0, np.uint64)
    base_rate = toxic_total / (toxic_total + clean_total)
    log_ratio = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + clean * nvl(ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"""
    selected = (
        map_slices(
            sample,
            count_documents,
            "gram BIGINT, toxic DOUBLE, clean DOUBLE",
            size=1 << 18,
        )
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic / {toxic_total}D >= {_MIN_LIFT} * clean / {clean_total}D")
        .filter(f"{log_ratio} >= {_MIN_LOG_RATIO}")
    )
    return np.sort(
        selected.select("gram").toArrow()["gram"].to_numpy().astype(np.uint64)
    )


def _fit(bags: pa.Table, ngrams: np.ndarray, penalty: float) -> ToxicityModel:
    """Maximize the label likelihood with Adam, constraining the weights to be non-negative."""
    if not len(bags):
        return ToxicityModel(ngrams, np.zeros(0), _INITIAL_LEAK_LOGIT)
    is_toxic, sample_weights = bags["toxic"].to_numpy() == 1, bags["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()
    rows, starts, feature_ids = from_lists(
        bags["hits"].combine_chunks(), "place", "feature"
    )
    sentence_keys, sentence_ids = np.unique((rows << 32) + starts, return_inverse=True)
    rows = sentence_keys >> 32

    def compute_gradient(leak: float, weights: np.ndarray) -> np.ndarray:
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(rows))
        hazards = _noisy_or(_hazard(weight_sums), rows, len(bags), leak)
        p_clean = np.exp(-hazards)
        p_toxic = _hazard_to_probability(hazards)
        grad_if_clean = (1 - _OVERLOOKED) * p_clean / (p_clean + _OVERLOOKED * p_toxic)
        grad_hazards = sample_weights * np.where(
            is_toxic, -p_clean / p_toxic, grad_if_clean
        )
        grad_logits = grad_hazards[rows] * _sigmoid(_BIAS + weight_sums)
        grad_weights = (
            np.bincount(feature_ids, grad_logits[sentence_ids], len(weights)) + penalty
        )
        return np.append(grad_hazards.sum() * _sigmoid(leak), grad_weights)

    params = np.append(_INITIAL_LEAK_LOGIT, np.zeros(len(ngrams)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        grad = compute_gradient(params[0], params[1:])
        first_moment = _ADAM_BETA * first_moment + (1 - _ADAM_BETA) * grad
        second_moment = _ADAM_BETA * second_moment + (1 - _ADAM_BETA) * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        params[1:] = np.maximum(params[1:], 0)
    nonzero = params[1:] > 0
    return ToxicityModel(ngrams[nonzero], params[1:][nonzero], float(params[0]))
