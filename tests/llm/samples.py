"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "text_key row_key salt copies first_id found whole node size count rank hash key rate draw "
    "first removed_lines depleted component links _carried_0 a.b"
).split()

_SYLLABLES = ["ka", "Lo", "mi", "né", "ßu", "語", "or", "E", "ti", "🦩"]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words whose characters take one to four bytes in UTF-8."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, tokens: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Build shuffled (id, text) rows: exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    passages = [words(rng, length) for length in (12, 45, 49, 50, 51, 60, 130, 520)]
    texts = [words(rng, rng.randint(1, 150)) for _ in range(25)]
    for passage in passages:
        texts += [
            words(rng, rng.randint(0, 40)) + passage + words(rng, 9) for _ in "abc"
        ]
        texts += [passage, passage, passage[3:], edited(rng, passage, 2)]
    cluster_base = words(rng, 160)
    texts += [edited(rng, cluster_base, rng.randint(1, 5)) for _ in range(40)]
    revision = words(rng, 120)
    texts += [revision := edited(rng, revision, 2) for _ in range(12)]
    repeated = words(rng, 70)
    texts += [
        repeated + ["and"] + repeated,
        ["la"] * 300,
        ["la"] * 51,
        ["ta", "tu"] * 200,
        ["tu", "ta"] * 40,
    ]
    separators = [" "] * 200 + ["\n", "  ", "\t", "\r\n", "\x0b", "\x0c"]
    texts = [" ".join(text) for text in texts] + [
        "".join(word + rng.choice(separators) for word in text) for text in passages
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        "x" * 401,
        "y" * 400,
        "z" * 30_000,
        "a\u00a0b",
        "a\0b",
    ]
    texts += [texts[30].upper(), " ".join(words(rng, 20_000) + cluster_base)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    long_rows = [row for row in rows if len(row[1] or "") in range(600, 2000)]
    null_id_text = " ".join(words(rng, 80))
    return rows + [
        long_rows[0],
        (long_rows[1][0], long_rows[2][1] + " more"),
        (None, long_rows[3][1]),
        (None, null_id_text),
        (None, null_id_text + " more"),
        (None, None),
    ]


def make_overlapping_texts(
    seed: int, window_size: int, separator: str = " "
) -> list[tuple]:
    """Slice (id, text) rows from shared sequences, so that repeats start and end at every offset.

    Alphabets range from two symbols, where random repeats are common, to sizes where they are rare.
    """
    rng, texts = random.Random(seed), []
    for alphabet_size in [2, 3, 26, 2000] * 50:
        period = rng.choice([2, 7, window_size - 1, *[4 * window_size] * 6])
        alphabet = (
            words(rng, alphabet_size)
            if separator
            else "abcdefghijklmnopqrstuvwxyz"[:alphabet_size]
        )
        sequence = (rng.choices(alphabet, k=period) * 2 * window_size)[
            : 4 * window_size
        ]
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, window_size)
            length = window_size + rng.choice(
                [-1, 0, 0, 1, 2, rng.randint(0, 2 * window_size)]
            )
            prefix, suffix = (words(rng, rng.choice([0, 0, 1, 9])) for _ in "ab")
            texts.append(
                separator.join(prefix + sequence[start : start + length] + suffix)
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) rows, with conflicting columns."""
    rows = [(*row, "web")[:3] for row in rows]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    return with_conflicting_columns(docs.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_and_check_columns(result: DataFrame) -> list:
    """Collect the rows and assert that the conflicting columns are unchanged."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
