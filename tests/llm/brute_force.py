"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def remove_duplicate_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (id, word count, removed word count, remaining text) for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows(tuple(split(text)), window_size):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_indices = tuple(split(text)), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + window_size))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), remaining_text))
    return results


def remove_duplicate_byte_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        ngram for text in texts for ngram in sliding_windows(text, window_size)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start, ngram in enumerate(sliding_windows(text, window_size)):
            if ngram_counts[ngram] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                remaining_bytes,
            )
        )
    return results


def shingles(text: str | None, size: int) -> set:
    words = tuple(word.encode().lower() for word in split(text))
    return set(sliding_windows(words, min(size, len(words)))) if words else set()


def jaccard_links(sets: list[set], threshold: float) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def cosine_links(rows: list[tuple], threshold: float) -> list[tuple[int, int]]:
    """Return index pairs of same-label (id, vector, label) rows that meet the cosine threshold."""
    valid_indices = [
        i
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    ]
    unit_vectors = {
        i: [value / math.hypot(*rows[i][1]) for value in rows[i][1]]
        for i in valid_indices
    }
    return [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and sum(x * y for x, y in zip(unit_vectors[a], unit_vectors[b])) >= threshold
    ]


def find_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def text_statistics(text: str | None) -> tuple:
    words = tuple(split(text))
    lines = [line for line in (text or "").split("\n") if split(line)]
    counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


_BASE_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (type, start, end) for the four base PII types, ordered by start, then detector."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _BASE_PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
