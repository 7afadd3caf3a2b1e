"""Pure-Python reference implementations of the operators, without hashing or other optimizations."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    starts = [
        i for i, trigram in enumerate(windows(words, 3)) if trigram_counts[trigram] > 1
    ]
    repeated = {i + offset for i in starts for offset in range(3)}
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(windows(words, 5) or [tuple(words)])


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(
            n * max(Fraction(xj, xi), Fraction(yj, yi))
            for (xj, yj), n in pair_counts.items()
        )
        for (xi, yi), count in pair_counts.items()
        if xi and yi
    )


def duplicate_classes(
    texts: dict[int, str | None], threshold: str = "0.8"
) -> dict[int, int]:
    bags = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if clusters[a] == clusters[b] or bags[a].keys().isdisjoint(bags[b].keys()):
            continue
        if probability_jaccard(bags[a], bags[b]) >= Fraction(threshold):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if old == high else old for doc_id, old in clusters.items()
            }
    return clusters


def best_similarity(text: str | None, item: str | None) -> float:
    words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(5, len(item_words))
    item_ngrams = Counter(windows(item_words, width))
    best = 0.0
    if not item_words or not item_ngrams.keys() & set(windows(words, width)):
        return best
    for start in range(-len(item_words), len(words)):
        span_ngrams = Counter(
            windows(words[max(start, 0) : start + len(item_words)], width)
        )
        best = max(
            best,
            (span_ngrams & item_ngrams).total() / (span_ngrams | item_ngrams).total(),
        )
    return best


def deduplicate_words(texts: dict[int, str | None], width: int) -> dict[int, list[str]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = windows(words, width)
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(width)
        }
        results[doc_id] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(ngrams)
    return results


def deduplicate_bytes(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, list]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduped = bytes(
            byte for byte, flag in zip(data, duplicate_mask, strict=True) if not flag
        )
        results[doc_id] = deduped, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results
