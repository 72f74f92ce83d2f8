"""Brute-force reference implementations of the operators. Corpora are mappings from id to text."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from xxhash import xxh64_intdigest

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def get_ngrams(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def get_covered_positions(starts: Iterable[int], length: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + length)}


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def compute_quality_metrics(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := get_ngrams(words, 3))
    repeated = get_covered_positions(
        [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1], 3
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def contamination(texts: Texts, items: Texts, window: int = 10) -> dict[int, tuple]:
    """Return each document's word count, contaminated spans and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items.items():
        if words := tokenize(text):
            for ngram in get_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = {}
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            positions_to_spans(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = get_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_hamming_components(
    fingerprints: Mapping[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return components(
        fingerprints,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if ((x ^ y) % 2**64).bit_count() <= max_distance
        ],
    )


def remove_duplicate_byte_spans(texts: Texts, length: int) -> dict[int, tuple]:
    """Return each document's removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        ngram for text in encoded.values() for ngram in get_ngrams(text, length)
    )
    results = {}
    for doc_id, text in encoded.items():
        duplicate_mask = bytearray(len(text))
        for start, ngram in enumerate(get_ngrams(text, length)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        removed = {pos for pos, flag in enumerate(duplicate_mask) if flag}
        results[doc_id] = positions_to_spans(removed), bytes(
            byte for byte, flag in zip(text, duplicate_mask) if not flag
        )
    return results


def remove_duplicate_word_spans(texts: Texts, length: int) -> dict[int, tuple]:
    """Return each document's removed spans and remaining words."""
    seen_ngrams, results = set(), {}
    for doc_id in sorted(texts):
        ngrams = get_ngrams(words := tuple(split_words(texts[doc_id])), length)
        removed = get_covered_positions(
            [start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams],
            length,
        )
        results[doc_id] = positions_to_spans(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        seen_ngrams.update(ngrams)
    return results


def compute_mixing_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_copies: int
) -> list[float]:
    """Allocate the budget by weight, repeatedly capping sources at their limit and redistributing the excess."""
    capped: dict[int, float] = {}
    while True:
        remaining = volume * sum(sizes) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            capped.get(source, remaining * weight / (uncapped_weight or 1))
            for source, weight in enumerate(weights)
        ]
        newly_capped = {
            source: max_copies * size
            for source, size in enumerate(sizes)
            if targets[source] > max_copies * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
