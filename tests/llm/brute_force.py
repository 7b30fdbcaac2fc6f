"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def deduplicate_words(rows: list[tuple], window: int = 13) -> list[list[str]]:
    """Return each ``(id, text)`` row's words, excluding n-grams that occur under a smaller ID."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            word_ngrams(split_words(text), window) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words, duplicate_indices = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_indices.update(range(start, start + window))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def simhash_fingerprint(text: str | None, shingle: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = word_ngrams(words, min(shingle, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def least_reachable(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in ids}


def fingerprint_components(
    rows: list[tuple[int, int]], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, x in rows
        for b, y in rows
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return least_reachable([doc_id for doc_id, _ in rows], edges)


def allocate_token_budget(
    sizes: dict, weights: dict, budget_fraction: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, total_tokens = {source: 0 for source in sizes if not weights[source]}, sum(
        sizes.values()
    )
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget_fraction * total_tokens - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        over_cap = [
            name
            for name in remaining
            if scale * weights[name] > max_epochs * sizes[name]
        ]
        targets |= {name: max_epochs * sizes[name] for name in over_cap}
        if not over_cap:
            targets |= {name: scale * weights[name] for name in remaining}
    return targets


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def local_alignment_score(
    left: list, right: list, match_score: int = 2, penalty: int = 1
) -> int:
    best_score, row = 0, [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right, 1):
            diagonal = prev_row[j - 1] + (match_score if a == b else -penalty)
            row.append(max(0, diagonal, prev_row[j] - penalty, row[-1] - penalty))
        best_score = max(best_score, *row)
    return best_score
