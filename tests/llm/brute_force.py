"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import combinations, groupby


def split_words(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_jaccard_components(sets: dict, threshold_pct: int) -> dict:
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(sets.items(), 2)
        if a
        and b
        and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    ]
    return find_connected_components(sets, edges)


def build_word_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def find_canonical_lines(texts: dict[int, str], width: int, threshold_pct: int) -> dict:
    """Map each non-blank line's (doc id, line number) to the first in its near-duplicate group."""
    shingle_sets = {
        (doc_id, line_number): {
            line[n : n + width] for n in range(max(1, len(line) - width + 1))
        }
        for doc_id, text in texts.items()
        for line_number, line in enumerate(text.split("\n"))
        if split_words(line)
    }
    return find_jaccard_components(shingle_sets, threshold_pct)


def remove_duplicate_spans(texts: dict[int, str], width: int) -> list[tuple]:
    """Remove repeated spans of at least ``width`` bytes.

    Return (doc id, byte count, removed byte count, removed span count, retained bytes) for each
    document.
    """
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        mask = [False] * len(content)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                mask[start : start + width] = [True] * width
            seen.add(content[start : start + width])
        retained = bytes(
            byte for byte, removed in zip(content, mask, strict=True) if not removed
        )
        num_spans = sum(removed for removed, _ in groupby(mask))
        rows.append((doc_id, len(content), sum(mask), num_spans, retained))
    return rows


def compute_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )
