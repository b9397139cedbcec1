"""Synthetic test data and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """_ anchors before budget copies copy data digest draw fingerprint fits group group_0 kept key lang_pred
    n_bytes n_tokens node number owner rate row score serial sketch spans tokens variant window""".split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def reference_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, finding duplicates by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def reference_near_duplicate_groups(
    texts: list[str | None],
) -> list[tuple[int, int, int, bool]]:
    """Cluster texts by Jaccard similarity and return (doc ID, shingle count, group ID, is canonical) for each.

    The group ID is the smallest doc ID in the connected component, and that document is the canonical one.
    """
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    labels = list(range(len(shingle_sets)))
    for a, b in {
        pair
        for doc_ids, _ in groupby(sorted(inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if labels[a] != labels[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find spans of the four base PII types (email, IP, card and phone) using simple reference regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
