"""b-bit MinHash (Li and König, 2010) over a text's set of word shingles."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starload.llm.batches import SubstringHashes, mix_hash_bits, make_text_udf

# Lookup table of ASCII whitespace bytes: tab through carriage return, and space.
_SEPARATORS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SHINGLE_BATCH_SIZE = 512
# A pair at the threshold is underestimated by this many standard deviations with probability of about 3e-7.
_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash settings for finding shingle sets with a Jaccard similarity of at least `percent` percent.

    Texts are split on ASCII whitespace, with A-Z lowercased, into shingles of `shingle_words` words.
    A shorter text forms a single shingle. The signature keeps the low `bits` bits of each of the
    `bands` * `rows` MinHash values. With the defaults, the probability that a pair shares no band is
    about 4e-6 at the threshold and 4e-9 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    rows: int = 6
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bands * self.rows * self.bits % 64:
            raise ValueError(
                "a signature must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size (`n_shingles`), `digest`, packed `signature` and LSH `buckets`."""
        schema = (
            "n_shingles long, digest binary, signature array<long>, buckets array<long>"
        )
        return make_text_udf(lambda texts: self._sketch(texts), schema)(text)

    def hashed(self, text: Column) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""

        def hash_shingles(texts: list[str]) -> list[list[np.ndarray]]:
            return [[shingles.view(np.int64) for shingles in self._hashed_sets(texts)]]

        return make_text_udf(hash_shingles, "shingles array<long>")(text)["shingles"]

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of equal signature fields, corrected for random collisions."""
        num_hashes = self.bands * self.rows
        collision_prob = 0.5**self.bits
        low_bit_mask = (
            -1
            if self.bits == 1
            else sum(1 << shift for shift in range(0, 64, self.bits))
        )

        def count_mismatches(word_index: int) -> Column:
            diff_bits = left[word_index].bitwiseXOR(right[word_index])
            shifted = (
                F.shiftrightunsigned(diff_bits, shift) for shift in range(1, self.bits)
            )
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted, diff_bits)
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        num_mismatches = reduce(
            add, map(count_mismatches, range(num_hashes * self.bits // 64))
        )
        return (1 - num_mismatches / num_hashes - collision_prob) / (1 - collision_prob)

    @property
    def lowest_plausible(self) -> float:
        """The minimum estimated similarity at which a candidate pair is worth verifying."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        stddev = math.sqrt(match_prob * (1 - match_prob) / (self.bands * self.rows)) / (
            1 - collision_prob
        )
        return self.percent / 100 - _DEVIATIONS * stddev

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def alike(self, left: set, right: set) -> bool:
        num_shared = len(left & right)
        return num_shared > 0 and 100 * num_shared >= self.percent * (
            len(left) + len(right) - num_shared
        )

    def _sketch(self, texts: list[str]) -> list[list]:
        seeds = mix_hash_bits(
            mix_hash_bits(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        )
        multipliers = seeds.astype(np.uint32) | 1
        shingle_sets = self._hashed_sets(texts)
        min_hashes = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for i in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (odd_hashes[i : i + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        min_hashes = mix_hash_bits(min_hashes + seeds)
        buckets = min_hashes.reshape(len(shingle_sets), self.bands, self.rows).sum(
            axis=2
        )
        fields = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = (fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        return [
            list(map(len, shingle_sets)),
            digests,
            list(signatures.view(np.int64)),
            list(buckets.view(np.int64)),
        ]

    def _hashed_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        lowercased = [text.encode().lower() for text in texts]
        data = np.frombuffer(b" " + b" ".join(lowercased) + b" ", np.uint8)
        word_bounds = np.flatnonzero(np.diff(_SEPARATORS.take(data))) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        word_hashes = mix_hash_bits(
            SubstringHashes(data).between(starts, ends)
            + (ends - starts).view(np.uint64)
        )
        ngram_hashes = [word_hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                mix_hash_bits(
                    mix_hash_bits(ngram_hashes[-1][:-1]) + word_hashes[offset:]
                )
            )
        text_bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in lowercased)])
        )
        shingle_sets = []
        for start, end in zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist()):
            last_offset = max(min(self.shingle_words, end - start) - 1, 0)
            hashes = np.sort(ngram_hashes[last_offset][start : end - last_offset])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets
