"""Exact token counts from a tokenizer file that is compiled to finite-state transducers."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starload.llm.batches import (
    code_points,
    iter_text_blocks,
    make_text_udf,
    map_code_points,
)
from starload.llm.expressions import null_to_empty, with_struct_fields
from starload.llm.transducers import (
    BLANK,
    END,
    LETTER,
    NUMBER,
    SPECIAL_CLASSES,
    SYMBOL,
    BpeMerger,
    PreTokenizer,
)


class TokenCounter:
    """A byte-level BPE tokenizer compiled for counting. Memory use scales with vocabulary size."""

    def __init__(self, file_name: str, tokenizer_dir: str | None = None):
        """Load and compile a `tokenizers` JSON file from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
        config = json.loads(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )
        _require_plain_byte_bpe(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(_encode_merges(config["model"]["merges"]))

    def count(self, texts: list[str]) -> np.ndarray:
        split_texts = [self._special.split(text) for text in texts]
        counts = np.array([len(parts) - 1 for parts in split_texts], np.int64)
        part_to_text = np.repeat(np.arange(len(texts)), counts + 1)
        for part_indices, slices in iter_text_blocks(
            part for parts in split_texts for part in parts
        ):
            np.add.at(counts, part_to_text[part_indices], self._count_ordinary(slices))
        return counts

    def _count_ordinary(self, texts: list[str]) -> np.ndarray:
        # Append a separator byte to each text. It forms its own pre-token and token, which is subtracted at the end.
        joined = "\0".join(texts) + "\0"
        separators = np.cumsum([len(text) + 1 for text in texts]) - 1
        char_classes = map_code_points(code_points(joined), _character_class, np.uint8)
        char_classes[separators] = END
        starts = self._splitter.piece_starts(char_classes)

        data = np.frombuffer(joined.encode(), np.uint8)
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80)[starts], len(data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        _, distinct_offsets, distinct_data = pieces.dictionary.buffers()
        counts = self._merger.count(
            np.frombuffer(distinct_data, np.uint8),
            np.frombuffer(distinct_offsets, np.int64, len(pieces.dictionary) + 1),
        )
        cumulative_counts = np.cumsum(counts[pieces.indices.to_numpy()])[
            np.searchsorted(starts, separators)
        ]
        return np.diff(cumulative_counts, prepend=0) - 1


def count_tokens(docs_df: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full `text`, overwriting existing columns with those names.

    Both are 0 for null or empty text. No BOS or EOS token is added, and a special token in the text
    counts as one token. There is no limit on word length. Does not trigger a shuffle.
    """
    count_udf = make_text_udf(lambda texts: [counter.count(texts)], "n_tokens long")
    return with_struct_fields(
        docs_df.withColumn(
            "n_bytes", F.octet_length(null_to_empty("text")).cast("long")
        ),
        count_udf(F.col("text")),
    )


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normalizer can be compiled"
        )


def _encode_merges(merges: list[list[str] | str]) -> list[tuple[int, int]]:
    """Convert merge rules to token ID pairs. Tokenizer files keep printable bytes as is and map the rest to U+0100 and up."""
    printable = {ord(char) for char in ByteLevel.alphabet()}
    replacement_code_points = iter(range(256, 512))
    token_ids = {
        chr(byte if byte in printable else next(replacement_code_points)): byte
        for byte in range(256)
    }
    pairs = []
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        pairs.append((token_ids[left], token_ids[right]))
        token_ids[left + right] = len(token_ids)
    return pairs


def _character_class(char: str) -> int:
    """Classify a character by probing the `tokenizers` pre-tokenizer, whose Unicode version differs from Python's."""
    if char in SPECIAL_CLASSES:
        return SPECIAL_CLASSES[char]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": LETTER, "1": NUMBER, "!": SYMBOL}
    return next(
        (
            char_class
            for probe, char_class in probes.items()
            if len(pre_tokenize(probe + char)) == 1
        ),
        BLANK,
    )
