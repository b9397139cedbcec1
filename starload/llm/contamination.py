"""Benchmark contamination detection using built-in Spark functions, robust to changed numbers, names and units.

Documents and benchmark items are normalised into templates: lower-case tokens without punctuation, with
each number, name and unit replaced by a typed slot. The templates are joined on hashed token windows
(n-grams). Where an item aligns with a document, the slot values must map one-to-one: equal values in
the item are equal in the document, and different values stay different.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.expressions import (
    let,
    materialize_lookup_table,
    null_to_empty,
    apply_bloom_filter,
    map_sliding_windows,
    text_variant_hash,
    explode_window_hashes,
)
from starload.llm.lexicon import GIVEN_NAMES, HONORIFICS, NUMBER_WORDS, UNITS
from starload.operators.joins import join_null_safe
from starload.sources.scratch import materialize, materialize_and_clean_up

# Minimum number of non-slot tokens in a window. Windows with fewer are too generic to identify an item.
MIN_WORDS = 4

_NAME, _NUMBER, _UNIT = 1, 2, 3
_ROW_KEY = ["doc_id", "variant"]
# A name is up to three capitalised words that follow a lower-case word or an honorific, or start with a given name.
_NAME_PATTERN = (
    r"(?=\p{Lu}\p{Ll})"
    rf"(?:(?<=\p{{Ll}}[,;:]? )(?<=(?<!\p{{L}})\p{{Ll}}{{1,24}}[,;:]? )|(?<=\b(?:{'|'.join(HONORIFICS)})\.? )"
    rf"|(?<!\p{{L}})(?=(?:{'|'.join(GIVEN_NAMES)})(?!\p{{L}})))"
    r"\p{Lu}\p{L}++(?: \p{Lu}\p{Ll}\p{L}*+){0,2}"
)
# Names are wrapped in U+0001 and U+0002 before the text is lower-cased.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9FFF]]+|[0-9]++(?:[.,][0-9]++)*+|\x01[\p{L} ]++\x02|\p{L}"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if matching windows of `window` tokens cover `min_tokens` of its tokens, or `min_share`
    of them. Windows only count in alignments where `min_consistency` of the slots follow a one-to-one
    substitution of values. All thresholds are inclusive. An item shorter than a window must match in full.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.75
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where a benchmark item's `text` leaked anywhere in a document's `text`.

    The result also has `n_tokens` (item tokens covered), `share` (their fraction of the item) and
    `reparameterised` (whether any slot value differs). Null and empty texts, and items with fewer than
    `MIN_WORDS` words, never match. Duplicate rows produce one pair. Other columns are ignored.
    """
    return _compute_leaks(docs, benchmark, rule).drop("variant")


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`. All other rows, including duplicates, are returned unchanged."""
    contaminated_keys = materialize_lookup_table(
        _compute_leaks(docs, benchmark, rule).select(*_ROW_KEY).distinct()
    )
    keyed_docs = docs.select(
        "doc_id", text_variant_hash("text").alias("variant"), F.struct("*").alias("row")
    )
    return join_null_safe(keyed_docs, contaminated_keys, _ROW_KEY, "left_anti").select(
        "row.*"
    )


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    def match_and_score() -> DataFrame:
        keyed_docs = docs.select(
            "doc_id", text_variant_hash("text").alias("variant"), "text"
        )
        item_windows = materialize(_build_benchmark_windows(benchmark, rule.window))
        widths = sorted(
            row.width for row in item_windows.select("width").distinct().collect()
        ) or [rule.window]
        matches = _find_matching_windows(
            keyed_docs,
            materialize_lookup_table(item_windows.select("key").distinct()),
            widths,
        ).join(item_windows, "key")
        return _score_alignments(matches, rule)

    return materialize_and_clean_up(docs.sparkSession, match_and_score)


def _tokenize(text: Column) -> Column:
    tagged_text = F.regexp_replace(null_to_empty(text), _NAME_PATTERN, "\x01$0\x02")
    return F.regexp_extract_all(
        F.replace(F.lower(tagged_text), F.lit("ß"), F.lit("ss")),
        F.lit(_TOKEN_PATTERN),
        0,
    )


def _slot_type(token: Column) -> Column:
    """Return the token's slot type, or null if it is not a slot."""
    type_by_prefix = F.when(token < "0", _NAME).otherwise(_NUMBER)
    type_by_lexicon = F.when(token.isin(*UNITS), _UNIT).otherwise(_NUMBER)
    return F.when(token < "A", type_by_prefix).when(
        token.isin(*UNITS, *NUMBER_WORDS), type_by_lexicon
    )


def _encode_template(tokens: Column) -> Column:
    """Encode each token as an integer: its slot type if it is a slot, otherwise its hash."""
    return F.transform(
        tokens,
        lambda token: F.coalesce(_slot_type(token).cast("long"), F.xxhash64(token)),
    )


def _slot_values(tokens: Column, start: Column, width: Column) -> Column:
    """Return a window's tokens, with non-slot tokens replaced by null."""
    return F.transform(
        F.slice(tokens, start + 1, width),
        lambda token: F.when(_slot_type(token).isNotNull(), token),
    )


def _build_benchmark_windows(benchmark: DataFrame, max_width: int) -> DataFrame:
    """Return each item's windows that have at least `MIN_WORDS` non-slot tokens.

    Name detection depends on case and punctuation, so lower-cased and punctuation-free copies are tokenized too.
    """
    text = F.col("text")
    unpunctuated = F.regexp_replace(
        text, r"(?:\s|(?<![0-9])\p{P}|\p{P}(?![0-9]))++", " "
    )
    tokenizations = F.array_distinct(
        F.transform(F.array(text, F.lower(text), unpunctuated), _tokenize)
    )
    tokenized = benchmark.select(
        "item_id", F.explode(tokenizations).alias("tokens")
    ).distinct()
    items = tokenized.withColumns(
        {"length": F.size("tokens"), "reading": F.xxhash64("tokens")}
    )
    width = F.least("length", F.lit(max_width))

    def build_window_struct(key: Column, start: Column) -> Column:
        return F.struct(
            key.alias("key"),
            start.alias("item_at"),
            _slot_values(F.col("tokens"), start, width).alias("asked"),
        )

    window_cols = F.inline(
        F.transform(
            map_sliding_windows(_encode_template(F.col("tokens")), width, F.xxhash64),
            build_window_struct,
        )
    )
    item_windows = items.select(
        "item_id", "reading", "length", width.alias("width"), window_cols
    )
    return item_windows.filter(
        F.col("width") - F.size(F.array_compact("asked")) >= MIN_WORDS
    )


def _find_matching_windows(
    docs: DataFrame, keys: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return document windows whose hash is in `keys`. Only matching documents are re-tokenized for slot values.

    A Bloom filter is applied first, so the corpus windows are not shuffled even if `keys` is too large to broadcast.
    """
    templates = docs.select(
        *_ROW_KEY, _encode_template(_tokenize(F.col("text"))).alias("template")
    )
    hits = apply_bloom_filter(
        explode_window_hashes(templates, "template", widths), keys, "key"
    ).join(keys, "key", "left_semi")
    hits = materialize(
        hits.groupBy(*_ROW_KEY).agg(F.collect_set(F.struct("at", "key")).alias("hits"))
    )
    candidate_docs = join_null_safe(
        docs, materialize_lookup_table(hits.select(*_ROW_KEY)), _ROW_KEY, "left_semi"
    )

    def add_slot_values(tokens: Column) -> Column:
        max_width = F.lit(max(widths))
        return F.transform(
            "hits",
            lambda hit: hit.withField(
                "given", _slot_values(tokens, hit["at"], max_width)
            ),
        )

    return join_null_safe(candidate_docs, hits, _ROW_KEY).select(
        *_ROW_KEY, F.inline(let(_tokenize(F.col("text")), add_slot_values))
    )


def _score_alignments(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Group matches into alignments by offset, and score the token coverage of those with consistent slots."""
    pair_cols = [*_ROW_KEY, "item_id", "reading", "length"]

    def build_token_struct(item_value: Column, index: Column) -> Column:
        position = F.col("item_at") + index
        return F.struct(
            position.alias("place"),
            item_value.alias("asked"),
            F.get("given", index).alias("given"),
        )

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    offset = (F.col("at") - F.col("item_at")).alias("shift")
    tokens = matches.select(
        *pair_cols,
        offset,
        F.explode(F.transform("asked", build_token_struct)).alias("token"),
    )
    alignments = tokens.groupBy(*pair_cols, "shift").agg(
        F.collect_set("token").alias("tokens")
    )
    slots = F.filter("tokens", lambda token: token["asked"].isNotNull())
    item_values = slots["asked"]
    doc_values = slots["given"]
    replacements = F.zip_with(
        item_values, doc_values, lambda old, new: F.concat_ws("=", old, new)
    )
    num_conflicts = count_distinct(replacements) - F.least(
        count_distinct(item_values), count_distinct(doc_values)
    )
    leaks = (
        alignments.filter(
            F.size(slots) - num_conflicts >= rule.min_consistency * F.size(slots)
        )
        .withColumn("changed", item_values != doc_values)
        .select(*pair_cols, "changed", F.explode("tokens.place").alias("place"))
        .groupBy(*pair_cols)
        .agg(
            F.size(F.collect_set("place")).alias("n_tokens"),
            F.some("changed").alias("reparameterised"),
        )
        .withColumn("share", F.col("n_tokens") / F.col("length"))
        .filter(
            (F.col("n_tokens") >= rule.min_tokens) | (F.col("share") >= rule.min_share)
        )
    )
    best_match = F.max(F.struct("share", "n_tokens", "reparameterised")).alias("best")
    return (
        leaks.groupBy(*_ROW_KEY, "item_id")
        .agg(best_match)
        .select(*_ROW_KEY, "item_id", "best.*")
    )
