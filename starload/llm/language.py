"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

If a word is in any language's vocabulary, its cost in each language is its negative log frequency
in that language. An out-of-vocabulary word costs the mean of its known n-grams at the highest order
that has any. The language with the lowest total cost is predicted. Words are lowercased sequences of
Unicode letters and marks.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.batches import (
    SubstringHashes,
    iter_blocks,
    code_points,
    concat_ranges,
    iter_rows,
    iter_text_blocks,
    make_text_udf,
    map_code_points,
)
from starload.llm.expressions import materialize_lookup_table, with_struct_fields
from starload.operators.ordered import top_n_per_group
from starload.sources.scratch import scratch_scope

UNDETERMINED = "und"
# Cost of a feature not seen in a language, equivalent to a frequency of one in ten million.
UNSEEN_COST = 7.0
_WHOLE_WORD_ORDER = 0
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Feature hashes and their per-language costs, for whole words (order 0) and each n-gram order."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def fit_languages(
    labelled_df: DataFrame,
    docs_per_language: int = 1000,
    max_order: int = 5,
    features_per_order: int = 150_000,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null label or no letters.

    Each language is fitted on at most `docs_per_language` full texts, sampled by hashing them into
    that many buckets and taking one per bucket. The model keeps the `features_per_order` most frequent
    words, and as many n-grams of each order, split evenly across languages. This bounds the amount of
    data collected and broadcast.
    """
    valid_df = labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    texts_df = valid_df.select(
        "lang", F.xxhash64("text").alias("draw"), F.col("text").cast("binary")
    )
    with scratch_scope():
        buckets = texts_df.groupBy(
            "lang", F.pmod("draw", F.lit(docs_per_language)).alias("lot")
        )
        keys_df = materialize_lookup_table(buckets.agg(F.min("draw").alias("draw")))
        languages = sorted({row.lang for row in keys_df.select("lang").collect()})
        if not languages:
            return LanguageModel([], {})
        sample_df = (
            texts_df.join(keys_df, ["lang", "draw"], "left_semi")
            .dropDuplicates(["lang", "draw"])
            .drop("draw")
        )
        counts_df = (
            sample_df.mapInArrow(
                partial(_count_features, max_order),
                "lang string, order long, feature long, n long",
            )
            .groupBy("lang", "order", "feature")
            .agg(F.sum("n").alias("n"))
            .withColumn(
                "cost",
                F.log10(
                    F.sum("n").over(Window.partitionBy("lang", "order")) / F.col("n")
                ),
            )
        )
        features_per_language = max(1, features_per_order // len(languages))
        top_features_df = top_n_per_group(
            counts_df,
            ["lang", "order"],
            [F.desc("n"), "feature"],
            features_per_language,
        )
        costs = top_features_df.select(
            "lang", "order", "feature", F.col("cost").cast("float")
        ).toArrow()
    orders = [_WHOLE_WORD_ORDER, *range(max_order, 0, -1)]
    return LanguageModel(
        languages,
        {
            n: _build_cost_table(costs.filter(pc.field("order") == n), languages)
            for n in orders
        },
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Predict the language of the full text, returning a struct of `lang_pred` and `score`.

    The score (0 to 1) is the predicted language's likelihood for an average word, normalized over all
    languages, so text in mixed or unknown languages scores low regardless of its length.
    Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties, such as for an unknown script, resolve to the first language in alphabetical order.
    """
    languages = model.languages
    tables = spark.sparkContext.broadcast(model.tables)
    return make_text_udf(
        lambda texts: _predict(languages, tables.value, texts),
        "lang_pred string, score double",
    )(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `predict_language` fields for `text` on every row, including duplicates."""
    return with_struct_fields(
        docs, predict_language(docs.sparkSession, model, F.col("text"))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score exceeds `min_score`, with their columns unchanged."""
    return docs.filter(
        predict_language(docs.sparkSession, model, F.col("text"))["score"] > min_score
    )


class _PaddedWords:
    """The words in a batch of texts, each padded with a space on both sides."""

    def __init__(self, texts: list[str]):
        symbols = map_code_points(
            code_points(f" {' '.join(texts)} "), _normalize_character, np.uint32
        )
        boundaries = np.flatnonzero(np.diff(symbols != _SPACE))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2] + 2
        self.owners = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), self.starts, "right"
        )
        self._hashes = SubstringHashes(symbols)

    def features(
        self, order: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' feature hashes at `order` and, for each hash, the index of its word in `word_ids`."""
        starts = self.starts[word_ids]
        ends = self.ends[word_ids]
        word_indices = np.arange(len(word_ids))
        if order == 1:
            starts, ends = starts + 1, ends - 1
        if order != _WHOLE_WORD_ORDER:
            counts = np.maximum(ends - starts - order + 1, 0)
            starts = concat_ranges(starts, counts)
            word_indices = np.repeat(word_indices, counts)
            ends = starts + order
        return self._hashes.between(starts, ends).view(np.int64), word_indices


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(iter_rows(batches), lambda row: len(row[1])):
        for language in {label for label, _ in block}:
            words = _PaddedWords(
                [
                    text.decode(errors="replace")
                    for label, text in block
                    if label == language
                ]
            )
            for order in range(max_order + 1):
                hashes, _ = words.features(order, np.arange(len(words.starts)))
                features, counts = np.unique(hashes, return_counts=True)
                key_columns = [
                    pa.repeat(value, len(features)) for value in (language, order)
                ]
                yield pa.record_batch(
                    [*key_columns, features, counts], ["lang", "order", "feature", "n"]
                )


def _build_cost_table(
    table: pa.Table, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    features, row_indices = np.unique(table["feature"].to_numpy(), return_inverse=True)
    costs = np.full((len(features), len(languages)), UNSEEN_COST, np.float32)
    costs[row_indices, pc.index_in(table["lang"], pa.array(languages)).to_numpy()] = (
        table["cost"].to_numpy()
    )
    return features, costs


def _predict(
    languages: list[str], tables: dict, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    if not languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    totals = np.zeros((len(texts), len(languages)))
    word_counts = np.zeros(len(texts))
    for text_indices, chunks in iter_text_blocks(texts):
        words = _PaddedWords(chunks)
        _add_costs(totals, tables, words, text_indices[words.owners])
        word_counts += np.bincount(text_indices[words.owners], minlength=len(texts))
    likelihoods = 10 ** (
        (totals.min(axis=1, keepdims=True) - totals)
        / np.maximum(word_counts, 1)[:, None]
    )
    has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
    predictions = np.array(languages)[totals.argmin(axis=1)]
    return np.where(has_letters, predictions, UNDETERMINED), np.where(
        has_letters, 1 / likelihoods.sum(axis=1), 0.0
    )


def _add_costs(
    totals: np.ndarray, tables: dict, words: _PaddedWords, word_to_text: np.ndarray
) -> None:
    """Add per-language word costs to each text's row in `totals`, scoring each word at the first order with a match."""
    unscored = np.arange(len(words.starts))
    for order, (features, costs) in tables.items():
        if not len(unscored):
            return
        hashes, word_indices = words.features(order, unscored)
        row_indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        row_indices, word_indices = (
            row_indices[row_indices >= 0],
            word_indices[row_indices >= 0],
        )
        match_counts = np.bincount(word_indices, minlength=len(unscored))
        text_indices = word_to_text[unscored[word_indices]]
        weights = 1 / match_counts[word_indices]
        for language_index, language_costs in enumerate(
            costs.take(row_indices, axis=0).T
        ):
            totals[:, language_index] += np.bincount(
                text_indices, language_costs * weights, len(totals)
            )
        unscored = unscored[match_counts == 0]
