"""PII detection and redaction with weak supervision, using built-in Spark functions.

Regexes generate candidate spans, and checksum, regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's accuracy from their agreement across the corpus.
The resulting soft labels train a classifier, which also uses span features that no labeler sees.
Once fitted, detection and redaction are row-level expressions and need no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.expressions import (
    find_span_gaps,
    indices,
    let,
    null_to_empty,
    array_prefix_scan,
)
from starload.llm.personal_kinds import NUM_BASE_KINDS, KINDS, PiiKind
from starload.llm.weak_labels import (
    estimate_accuracies,
    fit_logistic,
    compute_soft_labels,
)
from starload.sources.literal import literal_array

LABELERS = ("check", "shape", "gazetteer", "context")
SPAN_FEATURES = ("long", "after_colon", "opens_line")
CONTEXT_CHARS = 48
_LONG_SPAN_CHARS = 12
# Prior log-odds for a span with no evidence from the labelers or the corpus.
_PRIOR_BIAS = -0.5
_BORDER, _STAND_IN = "\x00", "\x01"


@dataclass(frozen=True)
class SpanClassifier:
    """Model parameters per entry in `KINDS`: labeler `accuracies`, and `weights` for the bias, votes and `SPAN_FEATURES`."""

    accuracies: list[list[float]]
    weights: list[list[float]]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans in `text`. Empty input gives every labeler the same weight.

    Only the count of each distinct feature vector is collected to the driver: at most 648 rows per kind.
    """
    feature_counts = (
        docs.select(F.inline(_candidates(F.col("text"))))
        .groupBy("rank", "features")
        .count()
        .collect()
    )
    accuracies, weights = [], []
    for rank in range(len(KINDS)):
        rows = sorted(
            [*features, count]
            for kind_rank, features, count in feature_counts
            if kind_rank == rank
        )
        matrix = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(SPAN_FEATURES) + 2
        )
        features, votes, counts = (
            matrix[:, :-1],
            matrix[:, 1 : 1 + len(LABELERS)],
            matrix[:, -1],
        )
        accuracy = estimate_accuracies(votes, counts)
        prior = np.concatenate(
            [
                [_PRIOR_BIAS],
                np.log(accuracy / (1 - accuracy)),
                np.zeros(len(SPAN_FEATURES)),
            ]
        )
        accuracies.append(accuracy.tolist())
        weights.append(
            fit_logistic(
                features, compute_soft_labels(votes, accuracy), counts, prior
            ).tolist()
        )
    return SpanClassifier(accuracies, weights)


def find_pii(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Add or replace a `spans` column with the result of `detect_pii_spans` on the full `text`."""
    return docs.withColumn("spans", detect_pii_spans(F.col("text"), model))


def redact_pii(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Adjacent or overlapping spans are merged and use the first span's placeholder. No rows are
    dropped, and null texts and texts without PII are left unchanged.
    """

    def replace_spans(spans: Column, characters: Column) -> Column:
        placeholders = F.transform(
            spans,
            lambda span: F.struct(
                span["start"], F.upper(F.format_string("[%s]", span["kind"]))
            ),
        )
        merged_placeholders = let(
            array_prefix_scan(spans["end"], F.greatest),
            lambda ends: F.filter(
                placeholders,
                lambda span, i: F.coalesce(F.get(ends, i - 1), F.lit(-1))
                < span["start"],
            ),
        )

        def extract_gap(gap: Column) -> Column:
            gap_chars = F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"])
            return F.struct(gap["start"], F.array_join(gap_chars, ""))

        parts = F.concat(
            merged_placeholders,
            F.transform(find_span_gaps(spans, F.size(characters)), extract_gap),
        )
        return F.array_join(F.sort_array(parts)["col2"], "")

    def redact_text(spans: Column) -> Column:
        redacted = let(
            F.split("text", ""), lambda characters: replace_spans(spans, characters)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(detect_pii_spans(F.col("text"), model), redact_text)
    )


def detect_pii_spans(text: Column, model: SpanClassifier) -> Column:
    """Return an array of PII spans sorted by `start`, then by `KINDS` order. Null text gives an empty array.

    Each span has a `kind`, `start` and `end` in code points (end exclusive), the classifier's
    `probability`, and `certain`: whether it passed a base kind's validation check. Certain spans are
    always returned. Others need a probability above 0.5 and must not be contained in an earlier span.
    """
    weights = literal_array(model.weights, "array<double>")

    def score(candidate: Column) -> Column:
        terms = F.zip_with(
            candidate["features"],
            weights[candidate["rank"]],
            lambda value, weight: value * weight,
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return candidate.withField(
            "probability", 1 / (1 + F.exp(-log_odds))
        ).dropFields("rank", "features")

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return span["certain"] | (span["end"] > F.coalesce(prev_max_end, F.lit(0)))

        max_ends = array_prefix_scan(spans["end"], F.greatest)
        return let(
            max_ends,
            lambda ends: F.filter(
                spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
            ),
        )

    scored = F.transform(F.sort_array(_candidates(text)), score)
    return let(
        F.filter(scored, lambda span: span["certain"] | (span["probability"] > 0.5)),
        drop_nested_spans,
    )


def _candidates(text: Column) -> Column:
    """Return all candidate spans with their `features` and `rank` (the index of their kind in `KINDS`)."""

    def match_all_kinds(clean_text: Column) -> Column:
        span_arrays = []
        for prefilter in dict.fromkeys(kind.sign for kind in KINDS):
            matches = F.concat(
                *(
                    _find_candidate_spans(clean_text, rank, kind)
                    for rank, kind in enumerate(KINDS)
                    if kind.sign == prefilter
                )
            )
            span_arrays.append(
                F.when(clean_text.rlike(prefilter), matches).otherwise(F.array())
                if prefilter
                else matches
            )
        return F.concat(*span_arrays)

    return let(
        F.replace(null_to_empty(text), F.lit(_BORDER), F.lit(_STAND_IN)),
        match_all_kinds,
    )


def _find_candidate_spans(text: Column, rank: int, kind: PiiKind) -> Column:
    """Return the candidate spans for one PII kind.

    The text is split at match boundaries, so every second part is a match. Cumulative part lengths
    give the offsets.
    """

    def build_candidate(parts: Column, ends: Column, i: Column) -> Column:
        value = parts[i + 1]
        context = F.right(parts[i], F.lit(CONTEXT_CHARS))
        is_certain = kind.check(value) if rank < NUM_BASE_KINDS else F.lit(False)
        check_vote = (
            F.when(kind.check(value), 1).otherwise(-1) if kind.check else F.lit(0)
        )
        votes = (
            check_vote,
            kind.shape.vote(value),
            kind.gazetteer.vote(value),
            kind.context.vote(context),
        )
        span_features = (
            F.length(value) > _LONG_SPAN_CHARS,
            context.rlike(r"[:=]\W*\z"),
            context.rlike(r"(?:^|\n)\z"),
        )
        return F.struct(
            ends[i].alias("start"),
            F.lit(rank).alias("rank"),
            ends[i + 1].alias("end"),
            F.lit(kind.name).alias("kind"),
            is_certain.alias("certain"),
            F.array(
                F.lit(1), *votes, *(feature.cast("int") for feature in span_features)
            ).alias("features"),
        )

    def parts_to_candidates(parts: Column) -> Column:
        return let(
            array_prefix_scan(
                F.transform(parts, lambda part: F.length(part)),
                lambda left, right: left + right,
            ),
            lambda ends: F.transform(
                indices(F.shiftright(F.size(parts), 1)),
                lambda n: build_candidate(parts, ends, 2 * n),
            ),
        )

    return let(
        F.split(F.regexp_replace(text, kind.pattern, f"{_BORDER}$0{_BORDER}"), _BORDER),
        parts_to_candidates,
    )
