"""License template matching with MinHash over sliding windows, using built-in Spark functions.

Templates are grouped into length classes. For each class, texts are split into windows of twice that
length with 50% overlap, so every occurrence is fully contained in some window. Windows keep only
shingles that appear in a template, since no others can contribute to a match. MinHash LSH retrieves
candidate templates, which are then verified by exact shingle containment.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.expressions import (
    create_literal_table,
    indices,
    materialize_lookup_table,
    null_to_empty,
    map_sliding_windows,
    text_variant_hash,
    explode_window_hashes,
)
from starload.llm.license_notices import default_templates
from starload.operators.joins import join_null_safe
from starload.sources.scratch import materialize

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
_WINDOW_KEY = ["doc_id", "variant", "stride", "window"]


def min_lsh_bands(similarity: float, max_miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate of at most `max_miss_rate` at this Jaccard similarity."""
    return math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND)))


def scan_licenses(
    docs: DataFrame,
    templates_df: DataFrame | None = None,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Scan the full `text` for licenses and return the best match per `doc_id` and `license`.

    `templates_df` has the columns `license` and `text`, and defaults to the standard notices of
    well-known licenses. A window matches if it contains at least `min_containment` of a template's
    three-word shingles, ignoring case and punctuation. The band count is chosen so that even the least
    similar matching window is missed with probability at most `max_miss_rate`. A match is dropped if
    a better match for another license overlaps most of it; ties keep both. The output also includes
    `containment` and the zero-based word range from `first_word` to `end_word` (exclusive).

    Null texts, and texts or templates shorter than three words, never match. Duplicate rows count
    once. Other columns are ignored.
    """
    if templates_df is None:
        templates_df = create_literal_table(
            docs.sparkSession, default_templates(), "license string, text string"
        )
    prepared_df = materialize(_prepare_templates(templates_df))
    # Worst-case Jaccard similarity: a full window that contains only the required minimum of the template.
    template_size = F.size("wanted")
    similarity = (
        min_containment
        * template_size
        / (2 * F.col("stride") + (1 - min_containment) * template_size)
    )
    length_classes = prepared_df.groupBy("stride").agg(F.min(similarity)).collect()
    bands = {
        stride: min_lsh_bands(min_similarity, max_miss_rate)
        for stride, min_similarity in length_classes
    }

    windows_df = _find_candidate_windows(docs, prepared_df, min_containment)
    index_df = materialize_lookup_table(
        prepared_df.select(
            "template", F.explode(_band_keys("wanted", bands)).alias("band")
        )
    )
    hits_df = windows_df.select(
        *_WINDOW_KEY, F.explode(_band_keys("shingles", bands)).alias("band")
    ).join(index_df, "band")
    candidates_df = (
        hits_df.drop("band").distinct().join(prepared_df.drop("stride"), "template")
    )
    positions = F.filter(
        "found", lambda hit: F.array_contains("wanted", hit["shingle"])
    )["place"]
    verified_df = (
        join_null_safe(candidates_df, windows_df, _WINDOW_KEY)
        .withColumn("shared", F.size(F.array_intersect("wanted", "shingles")))
        .withColumn("containment", F.col("shared") / template_size)
        .filter(F.col("containment") >= min_containment)
        .withColumns(
            {
                "first_word": F.array_min(positions),
                "end_word": F.array_max(positions) + SHINGLE_WORDS,
            }
        )
    )
    return _select_best_matches(verified_df)


def _hash_words(text_col: str) -> Column:
    """Return the hashes of the text's words, in order."""
    words = F.regexp_extract_all(
        F.lower(null_to_empty(text_col)), F.lit(r"\p{javaLetterOrDigit}+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _prepare_templates(templates_df: DataFrame) -> DataFrame:
    """Compute each template's distinct shingles (`wanted`) and length class (`stride`).

    The stride is the total shingle count rounded up to a power of two.
    """
    shingles = map_sliding_windows(_hash_words("text"), SHINGLE_WORDS, F.xxhash64)
    shingled_df = (
        templates_df.select("license", shingles.alias("all"))
        .distinct()
        .filter(F.size("all") > 0)
    )
    return shingled_df.select(
        F.xxhash64("license", "all").alias("template"),
        "license",
        F.array_distinct("all").alias("wanted"),
        F.pow(2, F.ceil(F.log2(F.size("all")))).cast("int").alias("stride"),
    )


def _find_candidate_windows(
    docs: DataFrame, prepared_df: DataFrame, min_containment: float
) -> DataFrame:
    """Return the windows with enough template shingles to potentially match a template in their length class."""
    vocabulary_df = (
        prepared_df.select(
            "stride",
            F.size("wanted").alias("size"),
            F.explode("wanted").alias("shingle"),
        )
        .groupBy("stride", "shingle")
        .agg(F.min("size").alias("smallest"))
    )
    words_df = docs.select(
        "doc_id",
        text_variant_hash("text").alias("variant"),
        _hash_words("text").alias("words"),
    )
    shingles_df = explode_window_hashes(
        words_df, "words", [SHINGLE_WORDS]
    ).withColumnsRenamed({"at": "place", "key": "shingle"})
    last_window = F.floor(F.col("place") / F.col("stride"))
    return materialize(
        shingles_df.join(materialize_lookup_table(vocabulary_df), "shingle")
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.collect_set(F.struct("place", "shingle")).alias("found"),
            F.min("smallest").alias("smallest"),
        )
        .withColumn("shingles", F.array_distinct("found.shingle"))
        .filter(F.size("shingles") / F.col("smallest") >= min_containment)
    )


def _band_keys(shingles_col: str, bands: Mapping[int, int]) -> Column:
    """Return one LSH key per band of the row's length class, hashed from that band's MinHash values."""
    num_bands = F.coalesce(
        *(F.when(F.col("stride") == stride, count) for stride, count in bands.items()),
        F.lit(0)
    )

    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                shingles_col,
                lambda shingle: F.xxhash64(shingle, band * ROWS_PER_BAND + row),
            )
        )

    rows = range(ROWS_PER_BAND)
    return F.transform(
        indices(num_bands),
        lambda band: F.xxhash64("stride", *(min_hash(band, row) for row in rows)),
    )


def _select_best_matches(verified_df: DataFrame) -> DataFrame:
    """Return the best match per document and license.

    Only each template's best window is considered, and it is dropped if a better match for another
    license overlaps most of it.
    """

    def rank_key(match: Column) -> Column:
        return F.struct(match["containment"], match["shared"])

    def supersedes(other: Column, match: Column) -> Column:
        overlap = F.least(other["end_word"], match["end_word"]) - F.greatest(
            other["first_word"], match["first_word"]
        )
        covers_majority = 2 * overlap > match["end_word"] - match["first_word"]
        return (
            ~other["license"].eqNullSafe(match["license"])
            & covers_majority
            & (rank_key(other) > rank_key(match))
        )

    match = F.struct("containment", "shared", "first_word", "end_word", "license")
    by_template_df = verified_df.groupBy("doc_id", "variant", "template").agg(
        F.max(match).alias("match")
    )
    by_text_df = by_template_df.groupBy("doc_id", "variant").agg(
        F.collect_list("match").alias("matches")
    )
    retained = F.filter(
        "matches",
        lambda candidate: ~F.exists(
            "matches", lambda other: supersedes(other, candidate)
        ),
    )
    best_df = (
        by_text_df.select("doc_id", F.inline(retained))
        .groupBy("doc_id", "license")
        .agg(F.max(match).alias("match"))
    )
    return best_df.select(
        "doc_id", "license", "match.containment", "match.first_word", "match.end_word"
    )
