"""Language identification by rank-order profiles of letter n-grams (Cavnar and Trenkle, 1994)."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    struct,
)

from trackframe.llm.frames import (
    with_kernel_columns,
    column,
    unique_column_name,
    sanitize_text,
)
from trackframe.llm.kernels.grams import (
    MAX_OWNERS,
    ProfileMatcher,
    count_by_label,
    decode_ngram,
)

UNDETERMINED = "und"

PROFILE_SIZE = 1000
DOCUMENT_SIZE = 300


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` top n-grams per language, in descending order of frequency."""

    grams: dict[str, list[str]]
    size: int


def learn_profiles(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    size: int = PROFILE_SIZE,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each language from labelled texts.

    Counts are pre-aggregated in each task before the shuffle. Frequency ties are broken by shorter n-gram, then lower
    value. Rows with no label or no letters are ignored, and duplicate rows are counted each time. Raises
    ValueError for more than 512 languages.
    """
    labelled = docs.select(
        sanitize_text(text_col).alias("text"),
        column(label_col).cast("string").alias("label"),
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_by_label, "label string, gram long, count long"
    )
    total_counts = partial_counts.groupBy("label", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(desc("count"), "gram"))
    top_ngrams = total_counts.withColumn("rank", rank).filter(col("rank") <= size)
    profiles = top_ngrams.groupBy("label").agg(
        array_sort(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles.orderBy("label").take(MAX_OWNERS + 1)
    if len(profile_rows) > MAX_OWNERS:
        raise ValueError(f"there are more than {MAX_OWNERS} languages")
    return LanguageProfiles(
        {
            label: [decode_ngram(ngram) for ngram in ngrams]
            for label, ngrams in profile_rows
        },
        size,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    document_size: int = DOCUMENT_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the language with the smallest out-of-place distance to the full text, and its ``score``.

    The distance is the sum of rank differences between the text's ``document_size`` most frequent n-grams and the
    profile. The penalty for a missing n-gram is the profile size. The score is 1 at distance 0, and 0 if all are missing.

    Ties resolve to the first profile. Null texts and texts with no letters get ``und`` with score 0, as do all texts
    if ``profiles`` is empty. Very long texts are counted in parts. Rows are processed independently without a shuffle,
    so duplicate rows get the same result and empty input produces empty output.
    """
    return _with_language(docs, profiles, text_col, document_size, "lang_pred", "score")


def filter_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.05,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows scoring at least ``min_score`` in a ``wanted`` language (default: any in ``profiles``).

    Matching rows are returned unchanged. The default threshold drops texts with no letters and texts that share almost
    no n-grams with any profile, such as those in another script. If ``profiles`` is empty, only texts with no letters
    are dropped.
    """
    if not profiles.grams:
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    label_col = unique_column_name(docs, "label")
    score_col = unique_column_name(docs, "score")
    predictions = _with_language(
        docs, profiles, text_col, DOCUMENT_SIZE, label_col, score_col
    )
    condition = col(label_col).isin(
        list(profiles.grams if wanted is None else wanted)
    ) & (col(score_col) >= min_score)
    return predictions.filter(condition).drop(label_col, score_col)


def _with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str,
    document_size: int,
    label_col: str,
    score_col: str,
) -> DataFrame:
    if not profiles.grams:
        return docs.withColumns({label_col: lit(UNDETERMINED), score_col: lit(0.0)})
    matcher = ProfileMatcher(profiles.grams, profiles.size, document_size)
    predictions = with_kernel_columns(
        docs,
        sanitize_text(text_col),
        matcher,
        f"{label_col} string, {score_col} double",
    )
    return predictions.withColumn(label_col, coalesce(label_col, lit(UNDETERMINED)))
