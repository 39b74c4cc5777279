"""Literal, case-insensitive search: a single search as a filter, or many searches as a join.

Evaluating every search against every row would be a cross join. Instead, each distinct term is
indexed by its rarest character n-gram and tested only against the distinct texts that contain that
n-gram. Each search is then keyed by its rarest term, estimated from the n-gram frequencies, and
verified using term ids alone.

A text's term list is larger than the text itself and grows with the number of searches. Rows are
therefore co-partitioned with the term lists of the column with the most text, so that those lists
are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from assaygrid.functions.text import (
    contains_all_terms,
    contains_text,
    fold_case,
    char_ngrams,
    search_terms,
)
from assaygrid.operators.joins import join_lookup, copartition, plan_join
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.session import MAX_DIRECT_SEARCHES
from assaygrid.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# Each term is split into n-grams of the largest size that does not exceed its length.
_NGRAM_SIZES = (12, 7, 4, 2, 1)


def filter_by_substring(df: DataFrame, column: str, search: str) -> DataFrame:
    """Return the rows whose ``column`` contains the search text."""
    return df.filter(contains_text(col(column), lit(search)))


def filter_by_all_terms(
    df: DataFrame, columns: Sequence[str], search: str
) -> DataFrame:
    """Return the rows where each search word or quoted phrase occurs in one of ``columns``."""
    return df.filter(
        contains_all_terms(
            _normalize_search_columns(columns), search_terms(lit(search))
        )
    )


def find_matches(
    df: DataFrame,
    columns: Sequence[str],
    searches_df: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every search whose terms all occur in the row's ``columns``.

    ``searches_df`` has distinct rows with an array of lower-cased ``terms``. The result has the
    columns of both sides. ``df`` may be read several times.

    A search applies only to rows with the same values in the ``within`` columns, and adds no cost
    for other rows. Groups with few searches are matched directly, which is cheaper than indexing.
    """
    if not within:
        return _match_with_ngram_index(df, columns, searches_df, within)
    needs_index = col("count") > MAX_DIRECT_SEARCHES.of(df.sparkSession)
    hot_keys_df, hot_keys_size = checkpoint_with_size(
        searches_df.groupBy(*within).count().filter(needs_index).drop("count")
    )
    is_match = contains_all_terms(col("_texts"), col("terms"))
    direct_searches_df = (
        join_lookup(searches_df, hot_keys_df, within, "anti")
        if hot_keys_size
        else searches_df
    )
    candidates_df = join_lookup(
        df.withColumn("_texts", _normalize_search_columns(columns)),
        direct_searches_df,
        within,
    )
    matches_df = candidates_df.filter(is_match).drop("_texts")
    if not hot_keys_size:
        return matches_df
    df, searches_df = (
        join_lookup(side, hot_keys_df, within, "semi") for side in (df, searches_df)
    )
    return matches_df.unionByName(
        _match_with_ngram_index(df, columns, searches_df, within)
    )


def _normalize_search_columns(columns: Sequence[str]) -> Column:
    return array(*(fold_case(col(column).cast("string")) for column in columns))


def _match_with_ngram_index(
    df: DataFrame, columns: Sequence[str], searches_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    # The empty term matches every text, so it serves as the key for searches with no terms.
    exploded_term = explode(array_union("terms", lit([""])))
    search_terms_df = checkpoint(searches_df.withColumn("_term", exploded_term))
    texts_df, (largest_idx, *other_indices) = _get_distinct_texts(df, columns, within)
    terms_df = search_terms_df.select(*within, "_term").distinct()
    index_df, index_size = checkpoint_with_size(
        _build_term_index(texts_df, terms_df, within)
    )
    keyed_searches_df = _select_rarest(
        search_terms_df, index_df, [*within, "_term"]
    ).drop("_cells")

    join_key = [*within, "_text"]
    text = _normalize_search_columns(columns)[largest_idx]
    column_texts_df = texts_df.filter(col("_column") == largest_idx).select(
        *join_key, "_cells"
    )
    tagged_df, column_texts_df = copartition(
        df.withColumn("_text", text), column_texts_df, join_key, "_cells"
    )
    candidates_df = _find_candidate_terms(
        column_texts_df, index_df, index_size, within
    ).hint("merge")
    # Lower-casing the text again is cheaper than shuffling it alongside the original.
    tagged_df = _add_matched_terms(
        tagged_df.withColumns({"_text": text, "_held": array()}).join(
            candidates_df, "_hash"
        )
    )
    for idx in other_indices:
        column_texts_df = repartition_for_fan_out(
            texts_df.filter(col("_column") == idx), "_hash"
        )
        candidates_df, size = checkpoint_with_size(
            _find_candidate_terms(column_texts_df, index_df, index_size, within)
        )
        text = _normalize_search_columns(columns)[idx]
        text_cols = {"_text": text, "_hash": xxhash64(*within, text)}
        plan = plan_join(df.withColumns(text_cols), ["_hash"], size)
        tagged_df = _add_matched_terms(
            plan.join(tagged_df.withColumns(text_cols), candidates_df)
        )
    return _join_searches(tagged_df, keyed_searches_df, [*within, "_term"])


def _join_searches(
    tagged_df: DataFrame, searches_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Join each search to the rows that contain its ``_term``, then check any remaining terms."""
    other_term_ids = transform(
        array_except("terms", array("_term")), lambda term: xxhash64(term)
    )
    searches_df = searches_df.withColumns(
        {"_term": xxhash64("_term"), "_needed": other_term_ids}
    )
    num_required = F.size("_needed")
    searches_df, metrics = checkpoint_with_metrics(
        searches_df, most=F.max(num_required)
    )
    exploded_df = tagged_df.withColumn("_term", explode("_held"))
    if not metrics["most"]:
        return join_lookup(
            exploded_df.drop("_held"), searches_df.drop("_needed"), join_key
        ).drop("_term")
    has_all_terms = (num_required == 0) | (
        F.size(array_intersect("_held", "_needed")) == num_required
    )
    return (
        join_lookup(exploded_df, searches_df, join_key)
        .filter(has_all_terms)
        .drop("_term", "_held", "_needed")
    )


def _get_distinct_texts(
    df: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return each distinct ``_text`` per ``_column``, with its ``_hash`` and count (``_cells``).

    Also return the column indices, sorted by total size of distinct text, largest first.
    """
    key = [*within, "_text"]
    indices = range(len(columns))
    unpivoted_df = df.select(
        *within,
        posexplode(_normalize_search_columns(columns)).alias("_column", "_text"),
    )
    texts_df = unpivoted_df.groupBy(*key, "_column").agg(count("*").alias("_cells"))
    lengths = (
        F.sum(when(col("_column") == idx, octet_length("_text"))) for idx in indices
    )
    texts_df, sizes = checkpoint_with_metrics(
        repartition_for_fan_out(texts_df, *key).withColumn("_hash", xxhash64(*key)),
        **{f"size_{idx}": length for idx, length in enumerate(lengths)},
    )
    return texts_df, sorted(
        indices, key=lambda idx: sizes[f"size_{idx}"] or 0, reverse=True
    )


def _explode_ngrams(df: DataFrame, ngrams: Column) -> DataFrame:
    """Explode ``ngrams`` into a hashed ``_gram`` column.

    Hashing keeps the index small, and a collision only adds an extra candidate term.
    """
    return df.withColumn("_gram", explode(ngrams)).withColumn(
        "_gram", xxhash64("_gram")
    )


def _build_postings(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``_gram`` of each ``_text``, including the empty n-gram."""
    ngrams_by_size = (
        array_distinct(char_ngrams(col("_text"), n)) for n in _NGRAM_SIZES
    )
    return _explode_ngrams(texts_df, concat(lit([""]), *ngrams_by_size))


def _build_term_index(
    texts_df: DataFrame, terms_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return each ``_term`` with its rarest ``_gram`` and that n-gram's frequency (``_cells``)."""
    join_key = [*within, "_gram"]
    term = col("_term")
    ngrams_by_size = (
        when(F.length(term) >= n, char_ngrams(term, n)) for n in _NGRAM_SIZES
    )
    term_ngrams_df = _explode_ngrams(terms_df, coalesce(*ngrams_by_size, lit([""])))
    postings_df = join_lookup(
        _build_postings(texts_df).drop("_text"),
        term_ngrams_df.select(*join_key).distinct(),
        join_key,
        "semi",
    )
    return _select_rarest(term_ngrams_df, postings_df, join_key)


def _find_candidate_terms(
    texts_df: DataFrame, index_df: DataFrame, index_size: int, within: Sequence[str]
) -> DataFrame:
    """Collect the candidate terms for each text ``_hash`` into ``_tried``.

    No shuffle is needed if the texts are partitioned by that hash and the index can be broadcast.
    """
    postings_df = _build_postings(texts_df)
    candidate_terms = collect_set("_term").alias("_tried")
    plan = plan_join(postings_df, [*within, "_gram"], index_size, nullable=within)
    if plan.broadcast:
        matches_df = plan.join(postings_df, index_df).filter(
            col("_text").contains(col("_term"))
        )
        return matches_df.groupBy("_hash").agg(candidate_terms)
    # Drop the text before the shuffle, or it would be copied for every n-gram. Checkpoint the
    # result so that later hot key detection does not shuffle the postings again.
    return checkpoint(
        plan.join(postings_df.drop("_text"), index_df)
        .groupBy("_hash")
        .agg(candidate_terms)
    )


def _add_matched_terms(df: DataFrame) -> DataFrame:
    """Add to ``_held`` the ids of the candidate terms in ``_tried`` that ``_text`` contains.

    Candidates were joined on the text's hash, so checking the text itself removes false positives
    from hash collisions.
    """
    matched_terms = F.filter("_tried", lambda term: col("_text").contains(term))
    term_ids = array_union(
        "_held", transform(matched_terms, lambda term: xxhash64(term))
    )
    # Sort the ids: later joins may salt rows by content, which must be stable across task retries.
    return df.withColumn("_held", sort_array(term_ids)).drop("_text", "_hash", "_tried")


def _select_rarest(
    candidates_df: DataFrame, occurrences_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Among rows that differ only in ``join_key[-1]``, keep the one with the fewest ``_cells``."""
    frequencies_df = occurrences_df.groupBy(*join_key).agg(
        F.sum("_cells").alias("_cells")
    )
    frequency = coalesce("_cells", lit(0))
    rarest = min_by(join_key[-1], struct(frequency, join_key[-1]))
    return (
        join_lookup(candidates_df, frequencies_df, join_key, "left")
        .groupBy(*candidates_df.drop(join_key[-1]).columns)
        .agg(rarest.alias(join_key[-1]), F.min(frequency).alias("_cells"))
    )
