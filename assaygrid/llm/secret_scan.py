"""Detect credentials and classify them as live or example values by corpus-wide ownership.

An example key from documentation appears in many repositories across many owners. A leaked key
is confined to its owner, however often that owner repeats it. Only built-in Spark functions are
used. Candidates are shuffled and stored as hashes and positions, never as plaintext.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from assaygrid.llm.corpus import pack_rows
from assaygrid.operators.joins import join_lookup
from assaygrid.workspace import checkpoint


@dataclass(frozen=True)
class _SecretPattern:
    """A regex for a ``value`` of at least ``min_length`` characters after the ``lead`` prefix."""

    name: str
    value: str
    lead: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


# Matches of these patterns are always reported.
_BASE_PATTERNS = (
    _SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?""",
        min_length=6,
    ),
    _SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    _SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Lower-confidence patterns, reported only if the matched value is specific to a few owners.
_EXTRA_PATTERNS = (
    _SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
    _SecretPattern("bearer", r"[\w.~+/-]{20,}=*", lead="Bearer "),
    _SecretPattern("url", r"[^\s/@]{6,}+(?=@)", lead=r"://[^\s/:@]++:"),
)

_SECRET_PATTERNS = (*_BASE_PATTERNS, *_EXTRA_PATTERNS)

# Composite key that distinguishes rows even when ids are null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a value as an example.

    By default, each document is treated as a repository owned by its source. All null owners count
    as one owner, and an owner's null repositories count as one repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per span: ``kind``, ``start``, ``end``, ``value_hash`` and ownership counts.

    Spans cover only the value, as zero-based code point offsets with an exclusive end. The full
    match, including any prefix such as ``token=``, begins at ``match_start``. Matches of the same
    kind are leftmost and non-overlapping. ``n_owners`` and ``n_repositories`` count the distinct
    owners and repositories with the value across all of ``docs``. A span is ``live`` unless both
    counts reach the example thresholds.
    """
    candidates = checkpoint(_find_candidates(docs, ownership))
    # Both stages pre-aggregate before the shuffle, so a very common value causes no skew.
    owner_counts = (
        candidates.groupBy("value_hash", "owner")
        .agg(count_distinct(struct("repository")).alias("repositories"))
        .groupBy("value_hash")
        .agg(
            count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")
        )
    )
    is_live = (col("n_owners") < ownership.example_owners) | (
        col("n_repositories") < ownership.example_repositories
    )
    spans = candidates.drop("owner", "repository").distinct()
    classified = join_lookup(spans, owner_counts, ["value_hash"]).withColumn(
        "live", is_live
    )
    return classified.filter(col("live") | (col("kind_no") < len(_BASE_PATTERNS)))


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` of each row of ``docs``, sorted by start, then kind.

    Each span has ``start``, ``kind``, ``end``, ``live``, ``match_start``, and a ``base`` flag for
    base patterns. Null or empty texts have no spans. Duplicate rows get the same spans and do not
    inflate ownership counts. Null ids are scanned like any other row; other columns are ignored.
    """
    keys = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    joined = join_lookup(
        keys, _collect_spans_per_row(find_secrets(docs, ownership)), _ROW_KEY, "left"
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each suspected live secret with ``mask``, preserving all rows and columns.

    Overlapping spans are merged into one mask, and example values are not redacted. ``n_chars``,
    if present, is recomputed for modified texts. Texts without a live secret, including null
    texts, are unchanged.
    """
    live_spans = _collect_spans_per_row(find_secrets(docs, ownership).filter("live"))
    keyed = pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    joined = join_lookup(keyed, live_spans, _ROW_KEY, "left")
    masked = joined.withColumn(
        "masked", _mask_spans(col("row.text"), col("spans"), mask)
    )
    updates = {"text": col("masked"), "n_chars": length("masked")}
    row = col("row")
    for name in updates.keys() & set(docs.columns):
        row = row.withField(name, coalesce(updates[name], col("row")[name]))
    return masked.select(row.alias("row")).select("row.*")


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return all matches, with offsets computed from a running sum of match and gap lengths."""
    text = col("text")
    by_kind = array(
        *(
            when(text.rlike(kind.pattern), _extract_matches(text, kind))
            for kind in _SECRET_PATTERNS
        )
    )
    ownership_cols = (
        col(ownership.owner).alias("owner"),
        col(ownership.repository).alias("repository"),
    )
    matches = (
        docs.select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            *ownership_cols,
            by_kind.alias("found"),
        )
        .select(
            *_ROW_KEY, "owner", "repository", inline(flatten(array_compact("found")))
        )
        .repartition(*_ROW_KEY)
        .distinct()
    )
    window = Window.partitionBy(*_ROW_KEY, "owner", "repository", "kind_no").orderBy(
        "match_no"
    )
    end = F.sum("advance").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols = {
        "start": end - col("length"),
        "end": end,
        "match_start": end - col("extent"),
    }
    with_offsets = matches.withColumns(offset_cols).filter("long_enough")
    return with_offsets.drop("match_no", "advance", "extent", "length", "long_enough")


def _extract_matches(text: Column, kind: _SecretPattern) -> Column:
    pattern = lit(kind.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )
    return transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part, index: struct(
            lit(_SECRET_PATTERNS.index(kind)).alias("kind_no"),
            lit(kind.name).alias("kind"),
            index.alias("match_no"),
            (length(part.gap) + length(part.whole)).alias("advance"),
            length(part.whole).alias("extent"),
            length(part.value).alias("length"),
            (length(part.value) >= kind.min_length).alias("long_enough"),
            unhex(sha2(part.value, 256)).alias("value_hash"),
        ),
    )


def _collect_spans_per_row(spans: DataFrame) -> DataFrame:
    is_base = (col("kind_no") < len(_BASE_PATTERNS)).alias("base")
    span = struct("start", "kind_no", "kind", "end", "live", is_base, "match_start")
    return spans.groupBy(*_ROW_KEY).agg(sort_array(collect_list(span)).alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Return the text with its spans masked, or null if ``spans`` is null."""
    # With starts and ends sorted independently, unmasked text lies between an end and the next
    # start. Overlapping spans produce negative-length gaps, which are filtered out.
    gaps = arrays_zip(
        array_prepend(sort_array(spans.end), 0).alias("start"),
        array_append(spans.start, octet_length(text)).alias("end"),
    )

    def apply_mask(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = substr(utf32_text, 4 * gap.start + 1, 4 * (gap.end - gap.start))
            # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return array_join(
            transform(F.filter(gaps, lambda g: g.start <= g.end), decode_gap), mask
        )

    # Fixed-width UTF-32 is sliced without a scan, so long texts with many spans stay cheap.
    return when(
        spans.isNotNull(), transform(array(encode(text, "UTF-32")), apply_mask)[0]
    )
