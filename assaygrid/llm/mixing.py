"""Temperature sampling: reweight sources and sample a training mixture with those weights.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 preserves the corpus proportions, and 0 gives uniform weights. Each source fills its share of the
token budget from shuffled blocks of its documents, starting a new permutation (an *epoch*) only
after all blocks have been used.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from assaygrid.llm.corpus import WORD_PATTERN, deduplicate_by_id, pack_rows
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ordering import add_running_totals
from assaygrid.workspace import checkpoint

_BISECTION_STEPS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a training mixture.

    ``budget`` is the mixture size as a multiple of the corpus token count. ``entropy`` is the
    minimum entropy of the weights, as a fraction of the entropy of uniform weights; the exponent is
    lowered only as far as needed to reach it. ``max_epochs`` caps the passes over any source and
    takes precedence over ``entropy``. ``tokens`` names a token count column; if unset, word counts
    are used.
    """

    budget: float = 0.8
    entropy: float = 0.99
    max_epochs: float = 2.0
    block_tokens: int = 2**18
    seed: int = 0
    tokens: str | None = None

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "The budget must lie in (0, max_epochs], and the entropy in [0, 1]"
            )
        if self.block_tokens < 1:
            raise ValueError("A block holds at least one token")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Return the exponent, given ``source_counts[i]`` sources with ``sizes[i]`` tokens each."""
        shares = sizes / (sizes @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def is_below_min_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy < self.entropy * np.log(source_counts.sum())

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget * (compute_weights(exponent) / shares).max()
                <= self.max_epochs
            )

        return max(
            _find_min_exponent(is_below_min_entropy),
            _find_min_exponent(is_within_max_epochs),
        )


def build_mixture_schedule(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the sampling schedule, with one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``n_tokens``, the zero-based ``epoch``, the source's
    ``weight``, the ``exponent``, and a ``position`` from 0 to 1 for interleaving the sources. Each
    source meets its budget to within half the length of its longest document, and its documents'
    sample counts differ by at most one. The result depends on the ids and seed, not on
    partitioning.

    A null source is treated as a regular source. Documents with no tokens or a null id are never
    sampled, rows are deduplicated by id, and an empty input returns no rows.
    """
    return _build_schedule(deduplicate_by_id(docs, "doc_id"), config)


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return full rows of ``docs``, each as often as :func:`build_mixture_schedule` samples it."""
    docs = deduplicate_by_id(docs, "doc_id")
    sample_counts = (
        _build_schedule(docs, config)
        .groupBy("doc_id")
        .agg(count("*").cast("int").alias("n"))
    )
    sampled = join_lookup(
        pack_rows(docs, doc_id=col("doc_id")), sample_counts, ["doc_id"]
    )
    return sampled.select(inline(array_repeat("row", "n")))


def _build_schedule(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    word_count = regexp_count("text", lit(WORD_PATTERN))
    n_tokens = (col(config.tokens) if config.tokens else word_count).cast("long")
    token_counts = docs.select("doc_id", "source", n_tokens.alias("n_tokens"))
    valid_docs = checkpoint(token_counts).filter(
        col("doc_id").isNotNull() & (col("n_tokens") > 0)
    )
    sources = checkpoint(_compute_source_weights(valid_docs, config))

    def seeded_hash(*keys: str) -> Column:
        return xxhash64(lit(config.seed), *keys)

    n_blocks = ceil(col("available") / config.block_tokens).alias("n_blocks")
    doc_blocks = join_lookup(
        valid_docs, sources.select("source", n_blocks), ["source"]
    ).select(
        *valid_docs.columns, pmod(seeded_hash("doc_id"), "n_blocks").alias("block")
    )
    block_sizes = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = sequence(lit(0), ceil(col("budget") / col("available")) - 1)
    candidate_blocks = join_lookup(block_sizes, sources, ["source"]).withColumn(
        "epoch", explode(epochs)
    )
    block_order = ["epoch", seeded_hash("source", "epoch", "block"), "block"]
    selected_blocks = add_running_totals(
        candidate_blocks, ["source"], block_order, ["size"]
    ).filter("size_before < budget")

    block_window = Window.partitionBy("source", "block", "epoch")
    ordered_window = block_window.orderBy(seeded_hash("epoch", "doc_id"), "doc_id")
    midpoint = (
        col("size_before")
        + F.sum("n_tokens").over(ordered_window)
        - col("n_tokens") / 2
    )
    return (
        join_lookup(doc_blocks, selected_blocks, ["source", "block"])
        .withColumn("position", midpoint / col("budget"))
        .filter(col("position") < 1)
        .select(
            "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
        )
    )


def _compute_source_weights(
    token_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each source's ``available`` tokens, ``weight``, token ``budget`` and ``exponent``."""
    sources = token_counts.groupBy("source").agg(F.sum("n_tokens").alias("available"))
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct sizes.
    histogram = sources.groupBy("available").count().toArrow().sort_by("available")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = config.exponent(sizes, counts) if len(sizes) else 1.0
    weight = F.pow("available", exponent) / float(sizes**exponent @ counts)
    budget = weight * (config.budget * float(sizes @ counts))
    return sources.withColumns(
        {"weight": weight, "budget": budget, "exponent": lit(exponent)}
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
