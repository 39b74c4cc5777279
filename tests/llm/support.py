"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from assaygrid.llm.corpus import SCHEMAS
from assaygrid.llm.linking import deal_into_tiles
from assaygrid.sources.tables import create_local_df
from assaygrid.sources.task_files import create_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded  twice  ",
    "nul\x00 no-break\u00a0space \x1c \x85 line\u2028separator",
    "İstanbul ΣΑΣ straße e\u0301 \u0301 ﬁn",
    "日本語のテキスト \U0001f9ea\U0001f600 \ufeff\ufffd",
    "12345 67.89 !!! ###",
    "▁a▁ <s> </s> <0x41> <|endoftext|> it's",
]

# Names that operators use for their own intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row n count counts spans masked text_hash owner kept score n_tokens weight epoch block"
    " bucket label digest original ids verdict slot sign toxic _salt a.b"
).split()


def make_docs(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples, with optional language and source."""
    padded_rows = ([*row, None, None][:4] for row in rows)
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return create_local_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words with a negligible chance of repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghklmnopqrstuvw", k=6)) for _ in range(n_words)
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_flaky_create_file():
    """Return a ``create_file`` replacement that fails each task's first attempt after one file."""

    @contextmanager
    def flaky_create_file(path):
        with create_file(path) as file:
            yield file
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return flaky_create_file


def count_comparisons(monkeypatch, module) -> list[int]:
    """Patch ``module`` to record the number of comparisons per tile in the returned list."""
    comparisons = []

    def counting_wrapper(*args):
        tiles_df = deal_into_tiles(*args)
        pair_counts_df = tiles_df.groupBy("bucket", "tile").agg(
            count_if("seeks") * count_if("offers")
        )
        comparisons.extend(row[2] for row in pair_counts_df.collect())
        return tiles_df

    monkeypatch.setattr(module, "deal_into_tiles", counting_wrapper)
    return comparisons
