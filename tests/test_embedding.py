"""Test encoders, the embedding cache and centrality. The service and its token are fakes."""

import json
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from assaygrid.operators.embedding import (
    TransientEncodingError,
    EmbeddingModel,
    TextRejectedError,
    digest_encoder,
    embed,
)
from assaygrid.plans.core import with_sums
from assaygrid.plans.embeddings import centrality, similarity
from assaygrid.plans.embeddings.cache import (
    EmbeddingCache,
    compact_cache,
    fill_cache_from_service,
)
from assaygrid.plans.embeddings.distances import scale_centrality
from assaygrid.plans.embeddings.replies import resolve_reply_outcomes
from assaygrid.reporting import DataQualityError
from assaygrid.sources.hosted import HostedEncoder
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from tests.support import (
    NAN,
    assert_same_rows,
    make_table,
    read_published_records,
    collect_sorted,
)

MODEL_2D = EmbeddingModel("plane", 2)
URL = "https://embeddings.invalid/"


def entries(spark, *vectors):
    rows = (
        {"model": MODEL_2D.name, "text": text, "embedding": vector}
        for text, vector in vectors
    )
    return make_table(spark, "embedding_cache", rows)


def make_named_items(spark, *names):
    return with_sums(
        make_table(spark, "measurements", [{"specification": n} for n in names])
    )


def make_fake_service(log_path, refused=(), fatal=()):
    """Return an encoder backed by a fake service that logs each embedded text to ``log_path``."""

    def send(request, timeout):
        texts = json.loads(request.data)["input"]
        for status, failing_texts in ((400, refused), (401, fatal)):
            if set(failing_texts) & set(texts):
                raise HTTPError(URL, status, "refused", None, None)
        with open(log_path, "a") as file:
            file.writelines(f"{text}\n" for text in texts)
        data = [
            {"index": i, "embedding": [1, len(text)]} for i, text in enumerate(texts)
        ]
        return json.dumps({"data": data[::-1]}).encode()

    return HostedEncoder(URL, MODEL_2D.name, send=send)


def test_digest_encoder_is_deterministic():
    assert digest_encoder(["x", "é"])[1][0] == (1 + 44499) / 65536


@pytest.mark.parametrize("answer", [[], [[1.0]], [[1.0, NAN]], [[0.0, 0.0]]])
def test_invalid_encoder_output_fails_job(spark, answer):
    with pytest.raises(PythonException, match="The encoder returned"):
        embed(
            create_local_df(spark, [("a",)], "text string"), MODEL_2D, lambda _: answer
        ).collect()


def test_retries_transient_errors_and_honours_retry_after(monkeypatch):
    delays, requests = [], []
    errors = [HTTPError(URL, 429, "", {"Retry-After": "700"}, None), URLError("reset")]
    monkeypatch.setattr("time.sleep", delays.append)
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-secret")

    def send(request, timeout):
        requests.append(request)
        if errors:
            raise errors.pop(0)
        return b'{"data": [{"index": 0, "embedding": [1, 2]}]}'

    assert HostedEncoder(URL, "m", "MADE_UP_TOKEN", send=send)(["é"]) == [[1, 2]]
    assert len(requests) == 3 and delays[1] == 700
    assert json.loads(requests[0].data) == {"model": "m", "input": ["é"]}
    assert requests[0].get_header("Authorization") == "Bearer not-a-secret"


@pytest.mark.parametrize(
    "status, error",
    [(503, TransientEncodingError), (413, TextRejectedError), (401, HTTPError)],
)
def test_classifies_persistent_errors_by_http_status(status, error):
    def send(request, timeout):
        raise HTTPError(URL, status, "", None, None)

    with pytest.raises(error):
        HostedEncoder(URL, "m", first_pause=0, send=send)(["a"])


@pytest.mark.parametrize(
    "answer",
    [
        b'{"error": "busy"}',
        b'{"data": null}',
        b'{"data": []}',
        b'{"data": [{"index": 1, "embedding": [1, 2]}]}',
        b'{"data": [{"index": 0}]}',
        b"<html>\xff",
    ],
)
def test_retries_malformed_response_then_raises_transient_error(answer):
    responses = [b'{"data": [{"index": 0, "embedding": [1, 2]}]}', answer]
    assert HostedEncoder(URL, "m", first_pause=0, send=lambda *_: responses.pop())(
        ["a"]
    ) == [[1, 2]]
    with pytest.raises(TransientEncodingError):
        HostedEncoder(URL, "m", first_pause=0, send=lambda *_: answer)(["a"])


def test_invalid_vector_fails_only_its_text(spark):
    vectors = {
        "short": [1],
        "good": [1, 2],
        "zero": [0, 0],
        "gap": [1, None],
        "fine": [3, 4],
    }
    texts_df = create_local_df(spark, list(zip(vectors)), "text string").coalesce(1)
    embedded_df = embed(
        texts_df,
        MODEL_2D,
        lambda batch: [vectors[t] for t in batch],
        skip_failures=True,
    )
    assert collect_sorted(embedded_df.filter("error is null"), "text") == [
        ("fine",),
        ("good",),
    ]
    assert embedded_df.filter("embedding is null").count() == 3


def test_resolves_recorded_replies_to_one_outcome_per_text(spark):
    def make_body(vector):
        return json.dumps({"data": [{"index": 0, "embedding": vector}]})

    invalid_bodies = [
        make_body([1]),
        make_body([0, 0]),
        make_body([1, None]),
        make_body(["1", "2"]),
        make_body([1, 2]) + "x",
        "{",
    ]
    replies = [
        ("a", 429, ""),
        ("a", 200, make_body([3, 4.5])),
        ("a", 200, make_body([9, 9])),
    ]
    replies += [
        ("b", 500, make_body([1, 2])),
        ("b", None, None),
        *(("b", 200, body) for body in invalid_bodies),
    ]
    replies += [("c", 413, ""), ("c", 503, ""), (None, 200, make_body([1, 2]))]
    rows = (
        {"model": MODEL_2D.name, "text": t, "status": s, "body": b}
        for t, s, b in replies
    )
    assert collect_sorted(
        resolve_reply_outcomes(make_table(spark, "embedding_replies", rows), [MODEL_2D])
    ) == [
        ("plane", "a", "embedded", 3, 0, 2, [3, 4.5]),
        ("plane", "b", "pending", 8, 6, None, None),
        ("plane", "c", "refused", 2, 0, None, None),
    ]


def test_cache_fill_resumes_after_rejections_and_fatal_errors(spark, tmp_path):
    log_path = tmp_path / "served"
    cache_dir = str(tmp_path / "cache")
    items_df = make_named_items(spark, "a", "bb", "bb", "ccc", "dddd", "eeeee", None)

    def fill_cache(**failures):
        cache = EmbeddingCache(
            spark, cache_dir, entries(spark, ("a", [9, 9]), ("bb", [0, 0]))
        )
        return fill_cache_from_service(
            items_df,
            cache,
            MODEL_2D,
            make_fake_service(log_path, **failures),
            1,
            instalment_size=3,
        )

    with pytest.raises(Exception, match="401"):
        fill_cache(refused=["ccc"], fatal=["eeeee"])
    assert collect_sorted(
        VersionedOutput(spark, cache_dir).read("failures"), "text"
    ) == [("ccc",)]
    assert collect_sorted(fill_cache().rows) == [
        ("a", "cache", [9, 9]),
        ("bb", "cache", [1, 2]),
        ("ccc", "new", [1, 3]),
        ("dddd", "cache", [1, 4]),
        ("eeeee", "new", [1, 5]),
    ]
    assert fill_cache().report == {"missing": 0, "failed": 0}
    assert sorted(log_path.read_text().split()) == ["bb", "ccc", "dddd", "eeeee"]
    assert (
        len(set(collect_sorted(EmbeddingCache(spark, cache_dir).entries(), "entry_id")))
        == 6
    )


def test_centrality_encodes_only_cache_misses_once(spark, tmp_path):
    entries_df = entries(
        spark, ("Dish", [1, 0]), ("a", [0, 1]), ("a", [2, 0]), ("a", []), ("b", [4, 3])
    )
    cache = EmbeddingCache(spark, str(tmp_path), entries_df)
    items_df = make_named_items(spark, "a", "a", "b", "c")
    for encoder, cache_misses in ((lambda texts: [[3, 4]], 1), (None, 0)):
        result = centrality.rank_names_by_centrality(
            items_df, cache, MODEL_2D, encoder, anchor="Dish"
        )
        expected = [("a", 0, 100, 1), ("b", 0.2, 50, 2), ("c", 0.4, 0, 3)]
        assert_same_rows(collect_sorted(result.rows), expected)
        assert (result.report["missing"], result.report["max_centrality"]) == (
            cache_misses,
            100,
        )
        assert cache.entries().count() == 6


def test_out_of_range_distance_is_flagged_or_raises_in_strict_mode(spark):
    entries_df = entries(spark, ("Food", [1, 0]), ("near", [4, 3]), ("away", [-1, 0]))
    items_df = make_named_items(spark, "near", "away", "unknown")
    result = centrality.score_names_unscaled(items_df, entries_df, MODEL_2D)
    assert_same_rows(
        collect_sorted(result.rows), [("away", 2, False, None), ("near", 0.2, True, 80)]
    )
    ranges = {
        "min_distance": 0.2,
        "max_distance": 2,
        "min_centrality": 80,
        "max_centrality": 80,
    }
    assert result.report == pytest.approx(ranges)
    with pytest.raises(DataQualityError, match="'away'"):
        centrality.score_names_unscaled(items_df, entries_df, MODEL_2D, strict=True)


def test_unscaled_scoring_encodes_cache_misses_and_validates_range(spark, tmp_path):
    cache = EmbeddingCache(
        spark, str(tmp_path), entries(spark, ("Food", [1, 0]), ("a", [4, 3]))
    )
    args = make_named_items(spark, "a", "", "", None), cache, MODEL_2D
    result = centrality.score_all_names_unscaled(*args, lambda texts: [[-3, 4]])
    expected = [("a", "cache", 0.2, True, 80), ("", "new", 1.6, False, None)]
    assert_same_rows(collect_sorted(result.rows), expected)
    assert (result.report["missing"], result.report["max_centrality"]) == (1, 80)
    with pytest.raises(DataQualityError, match="distance 1.6"):
        centrality.score_all_names_unscaled(*args, None, strict=True)


def test_scores_are_invariant_to_vector_magnitude(spark):
    scales = {"tiny": 1e-170, "plain": 1, "huge": 1e170, "least": 5e-324}
    scaled_vectors = [(name, [4 * scale, 3 * scale]) for name, scale in scales.items()]
    entries_df = entries(spark, ("Food", [1e200, 0]), *scaled_vectors)
    rows = ({"food": "Food", "specification": name} for name in scales)
    items_df = make_table(spark, "measurements", rows)
    scores_df = centrality.score_names_unscaled(items_df, entries_df, MODEL_2D).rows
    assert_same_rows(collect_sorted(scores_df, "centrality"), [(80,)] * 4)
    nearest_df = similarity.find_nearest_categories(items_df, entries_df, MODEL_2D)
    assert_same_rows(collect_sorted(nearest_df, "similarity"), [(0.8,)] * 4)


@pytest.mark.parametrize("missing", [None, NAN])
def test_scaling_raises_on_missing_distance(spark, missing):
    distances_df = create_local_df(
        spark, [(0.1,), (0.3,), (missing,)], "distance double"
    )
    with pytest.raises(SparkRuntimeException, match="A scaled distance lies outside"):
        scale_centrality(distances_df)


def test_publishes_items_by_descending_centrality(spark, tmp_path):
    entries_df = entries(
        spark, ("Food", [1, 0]), ("a", [0, 1]), ("b", [1, 1]), ("c", [1, 0])
    )
    centrality.publish_by_centrality(
        make_named_items(spark, None, *"abc"), entries_df, str(tmp_path), MODEL_2D
    )
    actual = [
        (r["Food"], r["FoodCentrality"])
        for r in read_published_records(VersionedOutput(spark, tmp_path), "items")
    ]
    assert actual == [("c", 100), ("b", 70.71), ("a", 0), (None, None)]


def test_compaction_quarantines_invalid_entries_and_partitions_by_model(
    spark, tmp_path
):
    entries_df = entries(
        spark, ("a", [1, 0]), ("a", [0, 2]), ("a", [1]), (None, [1, 1])
    )
    result = compact_cache(entries_df, str(tmp_path), [MODEL_2D])
    assert collect_sorted(result.rows) == [("plane", "a", 2, [0, 2], 1)]
    output = VersionedOutput(spark, tmp_path)
    reasons = collect_sorted(output.read("quarantine"), "entry_id", "reason")
    assert reasons == [(3, "wrong_dimensions"), (4, "no_text")]
    assert (
        spark.read.parquet(f"{output.paths('compacted')[0]}/model=plane").count() == 1
    )
