"""A text encoder that calls a hosted embedding model over HTTP."""

import json
import os
import random
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

from assaygrid.operators.embedding import TransientEncodingError, TextRejectedError

# Status codes that indicate invalid input text, and client errors that can be retried.
REJECTION_STATUSES = {HTTPStatus.BAD_REQUEST, HTTPStatus(413), HTTPStatus(422)}
_RETRYABLE_STATUSES = {HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS}
_MAX_BACKOFF_SECONDS = 60.0


def send_over_http(request: urllib.request.Request, timeout: float) -> bytes:
    """Send a request and return the response body."""
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedEncoder:
    """Embedding API client.

    Posts ``{"model", "input"}`` and expects ``{"data": [{"index", "embedding"}]}`` in response.

    The bearer token is read on the executors from the environment variable named by
    ``token_variable``, so it never appears in a query plan. Rate limiting, server errors,
    connection failures and malformed responses are retried with exponential backoff and jitter,
    honoring ``Retry-After``. Other errors, such as an invalid token, fail the job because retrying
    would not help.
    """

    url: str
    model_name: str
    token_variable: str | None = None
    attempts: int = 6
    first_pause: float = 0.5
    timeout: float = 60.0
    send: Callable[[urllib.request.Request, float], bytes] = send_over_http

    def __call__(self, texts: list[str]) -> list[list[float]]:
        last_error, delay = None, 0.0
        for attempt in range(self.attempts):
            time.sleep(delay)
            delay = min(
                self.first_pause * 2**attempt * random.uniform(0.5, 1.5),
                _MAX_BACKOFF_SECONDS,
            )
            try:
                return _parse_embeddings(
                    self.send(self._request(texts), self.timeout), len(texts)
                )
            except HTTPError as error:
                if error.code in REJECTION_STATUSES:
                    raise TextRejectedError(
                        f"Rejected with status {error.code}"
                    ) from error
                if (
                    error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    raise
                last_error, delay = error, max(delay, _get_retry_after_seconds(error))
            except (OSError, HTTPException, TransientEncodingError) as error:
                last_error = error
        raise TransientEncodingError(
            f"No answer after {self.attempts} attempts: {last_error}"
        )

    def _request(self, texts: list[str]) -> urllib.request.Request:
        body = json.dumps({"model": self.model_name, "input": texts}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if self.token_variable:
            token = os.environ[self.token_variable]
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        return request


def _parse_embeddings(response_body: bytes, count: int) -> list[list[float]]:
    """Return the response's embeddings in input order, raising unless there is one per text."""
    try:
        items = sorted(
            json.loads(response_body, parse_int=float)["data"],
            key=lambda item: item["index"],
        )
        vectors = [list(item["embedding"]) for item in items]
    except (ValueError, LookupError, TypeError) as error:
        raise TransientEncodingError(f"The answer is malformed: {error!r}") from error
    if [item["index"] for item in items] != list(range(count)):
        raise TransientEncodingError(
            f"The answer does not have one vector for each of {count} texts"
        )
    return vectors


def _get_retry_after_seconds(error: HTTPError) -> float:
    seconds = (error.headers or {}).get("Retry-After", "")
    return float(seconds) if seconds.isdecimal() else 0.0
