"""Requesting keys from a remote service as a Spark job.

The keys are spread over ``partitions`` tasks; each task calls the fetcher
for its keys one at a time and pauses so that all tasks together stay under
``max_rps`` requests per second. Every outcome becomes one landing row: HTTP
status and body, or the error class when no response came (never the message,
which can carry the request URL and its credentials).

The outcomes are written once by the caller before anything reads them: a
mapInPandas stage is re-executed by every action that reaches it, which would
repeat the requests.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = (
    "movie_id long, fetched_at timestamp, status_code int, error string, elapsed_ms int, body string"
)
DEFAULT_TIMEOUT_S = 10.0
DEFAULT_MAX_RPS = 50.0


def fetch_by_key(
    keys: DataFrame,
    fetcher: Callable[..., tuple[int | None, str | None]],
    partitions: int,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    max_rps: float = DEFAULT_MAX_RPS,
    context_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``fetcher(key, timeout_s, **context)`` once per row of ``keys``.

    ``keys`` has a ``movie_id`` column (deduplicate it first) and optionally
    ``context_columns`` passed to the fetcher by name. The fetcher returns
    (status_code, body) or raises; it must be picklable.
    """
    pause = partitions / max_rps if max_rps > 0 else 0.0
    extra = list(context_columns)

    def run(batches):
        import datetime as dt
        import time

        import pandas as pd

        last = 0.0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                wait = last + pause - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                started = dt.datetime.now(dt.timezone.utc)
                context = {c: getattr(row, c) for c in extra}
                try:
                    status, body = fetcher(int(row.movie_id), timeout_s, **context)
                    error = None
                except Exception as exc:
                    status, body, error = None, None, type(exc).__name__
                elapsed = int((time.monotonic() - last) * 1000)
                out.append((int(row.movie_id), started, status, error, elapsed if status is not None or error == "ReadTimeout" else None, body))
            yield pd.DataFrame(out, columns=["movie_id", "fetched_at", "status_code", "error", "elapsed_ms", "body"]).astype(
                {"status_code": "Int32", "elapsed_ms": "Int32"}
            )

    spread = keys.select("movie_id", *extra).repartition(partitions, "movie_id")
    return spread.mapInPandas(run, OUTCOME_SCHEMA)


def http_fetcher(url_template: str, headers: dict[str, str] | None = None):
    """A fetcher that GETs ``url_template.format(key=...)`` with the standard library."""

    def fetch(key: int, timeout_s: float) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url_template.format(key=key), headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return fetch


def with_request_ids(outcomes: DataFrame, run_date) -> DataFrame:
    """Landing-table columns for fetched outcomes of one run.

    A response id is a hash of the movie, the request time and a token drawn
    for this call, so ids from separate calls appended to one table do not
    collide.
    """
    token = uuid.uuid4().hex
    return outcomes.select(
        F.abs(F.xxhash64("movie_id", "fetched_at", F.lit(token))).alias("response_id"),
        F.lit(run_date).cast("date").alias("run_date"),
        "movie_id",
        F.lit(1).alias("attempt"),
        "fetched_at",
        F.current_timestamp().alias("landed_at"),
        "status_code",
        "error",
        "elapsed_ms",
        "body",
    )
