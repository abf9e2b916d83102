"""HTTP response sources, backed by live requests or a table of recorded responses.

A source takes a DataFrame with a column of distinct `url` values and returns `url`, `http_status` and
`body`. The status is null if the request never completed; URLs unknown to the source are omitted.
"""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.picks import top_row_per_key

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_RESPONSE_SCHEMA = "url string, http_status int, body string"

ResponseSource = Callable[[DataFrame], DataFrame]
Response = tuple[int | None, str | None]

# Status codes for transient errors, where a retry may succeed.
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def http_get(url: str, timeout: float) -> Response:
    """GET a URL and return its status code and decoded body, even for an error status."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not a web address: {url}")
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset() or "utf-8"
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class HttpSource:
    """Fetches URLs on the executors. A failed request does not affect the others.

    Every action on the result repeats the requests, so materialize it before use.

    Attributes:
        transport: Makes one request, given the URL and the timeout in seconds.
        attempts: Maximum attempts per URL. Connection failures and transient errors are retried.
        backoff: Delay in seconds before the first retry, doubled for each subsequent retry.
        threads: Concurrent requests per task.
        tasks: Number of tasks to distribute the URLs across, by default one per core. Lower it to reduce
            the load on the hosts.
    """

    transport: Callable[[str, float], Response] = http_get
    timeout: float = 30
    attempts: int = 3
    backoff: float = 1
    threads: int = 8
    tasks: int | None = None

    def __call__(self, urls: DataFrame) -> DataFrame:
        num_tasks = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        return (
            urls.select("url")
            .repartition(num_tasks, "url")
            .mapInArrow(self.answer_batches, HTTP_RESPONSE_SCHEMA)
        )

    def answer(self, url: str) -> Response:
        """Fetch a URL with retries, and return the status and body of the last attempt."""
        status = body = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout)
            except (OSError, HTTPException):
                status = body = None
            except (ValueError, LookupError):
                # A malformed URL or an unknown charset is a permanent error, so don't retry.
                return None, None
            if status is not None and status not in _RETRYABLE_STATUSES:
                break
        return status, body

    def answer_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch batches of URLs and yield the responses in small chunks, as bodies are far larger than URLs."""
        chunk_size = 32 * self.threads
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    urls = batch["url"].slice(start, chunk_size)
                    statuses, bodies = zip(*pool.map(self.answer, urls.to_pylist()))
                    columns = [
                        urls,
                        pa.array(statuses, pa.int32()),
                        pa.array(bodies, pa.string()),
                    ]
                    yield pa.record_batch(columns, names=["url", "http_status", "body"])


@dataclass(frozen=True)
class RecordedSource:
    """Returns each URL's latest recorded response (earliest if `first`), by `fetched_at` and `response_id`."""

    responses: DataFrame
    first: bool = False

    def __call__(self, urls: DataFrame) -> DataFrame:
        deduplicated_df = top_row_per_key(
            self.responses, ["url"], ["fetched_at", "response_id"], least=self.first
        )
        return deduplicated_df.select("url", "http_status", "body").join(
            urls, "url", "left_semi"
        )


@dataclass(frozen=True)
class ReplayHttpSource:
    """Runs `client` offline against the responses recorded as of the timestamp `at`.

    A response is valid from its `fetched_at` until the URL's next response. A URL is unreachable before its
    first recorded response.
    """

    responses: DataFrame
    at: datetime
    client: HttpSource = HttpSource(backoff=0)

    def __call__(self, urls: DataFrame) -> DataFrame:
        client = self.client
        as_of_source = RecordedSource(
            self.responses.filter(col("fetched_at") <= timestamp_ntz_lit(self.at))
        )

        def replay_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses_by_url = {
                    row["url"]: (row["http_status"], row["body"])
                    for row in batch.to_pylist()
                }
                yield from replace(
                    client, transport=lambda url, _: responses_by_url[url]
                ).answer_batches([batch])

        return (
            urls.select("url")
            .join(as_of_source(urls), "url", "left")
            .mapInArrow(replay_batches, HTTP_RESPONSE_SCHEMA)
        )
