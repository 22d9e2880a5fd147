"""Fetch a DataFrame's URLs on the executors."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from larderline.storage.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = (
    "fetched_at timestamp, http_status int, content binary, fetch_error string"
)

# Takes a URL and a timeout in seconds. Returns the status and body, or raises an exception.
Transport = Callable[[str, float], tuple[int, bytes]]


def get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Send an HTTP GET, following redirects. Text is returned as UTF-8, other content unchanged."""
    # URLs come from fetched pages, so restrict the scheme: urlopen can also read local files.
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not a web address")
    try:
        response = urlopen(
            quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=timeout_seconds
        )
    except HTTPError as exc:
        response = exc
    with response:
        body, headers = response.read(), response.headers
        if headers.get("Content-Type", "").startswith("text/"):
            body = body.decode(headers.get_content_charset("utf-8"), "replace").encode()
        return response.status, body


@dataclass(frozen=True)
class WebClient:
    """An HTTP client with retries, limited to ``tasks * threads`` concurrent requests."""

    tasks: int = 5
    threads: int = 2
    timeout_seconds: float = 120
    attempts: int = 3
    pause_seconds: float = 0.5
    transport: Transport = get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each ``url``; add ``fetched_at``, ``http_status``, ``content`` and ``fetch_error``.

        Failed requests keep their rows. Responses are materialized immediately, so that neither
        downstream steps nor executor loss make Spark repeat the requests.
        """
        response_schema = DataType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(response_schema)
        threads = self.threads
        fetch_url = partial(
            _fetch_with_retries,
            self.transport,
            self.timeout_seconds,
            self.attempts,
            self.pause_seconds,
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    for start in range(0, len(batch), threads):
                        request_batch = batch.slice(start, threads)
                        responses = list(
                            pool.map(fetch_url, request_batch["url"].to_pylist())
                        )
                        response_batch = pa.RecordBatch.from_pylist(
                            responses, arrow_schema
                        )
                        names = request_batch.schema.names + response_batch.schema.names
                        yield pa.record_batch(
                            request_batch.columns + response_batch.columns, names
                        )

        schema = StructType([*requests.schema, *response_schema])
        return materialize(
            requests.repartition(self.tasks).mapInArrow(fetch_partition, schema)
        )


def _fetch_with_retries(
    transport: Transport, timeout: float, attempts: int, pause: float, url: str
) -> dict:
    """Fetch a URL, with exponential backoff on exceptions, 5xx and 429. Return the last result."""
    for attempt in range(attempts):
        time.sleep(pause * (2**attempt - 1))
        result = {"fetched_at": datetime.now(UTC)}
        try:
            status, body = transport(url, timeout)
        except Exception as exc:
            result["fetch_error"] = f"{type(exc).__name__}: {exc}"
            continue
        result |= {"http_status": status, "content": body}
        if (
            status < HTTPStatus.INTERNAL_SERVER_ERROR
            and status != HTTPStatus.TOO_MANY_REQUESTS
        ):
            break
    return result
