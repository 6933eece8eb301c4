"""Fetching JSON over HTTP from a table of URLs, on the executors.

Each task fetches its own share of the requests with a small pool of threads, so
concurrency is the number of partitions of the request table times ``threads``. A
failed fetch is a row with ``error`` set, never an exception. Fetching is a side
effect: a retried task or a second action fetches again, so write the result to a
table once and read it from there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_TIMEOUT = 10.0
DEFAULT_THREADS = 8

FETCH_COLUMNS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def http_json_fetch(
    requests: DataFrame,
    url: str = "request_url",
    headers: Mapping[str, str] | None = None,
    timeout: float = DEFAULT_TIMEOUT,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """GET every ``url`` of ``requests``; adds fetched_at, status, content_type, body and error.

    An error status keeps its body and sets ``error`` to the reason; a connection
    failure or timeout leaves status and body NULL. A URL that is not HTTP (such as
    ``file://``) reports status 200 when it reads. The functions shipped to the tasks
    use the standard library only, so workers need nothing of this package.
    """
    sent_headers = dict(headers or {})
    schema = T.StructType(list(requests.schema.fields) + FETCH_COLUMNS)

    def fetch_one(target):
        import datetime
        import urllib.error
        import urllib.request

        status = content_type = body = error = None
        try:
            req = urllib.request.Request(target, headers=sent_headers)
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                raw = resp.read()
                status = resp.status if getattr(resp, "status", None) is not None else 200
                content_type = resp.headers.get("Content-Type")
                body = raw.decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            status, error = e.code, f"HTTP {e.code}: {e.reason}"
            content_type = e.headers.get("Content-Type") if e.headers else None
            try:
                body = e.read().decode("utf-8", errors="replace")
            except Exception:
                body = None
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
        return datetime.datetime.now(datetime.timezone.utc), status, content_type, body, error

    def fetch_batches(batches):
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for rows in batches:
                # A few bodies are held at a time, however many requests a batch has.
                for begin in range(0, len(rows), threads):
                    out = rows.iloc[begin : begin + threads].copy()
                    results = list(pool.map(fetch_one, out[url]))
                    for i, name in enumerate(("fetched_at", "status", "content_type", "body", "error")):
                        out[name] = [r[i] for r in results]
                    out["status"] = out["status"].astype("Int32")
                    yield out

    return requests.mapInPandas(fetch_batches, schema)
