"""Fetching API responses as Spark jobs, and landing them whole.

``fetch`` takes a DataFrame of requests (one row per request, with a ``url`` column) and returns it with each response's ``status`` and
``body``. ``ApiResponses`` is the same as a data source, for a list of URLs: ``spark.read.format("api_responses")``.

Both call the API through an ``ApiClient``. It sends a bearer token read from an environment variable on the executor, so the token
never appears in a column, a plan or a log line. Calls that fail in passing (no connection, status 429 or 5xx, a truncated body) are repeated after waits
that double each time, and calls keep a distance that holds the whole job to a given rate. What still fails raises an error naming the
URL, or is returned for the bookkeeping jobs to classify.

The transport is a function ``(url, headers, timeout) -> (status, text)``; the default uses the standard library, and tests pass a stub so that no network
is needed.

``land_bodies`` writes each body as its own text file under partition folders of the request
keys, replacing exactly the partitions being landed.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridspark.functions.json_body import parse_records

Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; returns (status, text) for any HTTP status."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


@dataclass
class ApiClient:
    """GET requests with a token, repeated while they fail in passing.

    ``tries`` bounds the calls for one URL. The wait before the second is ``first_wait`` seconds and doubles each time. Two calls
    start at least ``distance`` seconds apart.
    """

    transport: Transport = urllib_transport
    token_env: str = "GRIDSPARK_API_TOKEN"
    timeout: float = 60.0
    tries: int = 4
    first_wait: float = 1.0
    distance: float = 0.0
    _next_call: float = 0.0

    def _call(self, url: str) -> tuple[int, str]:
        time.sleep(max(0.0, self._next_call - time.monotonic()))
        self._next_call = time.monotonic() + self.distance
        token = os.environ.get(self.token_env, "")
        try:
            return self.transport(url, {"Authorization": f"Bearer {token}"} if token else {}, self.timeout)
        except OSError as e:
            return 0, f"No answer: {type(e).__name__}"

    def get(self, url: str) -> tuple[int, str, int]:
        """Status, text and number of calls for ``url``. Status 0 means that the server could not be reached."""
        for call in range(1, self.tries + 1):
            status, text = self._call(url)
            passing = status == 0 or status == 429 or status >= 500 or (status == 200 and parse_records(text) is None)
            if not passing or call == self.tries:
                return status, text, call
            time.sleep(self.first_wait * 2 ** (call - 1))
        raise ValueError("At least one try is needed")

    def get_json(self, url: str) -> tuple[int, str, int]:
        """Like ``get``, but raises an error unless the answer is status 200 with a JSON array or object."""
        status, text, calls = self.get(url)
        if status != 200:
            raise ValueError(f"{url} answered with HTTP status {status} instead of 200; nothing was landed for it")
        if parse_records(text) is None:
            raise ValueError(f"The answer to {url} is no JSON array or object; fetch this request again")
        return status, text, calls


def fetch(
    requests: DataFrame,
    token_env: str = ApiClient.token_env,
    transport: Transport | None = None,
    concurrency: int = 8,
    timeout: float = ApiClient.timeout,
    indent: int | None = None,
    fail_on_error: bool = True,
    tries: int = ApiClient.tries,
    first_wait: float = ApiClient.first_wait,
    calls_per_second: float | None = None,
) -> DataFrame:
    """Responses for every request row: the request columns plus ``status`` and ``body``.

    ``concurrency`` caps the number of simultaneous calls, and all tasks together stay below ``calls_per_second``. With ``indent`` a good body is re-serialised
    with that indentation (the season landing keeps indented files); otherwise the text is kept as received.
    """
    schema = T.StructType(list(requests.schema.fields) + [
        T.StructField("status", T.LongType()), T.StructField("body", T.StringType())
    ])
    distance = concurrency / calls_per_second if calls_per_second else 0.0
    client = ApiClient(transport or urllib_transport, token_env, timeout, tries, first_wait, distance)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k, url in enumerate(pdf["url"]):
                status, text, _ = client.get_json(url) if fail_on_error else client.get(url)
                if indent is not None and status == 200 and parse_records(text) is not None:
                    text = json.dumps(json.loads(text), indent=indent)
                # One response at a time: a batch of large bodies need not fit into memory.
                yield pdf.iloc[k : k + 1].assign(status=int(status), body=text)

    return requests.repartition(concurrency).mapInPandas(run, schema)


@dataclass
class UrlGroup(InputPartition):
    urls: list[str]


class ApiResponses(DataSource):
    """The answers to a list of URLs as a table, fetched when it is read, one task for each group of URLs.

    Register it with ``spark.dataSource.register(ApiResponses)``. Options: ``urls`` (a JSON array), ``groupSize`` (URLs per task, 10),
    ``callsPerSecond`` (for all tasks together), ``tries`` (4), ``firstWait`` (seconds, 1), ``tokenEnv`` and ``failOnError`` (true). ``calls`` tells how often a
    URL was called. Subclasses may set another ``transport``.
    """

    transport: Transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "api_responses"

    def schema(self) -> str:
        return "url STRING, status BIGINT, body STRING, calls BIGINT"

    def reader(self, schema: T.StructType) -> ApiResponsesReader:
        return ApiResponsesReader(dict(self.options), self.transport)


class ApiResponsesReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport):
        # Spark hands over option names in lower case.
        urls, size = json.loads(options["urls"]), int(options.get("groupsize", 10))
        self.groups = [urls[i : i + size] for i in range(0, len(urls), size)]
        rate = float(options.get("callspersecond", 0))
        self.fail = options.get("failonerror", "true").lower() == "true"
        self.client = ApiClient(
            transport, options.get("tokenenv", ApiClient.token_env), tries=int(options.get("tries", 4)),
            first_wait=float(options.get("firstwait", 1)), distance=len(self.groups) / rate if rate else 0.0,
        )

    def partitions(self) -> list[UrlGroup]:
        return [UrlGroup(g) for g in self.groups] or [UrlGroup([])]

    def read(self, partition: UrlGroup) -> Iterator[tuple]:
        for url in partition.urls:
            status, text, calls = self.client.get_json(url) if self.fail else self.client.get(url)
            yield url, status, text, calls


def land_bodies(responses: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write each body as one text file under ``key=value`` folders, replacing those partitions."""
    keys = list(keys)
    (
        responses.select(*keys, "body").repartition(*keys)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).text(path)
    )
