"""External services called from tasks: paged extraction and per-key lookups.

The service client is injected as a plain function, so jobs run against a real endpoint or a
file-backed stand-in alike. Calls happen inside ``mapInPandas`` tasks: the request table (or
the distinct keys) is what Spark partitions, so the number of concurrent callers is the number
of tasks, and each task paces its own calls.
"""

from __future__ import annotations

import json
import time
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RateLimited(Exception):
    """The service asked the caller to slow down (for instance HTTP 429)."""


def fetch_with_retry(fetch, key, page, retries: int = 3, backoff: float = 0.5, sleep=time.sleep):
    """Call ``fetch(key, page)``; on RateLimited wait backoff * 2**attempt and try again, at most
    ``retries`` more times, then give up by raising."""
    for attempt in range(retries + 1):
        try:
            return fetch(key, page)
        except RateLimited:
            if attempt == retries:
                raise
            sleep(backoff * (2 ** attempt))
    raise RuntimeError("unreachable")


def read_paged(requests: DataFrame, key_col: str, fetch, retries: int = 3, backoff: float = 0.5,
               sleep=time.sleep) -> DataFrame:
    """For each request row fetch pages 1, 2, ... until a page comes back empty; every record
    (a JSON-serialisable dict) becomes a row (key, page, record JSON text)."""
    def run(batches):
        for pdf in batches:
            out = []
            for key in pdf[key_col]:
                for page in count(1):
                    records = fetch_with_retry(fetch, key, page, retries, backoff, sleep)
                    if not records:
                        break
                    out += [(key, page, json.dumps(r, sort_keys=True)) for r in records]
            yield pd.DataFrame(out, columns=[key_col, "page", "record"])

    key_type = requests.schema[key_col].dataType.simpleString()
    return requests.select(key_col).mapInPandas(run, f"{key_col} {key_type}, page int, record string")


def enrich_by_key(df: DataFrame, key_col: str, fetch, out_col: str, calls_per_second: float = 50.0,
                  sleep=time.sleep, clock=time.monotonic) -> DataFrame:
    """Look every distinct key up once and join the answer back. NULL keys and failed lookups
    give an empty string. Each task spaces its calls at least 1 / calls_per_second apart."""
    gap = 1.0 / calls_per_second if calls_per_second > 0 else 0.0
    keys = df.select(key_col).where(F.col(key_col).isNotNull()).distinct()

    def run(batches):
        last = None
        for pdf in batches:
            answers = []
            for key in pdf[key_col]:
                if last is not None and gap:
                    wait = gap - (clock() - last)
                    if wait > 0:
                        sleep(wait)
                last = clock()
                try:
                    value = fetch(key)
                    answers.append("" if value is None else str(value))
                except Exception:
                    answers.append("")
            yield pd.DataFrame({key_col: pdf[key_col], out_col: answers})

    key_type = df.schema[key_col].dataType.simpleString()
    looked = keys.mapInPandas(run, f"{key_col} {key_type}, {out_col} string")
    return (df.join(looked, key_col, "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(""))))
