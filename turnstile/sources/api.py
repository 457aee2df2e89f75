"""HTTP snapshot sources.

Each endpoint is fetched once per run and its body kept raw, named
``<source>_<yyyyMMdd_HHmmss><ext>``. The fetch itself is a per-endpoint call
made where the table of endpoints is (``fetch_snapshots``); the naming and
filtering are plain expressions over the table of responses, so that recorded
responses and live ones go through the same code.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Content types with a known file extension.
MIME_EXTENSIONS = {
    "application/json": ".json",
    "text/csv": ".csv",
    "text/plain": ".txt",
    "application/xml": ".xml",
    "text/xml": ".xml",
    "text/html": ".html",
}

RESPONSE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("auth_env_var", T.StringType()),
    T.StructField("token_set", T.BooleanType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])


def extension(content_type: str = "content_type", url: str = "url") -> F.Column:
    """File extension from the Content-Type (parameters dropped), else the URL, else ``.bin``."""
    mime = F.lower(F.trim(F.substring_index(F.col(content_type), ";", 1)))
    mapping = F.create_map(*[x for k, v in MIME_EXTENSIONS.items() for x in (F.lit(k), F.lit(v))])
    path = F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    last = F.substring_index(path, "/", -1)
    suffix = F.regexp_extract(last, r"(\.[^.]*)$", 1)
    return F.coalesce(F.try_element_at(mapping, mime), F.nullif(suffix, F.lit("")), F.lit(".bin"))


def skip_reason() -> F.Column:
    """Why a response is not kept, or null when it is."""
    return (F.when(F.col("auth_env_var").isNotNull() & ~F.coalesce(F.col("token_set"), F.lit(False)),
                   F.lit("missing_token"))
            .when(F.col("status_code").isNull() | F.col("body").isNull(), F.lit("no_answer"))
            .when(~F.col("status_code").between(200, 399), F.lit("http_error")))


def skipped_snapshots(responses: DataFrame) -> DataFrame:
    """Endpoints whose answer is not kept, with the reason (missing token, no answer, HTTP error)."""
    return responses.select("source", "url", "requested_at", skip_reason().alias("reason")) \
        .where(F.col("reason").isNotNull())


def snapshot_files(responses: DataFrame) -> DataFrame:
    """Successful responses as raw files named ``source_yyyyMMdd_HHmmss.ext`` (UTC)."""
    # Rendered as UTC wall time whatever the session's time zone.
    stamp = F.date_format(F.to_utc_timestamp(F.col("requested_at"), F.current_timezone()), "yyyyMMdd_HHmmss")
    return responses.where(skip_reason().isNull()).select(
        "source",
        F.concat(F.col("source"), F.lit("_"), stamp, extension()).alias("file_name"),
        "requested_at",
        F.col("body").alias("content"),
    )


def fetch_snapshots(endpoints: DataFrame, fetch, env: dict[str, str] | None = None,
                    timeout: float = 30.0) -> DataFrame:
    """Fetch every endpoint once, on the executors, into the response table.

    ``endpoints`` has ``source, url, query, auth_env_var``. ``fetch(url, query,
    token, timeout)`` returns ``(status_code, content_type, body)`` or raises;
    a failure becomes a row with no answer. ``env`` supplies token values by
    variable name (read on the driver, shipped with the task).
    """
    tokens = dict(env or {})

    def run(batches):
        import datetime as dt

        import pandas as pd

        for pdf in batches:
            out = []
            for source, url, query, var in zip(pdf["source"], pdf["url"], pdf["query"], pdf["auth_env_var"]):
                token = tokens.get(var) if var else None
                status = ctype = body = None
                now = dt.datetime.now(dt.timezone.utc)
                if var is None or token:
                    try:
                        status, ctype, body = fetch(url, query, token, timeout)
                    except Exception:
                        status = ctype = body = None
                out.append((source, url, query, var, bool(var is None or token), status, ctype, now, body))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return endpoints.select("source", "url", "query", "auth_env_var").mapInPandas(run, RESPONSE_SCHEMA)


# The same naming in plain SQL (DuckDB dialect), over the responses table registered as api_responses.
SNAPSHOT_FILES_SQL = r"""
WITH kept AS (
  SELECT *, lower(trim(split_part(content_type, ';', 1))) AS mime,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS url_path
  FROM api_responses
  WHERE (auth_env_var IS NULL OR token_set)
    AND status_code BETWEEN 200 AND 399 AND body IS NOT NULL
), named AS (
  SELECT *, COALESCE(
      CASE mime WHEN 'application/json' THEN '.json' WHEN 'text/csv' THEN '.csv'
                WHEN 'text/plain' THEN '.txt' WHEN 'application/xml' THEN '.xml'
                WHEN 'text/xml' THEN '.xml' WHEN 'text/html' THEN '.html' END,
      NULLIF(regexp_extract(regexp_extract(url_path, '([^/]*)$', 1), '(\.[^.]*)$', 1), ''),
      '.bin') AS ext
  FROM kept
)
SELECT source, source || '_' || strftime(timezone('UTC', requested_at), '%Y%m%d_%H%M%S') || ext AS file_name,
       requested_at, body AS content
FROM named
"""


# The skipped-endpoint report in plain SQL (DuckDB dialect), over the responses table.
SKIPPED_ENDPOINTS_SQL = """
SELECT source, url, requested_at, reason FROM (
  SELECT source, url, requested_at,
         CASE WHEN auth_env_var IS NOT NULL AND NOT COALESCE(token_set, FALSE) THEN 'missing_token'
              WHEN status_code IS NULL OR body IS NULL THEN 'no_answer'
              WHEN NOT (status_code BETWEEN 200 AND 399) THEN 'http_error' END AS reason
  FROM api_responses
) WHERE reason IS NOT NULL
"""
