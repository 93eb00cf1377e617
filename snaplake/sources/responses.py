"""Landed API responses: classification and record extraction.

A response row is ``(response_id, run_id, request_key, url, status, body,
error, fetched_at)``.  The same call may be landed twice; such copies are
identical, so every job works on distinct ``response_id`` values.  Per-row
results that are narrow (reason codes, counts) are computed first and
deduplicated afterwards, so the shuffle carries small rows instead of bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import json_text as J

PER_ASSET, BULK = "per_asset", "bulk"


def profile_of(request_key: Column | str = "request_key") -> Column:
    """``bulk`` for a call without a request key, else ``per_asset``."""
    k = F.col(request_key) if isinstance(request_key, str) else request_key
    return F.when(k.isNull(), F.lit(BULK)).otherwise(F.lit(PER_ASSET))


def select_profile(responses: DataFrame, profile: str | None) -> DataFrame:
    if profile is None:
        return responses
    if profile == PER_ASSET:
        return responses.filter(F.col("request_key").isNotNull())
    if profile == BULK:
        return responses.filter(F.col("request_key").isNull())
    raise ValueError(f"unknown profile {profile!r}")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (landed copies are identical)."""
    return responses.dropDuplicates(["response_id"])


def classify(responses: DataFrame, *columns: str) -> DataFrame:
    """Per-row reason code plus the given columns, one row per response_id."""
    keep = ["response_id", *[c for c in columns if c != "response_id"]]
    return (
        responses.select(*keep, J.Body("body").reason("status").alias("reason"))
        .dropDuplicates(["response_id"])
    )


def parsed_responses(
    responses: DataFrame,
    *,
    profile: str | None = None,
    exact_text: bool = False,
    columns: tuple[str, ...] = ("run_id", "request_key", "fetched_at"),
    deduplicate: bool = True,
) -> DataFrame:
    """Each response parsed once: ``response_id``, the requested ``columns``,
    ``reason`` and ``recs`` (the records of ``data`` as maps of field name to
    text).  With ``exact_text`` the texts are exactly as written in the body;
    otherwise unquoted numbers may be re-spelled (value unchanged), which
    saves a second parse.  ``deduplicate=False`` skips the shuffle that drops
    copies, for inputs already unique per response (a landed raw zone)."""
    rows = select_profile(responses, profile).select("response_id", "status", "body", *columns)
    if deduplicate:
        rows = distinct_responses(rows)
    body = J.Body("body")
    return rows.select(
        "response_id", *columns,
        body.reason("status").alias("reason"),
        (J.exact_records("body") if exact_text else body.records).alias("recs"),
    )


def records_of(parsed: DataFrame, columns: tuple[str, ...] = ("run_id", "request_key", "fetched_at")) -> DataFrame:
    """One row per record of the accepted responses of :func:`parsed_responses`:
    ``response_id``, ``columns``, ``pos`` (0-based place in ``data``), ``rec``."""
    return (
        parsed.filter(F.col("reason") == J.OK)
        .select("response_id", *columns, F.posexplode("recs").alias("pos", "rec"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def accepted_records(
    responses: DataFrame,
    *,
    profile: str | None = None,
    exact_text: bool = False,
    columns: tuple[str, ...] = ("run_id", "request_key", "fetched_at"),
    deduplicate: bool = True,
) -> DataFrame:
    """One row per record of every accepted response (see
    :func:`parsed_responses` and :func:`records_of`)."""
    parsed = parsed_responses(responses, profile=profile, exact_text=exact_text, columns=columns,
                              deduplicate=deduplicate)
    return records_of(parsed, columns)


def record_field(name: str, rec: str = "rec") -> Column:
    """Text of one record field by exact key; NULL when absent or JSON null."""
    return F.col(rec).getItem(name)


def record_keys(records: DataFrame, rec: str = "rec") -> list[str]:
    """Distinct field names over all records, sorted.  The set of field names is
    schema-sized, so collecting it is bounded."""
    keys = (
        records.select(F.explode(F.map_keys(rec)).alias("k")).distinct().collect()
    )
    return sorted(r.k for r in keys)
