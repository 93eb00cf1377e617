"""Record normalisation: landed records (maps of field name to text, from
:func:`snaplake.sources.responses.accepted_records`) become typed rows of the
per-asset or bulk profile.  All steps are projections; none shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import json_text as J
from snaplake.functions.classes import utc_date
from snaplake.functions.names import check_collisions, lower_name, lower_name_col, snake_case
from snaplake.functions.numbers import lenient_double, whole_long
from snaplake.session import shared_root
from snaplake.schemas import (
    API_FIELDS, BULK_COLUMNS, BULK_SOURCE_LABEL, DOUBLE_FIELDS, LONG_FIELDS, NESTED_FIELD,
)

LINEAGE_COLUMNS = ["asset_id_param", "source_file", "ingestion_timestamp"]


def raw_file_name(request_key: Column, fetched_at: Column, response_id: Column) -> Column:
    """Name of the raw object a response is landed as:
    ``snap_<key>_<yyyyMMdd_HHmmss UTC>_<response_id>.json``.  One value per
    response and distinct across responses."""
    stamp = F.date_format(F.convert_timezone(None, F.lit("UTC"), fetched_at), "yyyyMMdd_HHmmss")
    return F.concat(F.lit("snap_"), F.coalesce(request_key, F.lit("bulk")), F.lit("_"), stamp,
                    F.lit("_"), response_id.cast("string"), F.lit(".json"))


def typed_value(source_name: str, text: Column, strict_rank: bool = False) -> Column:
    """Type one API field's text: the seven measures as lenient doubles, rank as
    a whole 64-bit number, everything else as text."""
    if source_name in DOUBLE_FIELDS:
        return lenient_double(text)
    if source_name in LONG_FIELDS:
        return whole_long(text, strict=strict_rank)
    return text


def per_asset_columns(record_keys: list[str]) -> list[str]:
    """Source field names a per-asset batch stores: the known API fields, then
    any other top-level field (sorted), never the nested field."""
    extras = sorted(k for k in record_keys if k not in API_FIELDS and k != NESTED_FIELD)
    return API_FIELDS + extras


def per_asset_rows(records: DataFrame, record_keys: list[str], *, strict_rank: bool = False,
                   keep_ids: bool = False, lineage: list[Column] | None = None) -> DataFrame:
    """Typed per-asset rows with lineage.

    ``records`` comes from ``accepted_records(..., profile="per_asset")``.
    Known fields are typed, other fields become snake_case text columns, the
    nested field is dropped, and lineage columns name the requested key, the raw
    object and the fetch time.  Column names that collide after snake-casing are
    an error.
    """
    names = per_asset_columns(record_keys)
    mapping = {n: snake_case(n) for n in names}
    check_collisions({**mapping, **{c: c for c in LINEAGE_COLUMNS}})
    rec = F.col("rec")
    cols = [typed_value(n, rec.getItem(n), strict_rank).alias(mapping[n]) for n in names]
    lineage = lineage or [
        F.col("request_key").alias("asset_id_param"),
        raw_file_name(F.col("request_key"), F.col("fetched_at"), F.col("response_id")).alias("source_file"),
        F.col("fetched_at").alias("ingestion_timestamp"),
    ]
    ids = [F.col("response_id"), F.col("pos")] if keep_ids else []
    return records.select(*ids, *cols, *lineage)


def lowered_record(rec: Column) -> Column:
    """The record with trimmed, lower-cased field names.  Two names that become
    equal make the map build fail (Spark rejects duplicate map keys)."""
    return F.transform_keys(rec, lambda k, _v: lower_name_col(k))


def bulk_text_columns(records: DataFrame) -> list[Column]:
    """The 12 API fields of a bulk record, as text, under lower-cased names."""
    low = lowered_record(F.col("rec"))
    return [low.getItem(lower_name(n)).alias(lower_name(n)) for n in API_FIELDS]


def audit_columns(fetched_at: Column) -> list[Column]:
    """Load time, its UTC date and the constant source label."""
    return [
        fetched_at.alias("ingestion_timestamp"),
        utc_date(fetched_at).alias("ingestion_date"),
        F.lit(BULK_SOURCE_LABEL).alias("source"),
    ]


def bulk_conformed_text(records: DataFrame) -> DataFrame:
    """Bulk records forced into the fixed 15-column layout, fields as text;
    missing fields are NULL, nested and unknown ones dropped.  Keeps
    ``response_id`` and ``pos`` to identify rows."""
    return records.select("response_id", "pos", *bulk_text_columns(records),
                          *audit_columns(F.col("fetched_at")))


def bulk_rows(records: DataFrame) -> DataFrame:
    """Typed bulk rows in the 15 storage columns."""
    low = lowered_record(F.col("rec"))
    typed = [typed_value(n, low.getItem(lower_name(n))).alias(lower_name(n)) for n in API_FIELDS]
    return records.select(*typed, *audit_columns(F.col("fetched_at"))).select(*BULK_COLUMNS)


def record_text_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """``response_id, pos`` and one text column per field name (exact key)."""
    return records.select("response_id", "pos",
                          *[F.col("rec").getItem(n).alias(n) for n in names])


def flatten_records(responses: DataFrame) -> DataFrame:
    """One row per leaf of each accepted record: ``response_id, pos, path, value``.

    Paths join object keys with dots; any non-object value is a leaf (arrays
    stay whole) and an empty object has no leaf.  Scalars keep their text as
    written (bare numbers are quoted before parsing); arrays are rendered as
    compact JSON of the original value; JSON null gives NULL.  Objects are
    expanded one level per step, and steps repeat until no object is left, so
    any depth is handled exactly.  Each level is checkpointed into the
    session's shared folder, which bounds the plan's lineage and makes the
    emptiness test per level cheap.
    """
    shared_root(responses.sparkSession)  # makes sure a checkpoint folder is set
    obj_t, arr_t = "map<string,variant>", "array<variant>"
    rows = responses.select(
        "response_id",
        J.Body("body").reason("status").alias("reason"),
        J.record_variants(J.quote_bare_numbers("body")).alias("q"),
        J.record_variants("body").alias("v"),
    ).filter(F.col("reason") == J.OK)
    level = rows.select(
        "response_id",
        F.posexplode("q").alias("pos", "qv"),
        "v",
    ).select(
        "response_id", F.col("pos").cast("int").alias("pos"), F.lit(None).cast("string").alias("path"),
        "qv", F.try_element_at("v", F.col("pos") + 1).alias("vv"),
    )
    leaves = []
    while True:
        level = level.select(
            "response_id", "pos", "path",
            F.explode(F.try_variant_get("qv", "$", obj_t)).alias("k", "qc"),
            F.try_variant_get("vv", "$", obj_t).alias("vmap"),
        ).select(
            "response_id", "pos",
            F.when(F.col("path").isNull(), F.col("k"))
            .otherwise(F.concat(F.col("path"), F.lit("."), F.col("k"))).alias("path"),
            F.col("qc").alias("qv"),
            F.try_element_at("vmap", F.col("k")).alias("vv"),
        ).checkpoint()
        is_obj = F.try_variant_get("qv", "$", obj_t).isNotNull()
        is_arr = F.try_variant_get("qv", "$", arr_t).isNotNull()
        leaves.append(level.filter(~is_obj).select(
            "response_id", "pos", "path",
            F.when(F.is_variant_null("qv"), F.lit(None).cast("string"))
            .when(is_arr, F.to_json("vv"))
            .otherwise(F.try_variant_get("qv", "$", "string")).alias("value"),
        ))
        level = level.filter(is_obj)
        if level.isEmpty():
            break
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out
