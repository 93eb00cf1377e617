"""JSON helpers for landed response bodies.

A response body is accepted when it is one JSON object whose ``data`` member is
a non-empty array of records.  Two parsers are used:

* the VARIANT parser (``try_parse_json``) classifies bodies and extracts typed
  records in one pass;
* ``from_json`` over a body whose bare numbers were first quoted gives every
  record field's text exactly as written.  Spark re-renders unquoted numbers
  (``1902290000.0`` becomes ``1.90229E9``), so inspection queries that report
  field texts quote bare numbers first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes of a landed response, in the order they are tested.
TRANSPORT_ERROR = "transport_error"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
EMPTY_BODY = "empty_body"
NO_RECORDS = "no_records"
OK = "ok"

# Matches, from where the previous match ended (\G), any run of string literals
# and non-number characters followed by one bare JSON number.  String literals
# are consumed whole, so digits inside strings are never touched; possessive
# quantifiers keep the scan linear.
BARE_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)"
)

END_MARK = f"end_{uuid.uuid4().hex}"
NO_LIMIT = {"maxStringLen": str(2**31 - 1)}
RECORD_TEXTS_SCHEMA = "struct<data: array<map<string,string>>>"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_bare_numbers(body: Column | str) -> Column:
    """Rewrite a JSON text so that every bare number becomes a string literal
    holding the number's text as written."""
    return F.regexp_replace(_as_column(body), BARE_NUMBER_PATTERN, '$1"$2"')


def _with_end(text: Column) -> Column:
    """The text in an array with a second member, which nobody else can have put there.

    Spark's parsers ignore what follows a document.  If the text is more or less than
    one document, the array doesn't come out as these two members.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":""}}]'))


def parsed_body(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is not one valid JSON document.

    It is also NULL when an object repeats a key or the document exceeds Spark's
    size limit for a VARIANT; see :class:`Body` for a reading without these limits.
    """
    both = F.try_variant_get(F.try_parse_json(_with_end(_as_column(body))), "$", "array<variant>")
    marked = F.try_variant_get(F.get(both, F.lit(1)), f"$.{END_MARK}", "string").isNotNull()
    return F.when((F.size(both) == 2) & marked, F.get(both, F.lit(0)))


def top_object(v: Column) -> Column:
    """The top-level object's members, NULL when the document is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def data_array(v: Column) -> Column:
    """The ``data`` member when it is an array, else NULL."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def last_values(record: Column) -> Column:
    """A record's fields with each key once; of a repeated key the last value counts."""
    keys, entries = F.map_keys(record), F.map_entries(record)
    once = F.array_distinct(keys)
    last = lambda key: F.element_at(F.filter(entries, lambda entry: entry["key"] == key), -1)["value"]
    return F.when(F.size(once) == F.size(keys), record).otherwise(F.map_from_arrays(once, F.transform(once, last)))


class Body:
    """What a response body holds, as columns.

    Bodies are read as a VARIANT.  The few that it can't hold (a repeated key, a very
    large document) are read again with ``from_json``, which has no such limits.
    """

    def __init__(self, body: Column | str):
        text = _as_column(body)
        self.value = parsed_body(text)
        both = F.from_json(_with_end(text), f"array<struct<{END_MARK}: string>>", NO_LIMIT)  # skips all other members
        whole = (F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull() & F.get(both, F.lit(1))[END_MARK].isNotNull()
        records = F.from_json(text, RECORD_TEXTS_SCHEMA, NO_LIMIT).getField("data")
        stamp = F.from_json(text, "struct<timestamp: bigint>", NO_LIMIT).getField("timestamp")
        # Number of members, NULL unless the body is one JSON object.  One read again has some; how many doesn't matter.
        self.n_members = self._either(F.size(top_object(self.value)), F.when(whole, F.lit(1)))
        self.n_records = self._either(F.array_size(data_array(self.value)), F.array_size(records))
        # Records of ``data`` as maps of field name to text.  Numbers keep their value but not their spelling.
        self.records = self._either(F.try_variant_get(self.value, "$.data", "array<map<string,string>>"),
                                    F.transform(records, last_values))
        # The integer member ``timestamp`` (epoch milliseconds), else NULL.
        self.timestamp = self._either(envelope_timestamp(self.value), stamp)

    def _either(self, usual: Column, again: Column) -> Column:
        return F.when(self.value.isNotNull(), usual).otherwise(again)

    def reason(self, status: Column | str) -> Column:
        """Reason code of a response from its status and body; first match wins."""
        s, members = _as_column(status), self.n_members
        return (
            F.when(s.isNull(), F.lit(TRANSPORT_ERROR))
            .when(s != 200, F.lit(HTTP_ERROR))
            .when(members.isNull() | (members < 0), F.lit(MALFORMED))
            .when(members == 0, F.lit(EMPTY_BODY))
            .when(F.coalesce(self.n_records, F.lit(0)) <= 0, F.lit(NO_RECORDS))
            .otherwise(F.lit(OK))
        )


def record_variants(body: Column | str) -> Column:
    """The members of ``data`` as VARIANTs.  Of a body that is too large for one VARIANT, each is parsed for itself."""
    texts = F.from_json(_as_column(body), "struct<data: array<string>>", NO_LIMIT).getField("data")
    return F.coalesce(data_array(parsed_body(body)), F.transform(texts, F.try_parse_json))


def exact_records(body: Column | str) -> Column:
    """Records of ``data`` as maps of field name to the field's text exactly as
    written (strings verbatim, numbers as written, nested values as JSON)."""
    return F.transform(F.from_json(quote_bare_numbers(body), RECORD_TEXTS_SCHEMA, NO_LIMIT).getField("data"), last_values)


def envelope_timestamp(v: Column) -> Column:
    """The envelope's integer ``timestamp`` member (epoch milliseconds); NULL
    when absent or not a JSON integer."""
    member = F.try_variant_get(v, "$.timestamp", "variant")
    is_integer = F.schema_of_variant(member).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_integer, F.try_variant_get(v, "$.timestamp", "bigint"))
