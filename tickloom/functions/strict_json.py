"""Strict parsing of JSON payloads with Spark's built-in parser.

``from_json`` is lenient in ways that would let malformed messages through: it accepts single
quotes and a bare NaN, ignores anything after the first value, and reformats numbers that it
reads as strings. These expressions handle those cases. Typical payloads take a fast path of a few
byte comparisons and are parsed once; only unusual ones incur a second pass.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CORRUPT_RECORD_COL = "_unparsed"
_MEMBERS_COL = "_members"
_SUSPECT_COL = "_suspect"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_PATTERN = r'[^\s,:"\[\]{}]++'
_UNQUOTED_VALUE_PATTERN = r'"\s*+:\s*+[^"]'
# Matches the parser's output for a fractional number, a signed zero, an overflow or a nested value.
_REFORMATTED_VALUE_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?\z|0\z|["{\[])'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},:]|[^"\[\]{{}},:]++'
# Accumulator for the scan over an object's tokens. The depth is null once the object has ended.
_SCAN_STATE_SCHEMA = "struct<depth: int, position: int, key: string, start: int, found: map<string, string>>"


def decode_utf8(payload: Column | str) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one JSON object. Check the result with :func:`is_parsed`."""
    is_fast_path = text.startswith("{") & _first_brace_closes(text, "}")
    is_object = is_fast_path | (
        text.rlike(r"\A[ \t\r\n]*+\{") & _is_single_json_value(text)
    )
    return _parse(F.when(is_object, text), schema)


def parse_first_array_object(text: Column, schema: str) -> Column:
    """Parse the first element of a string containing exactly one JSON array that starts with an object."""
    is_fast_path = text.startswith("[{") & _first_brace_closes(text, "}]")
    is_array = is_fast_path | (
        text.rlike(r"\A[ \t\r\n]*+\[[ \t\r\n]*+\{") & _is_single_json_value(text)
    )
    # The parser stops at the end of the object that follows the opening bracket.
    after_bracket = F.substr(text.cast("binary"), F.instr(text, "[") + 1).cast("string")
    return _parse(F.when(is_array, after_bracket), schema)


def is_parsed(parsed: Column) -> Column:
    """Return whether the JSON was well-formed and every field in the schema had its declared type."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COL].isNull()


def with_raw_fields(
    df: DataFrame, text: Column, parsed: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add a column per key in ``fields``, holding a string's content or any other value verbatim from ``text``.

    All added columns are null where parsing failed. A value is extracted from the raw text only if the parser
    may have reformatted it. The rare rows that the regex cannot handle fall back to one token scan for all
    fields, in a separate projection so that the other steps still use code generation.
    """
    if not fields:
        return df
    is_valid = is_parsed(parsed)
    match_cols = {key: f"_leading_{name}" for name, key in fields.items()}
    # String-only payloads need no raw extraction. For a single field, the per-field check alone is cheaper.
    may_be_reformatted = (
        is_valid & text.rlike(_UNQUOTED_VALUE_PATTERN) if len(fields) > 1 else is_valid
    )

    def extract_with_regex(key: str) -> Column:
        return F.when(
            F.col(_SUSPECT_COL) & parsed[key].rlike(_REFORMATTED_VALUE_PATTERN),
            F.regexp_extract(text, _leading_member_pattern(key), 1),
        )

    def resolve_raw_value(key: str) -> Column:
        raw_value = F.when(
            F.col(match_cols[key]) == "", F.col(_MEMBERS_COL)[key]
        ).otherwise(F.col(match_cols[key]))
        return F.when(~raw_value.startswith('"'), raw_value).when(is_valid, parsed[key])

    needs_token_scan = reduce(
        operator.or_, (F.col(name) == "" for name in match_cols.values())
    )
    return (
        df.withColumn(_SUSPECT_COL, may_be_reformatted)
        .withColumns(
            {name: extract_with_regex(key) for key, name in match_cols.items()}
        )
        .withColumn(
            _MEMBERS_COL,
            F.when(needs_token_scan, _extract_raw_members(text, list(match_cols))),
        )
        .withColumns({name: resolve_raw_value(key) for name, key in fields.items()})
        .drop(_SUSPECT_COL, _MEMBERS_COL, *match_cols.values())
    )


def infer_first_object_schema(text: Column) -> Column:
    """Return the sorted (``name``, ``type``) fields of the object that :func:`parse_first_array_object` parses.

    The type is string, number, boolean, null, object or array. Fields are deduplicated by name.
    """
    # "1" and 1 are indistinguishable when read as strings, so prefix every JSON string with a marker letter.
    prefixed_json = F.regexp_replace(
        F.substr(text, F.instr(text, "{")), f'"({_STRING_PATTERN[1:]})', '"s$1'
    )

    def infer_field(member: Column) -> Column:
        first_char = F.left(member["value"], F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
        )
        json_type = (
            json_type.when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .otherwise("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"), json_type.alias("type")
        )

    def deduplicate_by_name(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda field, i: ~field["name"].eqNullSafe(F.get(fields, i - 1)["name"]),
        )

    members = F.map_entries(
        F.from_json(prefixed_json, "map<string, string>", _STRICT_OPTIONS)
    )
    # Pass the sorted array as a lambda argument so that it is evaluated once rather than once per field.
    return F.transform(
        F.array(F.sort_array(F.transform(members, infer_field))), deduplicate_by_name
    )[0]


def to_payload(value: Column) -> Column:
    """Serialise a struct or array as UTF-8 JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def _parse(text: Column, schema: str) -> Column:
    options = {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COL} string", options)


def _first_brace_closes(text: Column, suffix: str) -> Column:
    """Return whether the first closing brace starts ``suffix``, which rules out trailing content."""
    prefix_length = F.octet_length(F.substring_index(text, "}", 1))
    return text.endswith(suffix) & (prefix_length + len(suffix) == F.octet_length(text))


def _is_single_json_value(text: Column) -> Column:
    """Return whether the entire string is exactly one strict JSON value.

    Wraps the text in an array with its own digest as a sentinel, then checks that the digest parses as the second element.
    """
    digest = F.sha2(text, 256)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_OPTIONS), 1) == digest
    )


def _unquote(token: Column) -> Column:
    """Decode a JSON string literal."""
    return F.get(
        F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), 0
    )


def _leading_member_pattern(name: str) -> str:
    """Build the fast-path regex for a scalar value of ``name``, preceded only by scalar members with unescaped keys."""
    value_pattern = rf"{_STRING_PATTERN}|{_SCALAR_PATTERN}"
    other_member_pattern = (
        rf'\s*+(?!"{name}")"[^"\\]*+"\s*+:\s*+(?:{value_pattern})\s*+,'
    )
    return rf'\A[\s\[]*+\{{(?:{other_member_pattern})*+\s*+"{name}"\s*+:\s*+({value_pattern})'


def _extract_raw_members(text: Column, keys: Sequence[str]) -> Column:
    """Return a map from ``keys`` to their raw values in the first JSON object. Values may be nested to any depth."""
    body = F.substr(text, F.instr(text, "{"))

    def scan_token(state: Column, token: Column) -> Column:
        key = state["key"]
        start = state["start"]
        found = state["found"]
        is_top_level = state["depth"] == 1
        next_position = state["position"] + F.length(token)
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        ends_member = is_top_level & token.isin(",", "}")
        starts_member = is_top_level & key.isNull() & token.startswith('"')
        should_capture = ends_member & key.isin(*keys) & ~F.map_contains_key(found, key)
        value = F.btrim(
            F.substr(body, start + 1, state["position"] - start), F.lit(" \t\r\n")
        )
        return F.struct(
            F.when(~(is_top_level & (token == "}")), depth).alias("depth"),
            next_position.alias("position"),
            F.when(starts_member, _unquote(token)).when(~ends_member, key).alias("key"),
            F.when(is_top_level & (token == ":"), next_position)
            .otherwise(start)
            .alias("start"),
            F.when(should_capture, F.map_concat(found, F.create_map(key, value)))
            .otherwise(found)
            .alias("found"),
        )

    initial_state = F.struct(
        F.lit(0), F.lit(0), F.lit(None), F.lit(0), F.create_map()
    ).cast(_SCAN_STATE_SCHEMA)
    return F.aggregate(
        F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        lambda state: state["found"],
    )
