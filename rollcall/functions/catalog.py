"""Expose the column functions to Spark SQL."""

import re

from pyspark.sql import SparkSession

from rollcall.functions.arrays import GET_KEY, MODE_LAST
from rollcall.functions.fingerprint import fingerprint_udf
from rollcall.functions.ids import DECODE_INT64, ID_BUCKET, MOD_128
from rollcall.vocabulary import ID_BUCKETS

# SQL functions have fixed parameter types. For other element types, see ``with_any_types``.
_DEFINITIONS = {
    "mode_last(items ARRAY<STRING>)": MODE_LAST.format(items="items"),
    "get_key(entries ARRAY<STRUCT<key: STRING, value: BIGINT>>, wanted STRING)": GET_KEY.format(
        entries="entries", wanted="wanted"
    ),
    "decode_int64(raw BINARY)": DECODE_INT64.format(raw="raw"),
    "mod_uint128(raw BINARY, divisor BIGINT, signed_halves BOOLEAN DEFAULT false)": MOD_128.format(
        raw="raw", divisor="divisor", base="if(signed_halves, -10, 10)"
    ),
    f"id_bucket(id STRING, buckets INT DEFAULT {ID_BUCKETS})": ID_BUCKET.format(
        id="id", buckets="buckets"
    ),
}

# Inline versions of the two array functions, whose types are inferred from their arguments.
_GENERIC_TEMPLATES = {
    "mode_last": f"transform(array({{}}), _items -> {MODE_LAST.format(items='_items')})[0]",
    "get_key": """zip_with(array({}), array({}), (_entries, _wanted) ->
        get(filter(_entries, _entry -> _entry.key = _wanted), 0).value)[0]""",
}
# Matches comments and quoted text (as opaque tokens), calls to inline, parentheses and commas.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(--[^\n]*|/\*.*?\*/|\br'[^']*'|\br"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
    rf"|(?<![\w.])(?:{'|'.join(_GENERIC_TEMPLATES)})\s*\(|[(),])",
    re.DOTALL | re.IGNORECASE,
)


def with_any_types(query: str) -> str:
    """Inline the ``mode_last`` and ``get_key`` calls in a query so that they work on any type.

    Spark inlines SQL functions in the same way, but only after casting to their declared types.
    """
    # One entry per unclosed parenthesis: its opening token and the arguments parsed so far.
    stack = [("", [""])]
    for token in _SQL_TOKEN_PATTERN.split(query):
        if re.fullmatch(r"\w*\s*\(", token):
            stack.append((token, [""]))
        elif token == ",":
            stack[-1][1].append("")
        elif token == ")" and len(stack) > 1:
            expanded = _expand_call(*stack.pop())
            stack[-1][1][-1] += expanded
        else:
            stack[-1][1][-1] += token
    return "".join(open_token + ",".join(arguments) for open_token, arguments in stack)


def _expand_call(open_token: str, arguments: list[str]) -> str:
    name = open_token[:-1].strip().lower()
    if not name:
        return f"({','.join(arguments)})"
    if len(arguments) != (expected := _GENERIC_TEMPLATES[name].count("{}")):
        raise ValueError(f"{name} takes {expected} arguments, not {len(arguments)}")
    return _GENERIC_TEMPLATES[name].format(*arguments)


def register_functions(spark: SparkSession) -> None:
    """Register the SQL functions in this session. Spark inlines all but ``fingerprint64``."""
    for signature, body in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    spark.udf.register("fingerprint64", fingerprint_udf())
