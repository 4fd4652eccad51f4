"""Parse loosely typed JSON values.

The same value may be quoted in one export file and unquoted in another. Values are therefore
parsed as ``VARIANT`` and rendered with :func:`as_text` or :func:`as_json`. A variant would round a
number that has an exponent or over 38 digits, so such numbers are *escaped* as sentinel-delimited
strings, which only the functions in this module distinguish from ordinary strings.

The parsers for ids, numbers, flags, dates and timestamps take the rendered text and return null
for anything that does not match their format, whether or not the session runs in ANSI mode.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    map_keys,
    nullif,
    octet_length,
    overlay,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rlike,
    rtrim,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

# Numbers have at most 18 integer and 10 fractional digits. This leaves enough precision for sums
# and differences to stay exact; results are widened to AMOUNT_DECIMAL_TYPE as the last step.
NUMBER_DECIMAL_TYPE = "decimal(28,10)"
AMOUNT_DECIMAL_TYPE = "decimal(38,10)"

_ID_PATTERN = r"[0-9]{1,18}"
_NUMBER_PATTERN = r"-?[0-9]{1,18}(\.[0-9]{1,10})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_BOOLEAN_PATTERN = r"(?i:true|yes|1|false|no|0)"

# Fast path: most stored values are already in their rendered form and need no parsing.
_PLAIN_STRING_PATTERN = r'\A"[^"\\\x00-\x1F]*+"\z'
_PLAIN_LITERAL_PATTERN = (
    r"\A(?:true|false|(?!-0\z)-?(?:0|[1-9][0-9]*+)(?:\.[0-9]*[1-9])?)\z"
)

# Match the start of a non-empty array or object, and rendered values that count as empty.
_NON_EMPTY_CONTAINER_PATTERN = r"\A\s*+[\[{]\s*+[^\]}]"
_EMPTY_CONTENT_PATTERN = r"\A( *|\[\]|\{\})\z"

# Cheap pre-check for numbers that a double would round; only matching text is tokenized.
_WIDE_NUMBER_PATTERN = r"[0-9.](?:[eE][-+]?[0-9]++\s*+(?:[,\]}]|\z)|[0-9.]{38})"
_JSON_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
_HUGE_EXPONENT_PATTERN = r"[eE][-+]?0*[1-9][0-9]{4}"
# A number used as a key is tokenized with its colon, so it stays unescaped and malformed.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-+0-9.eE]++(?:\s*+:)?|[^-+0-9.eE"]++|"'

# Text of this size or larger may exceed the limit of Spark's variant parser.
_LARGE_VALUE_BYTES = 4 << 20

# A random token that does not occur in the input. It delimits escaped numbers, and is appended to
# wrapped text as an end marker to verify that the parser consumed all of it.
_NUMBER_SENTINEL = secrets.token_hex(6)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str((1 << 31) - 1),
}


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once, however often ``func`` uses it."""
    return get(transform(array(value), func), 0)


def parse_json_permissive(text: Column, data_type: str) -> Column:
    """Parse JSON text into ``struct<body, fits>``, with nulls in ``body`` for schema mismatches.

    On its own, ``from_json`` ignores content after the first value and accepts a single object
    as an array. Wrapping the text in an object detects both cases: the text is one complete value
    only if the parsed wrapper has exactly its two expected keys.
    """

    def unwrap(parsed: Column) -> Column:
        is_complete = map_keys(parsed["parts"]) == lit(["body", _NUMBER_SENTINEL])
        is_valid = is_complete & isnull(parsed["error"])
        return struct(parsed["parts"]["body"].alias("body"), is_valid.alias("fits"))

    body = _escape_wide_numbers(text) if "VARIANT" in data_type else text
    wrapped = concat(
        lit('{"parts":{"body":'), body, lit(f',"{_NUMBER_SENTINEL}":null}}}}')
    )
    schema = f"parts MAP<STRING, {data_type}>, error STRING"
    return bind(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON text as ``data_type``; return null on malformed text or any schema mismatch."""
    return bind(
        parse_json_permissive(text, data_type),
        lambda parsed: when(parsed["fits"], parsed["body"]),
    )


def parse_variant(text: Column | str) -> Column:
    """Parse JSON text as a variant; return null if it is truncated or has trailing content.

    A well-formed value that is too large for a variant fails the job instead of becoming null.
    """
    text = col(text) if isinstance(text, str) else text
    value = bind(
        try_parse_json(
            concat(lit("["), _escape_wide_numbers(text), lit(f',"{_NUMBER_SENTINEL}"]'))
        ),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _NUMBER_SENTINEL,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )
    is_large_value = _is_large(text) & isnotnull(parse_json_strict(text, "STRING"))
    message = concat(
        lit("a JSON value is too large to read; it starts with "), text[1:200]
    )
    return coalesce(value, when(is_large_value, raise_error(message)))


def as_text(value: Column) -> Column:
    """Render a variant as text; JSON null becomes null.

    Strings are unquoted, numbers use plain notation without trailing fractional zeros, and arrays
    and objects become compact JSON with sorted keys. Exponents beyond 9999 are left as written.
    """
    return replace(
        _unescape_nested_numbers(_extract(value, "string")), lit(_NUMBER_SENTINEL)
    )


def as_json(value: Column) -> Column:
    """Serialize a variant, or a map of variants, to JSON text."""
    return _unescape_nested_numbers(to_json(value))


def json_as_text(text: Column | str) -> Column:
    """Render stored JSON text like :func:`as_text`; return null unless it is one complete value.

    Numbers keep full precision, even beyond what a decimal or double can represent, and strings
    may be of any length.
    """

    def parse_and_render(text: Column) -> Column:
        is_string = ltrim(text, lit(" \t\n\r")).startswith('"')
        large_string = when(
            is_string & _is_large(text), parse_json_strict(text, "STRING")
        )
        return large_string.otherwise(as_text(parse_variant(text)))

    text = col(text) if isinstance(text, str) else text
    return (
        when(text.rlike(_PLAIN_STRING_PATTERN), substring(text, 2, length(text) - 2))
        .when(text.rlike(_PLAIN_LITERAL_PATTERN), text)
        .otherwise(bind(text, parse_and_render))
    )


def has_content(text: Column) -> Column:
    """Check whether stored JSON text renders as something other than spaces, ``[]`` or ``{}``.

    Non-empty arrays and objects are only checked for well-formedness, which is much cheaper than
    rendering them. This check has no size limit.
    """
    is_large_value = _is_large(text) & isnotnull(parse_json_strict(text, "STRING"))
    is_well_formed = when(is_large_value, True).otherwise(
        isnotnull(parse_variant(text))
    )
    is_non_empty = coalesce(
        ~json_as_text(text).rlike(_EMPTY_CONTENT_PATTERN), lit(False)
    )
    return when(text.rlike(_NON_EMPTY_CONTAINER_PATTERN), is_well_formed).otherwise(
        is_non_empty
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    text = _extract(value, "string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_SENTINEL),
        text,
    )


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return _extract(value, "array<variant>")


def get_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if there is no such object or field."""
    return try_variant_get(value, f"$.{name}", "variant")


def get_field_text(value: Column, name: str) -> Column:
    """Return a field of a JSON object as text."""
    return as_text(get_field(value, name))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: null, boolean, number, string, array or object."""
    first_char = substring(as_json(value), 1, 1)
    return (
        when(isnull(first_char) | (first_char == "n"), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def as_id(text: Column | str) -> Column:
    """Parse 1 to 18 digits as an integer, so ``7``, ``"7"`` and ``" 007"`` are the same id."""
    return _cast_if_matches(text, _ID_PATTERN, "bigint")


def as_number(text: Column | str) -> Column:
    """Parse a plain decimal number; values such as ``1,200`` and ``5%`` become null."""
    return _cast_if_matches(text, _NUMBER_PATTERN, NUMBER_DECIMAL_TYPE)


def as_flag(text: Column | str) -> Column:
    """Parse true/yes/1 or false/no/0 as a boolean, ignoring case."""
    return _cast_if_matches(text, _BOOLEAN_PATTERN, "boolean")


def as_date(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def as_timestamp(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SS`` timestamp without a time zone."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces; blank text becomes null."""
    return nullif(trim(text), lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for matching; blank text becomes null."""
    return lower(trim_to_null(text))


def _extract(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _is_large(text: Column) -> Column:
    return octet_length(text) >= _LARGE_VALUE_BYTES


def _escape_wide_numbers(text: Column) -> Column:
    """Replace numbers that the parser would round with sentinel-delimited decimal strings."""

    def escape_token(token: Column) -> Column:
        digits = when(token.rlike(_HUGE_EXPONENT_PATTERN), token).otherwise(
            _to_plain_decimal(token)
        )
        quoted = concat(
            lit(f'"{_NUMBER_SENTINEL}'), digits, lit(f'{_NUMBER_SENTINEL}"')
        )
        is_wide = token.rlike(_JSON_NUMBER_PATTERN) & token.rlike(_WIDE_NUMBER_PATTERN)
        return when(is_wide, quoted).otherwise(token)

    def escape_text(text: Column) -> Column:
        tokens = transform(
            regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), escape_token
        )
        return when(text.rlike(_WIDE_NUMBER_PATTERN), array_join(tokens, "")).otherwise(
            text
        )

    return bind(text, escape_text)


def _unescape_nested_numbers(text: Column) -> Column:
    return replace(
        replace(text, lit(f'"{_NUMBER_SENTINEL}')), lit(f'{_NUMBER_SENTINEL}"')
    )


def _to_plain_decimal(number: Column) -> Column:
    """Expand scientific notation by shifting the decimal point, and strip redundant zeros."""
    parts = (
        regexp_extract(number, _JSON_NUMBER_PATTERN, group) for group in range(1, 5)
    )
    sign, integer, fraction, exponent = parts
    shift = coalesce(exponent.try_cast("int"), lit(0))
    digits = concat(
        repeat(lit("0"), 1 - shift), integer, fraction, repeat(lit("0"), shift)
    )
    shifted = overlay(
        digits, lit("."), length(integer) + greatest(shift, lit(1)) + 1, 0
    )
    trimmed = regexp_replace(rtrim(shifted, lit("0")), r"\A0+(?=[0-9])|\.\z", "")
    return regexp_replace(concat(sign, trimmed), r"\A-0\z", "0")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(rlike(trimmed, lit(rf"\A{pattern}\z")), trimmed.try_cast(data_type))
