"""Strict parsing of JSON transaction payloads.

``from_json`` alone is too permissive for a fraud system: it ignores text after the closing brace,
coerces numbers to strings, and cannot report why a field is null. It also rejects a whole object
when one value fails to convert. Rewriting every value as a string tagged with its JSON type solves
these problems, but is several times more expensive. Every payload is therefore parsed with the
transaction schema first, and only ambiguous results are reparsed. No conversion can fail in the
second pass, so whether a payload counts as an object does not depend on the requested fields.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import INFINITY, finite_or_null, let, inline_structs, struct
from riskloom.schemas import MONEY_FIELDS, TEXT_FIELDS, TRANSACTION_SCHEMA, to_ddl

# Metadata columns that `with_parsed_fields` adds alongside the parsed fields.
IS_OBJECT_COL = "_is_object"
MEMBERS_COL = "_members"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damaged')"""
# Possible first characters of a number, array or boolean that `from_json` coerced to a string.
_BARE_VALUE_STARTS = '0123456789-[tf"'
# Match a string (even if unterminated) and a number that is not used as an object key.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_PATTERN = (
    r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)|NaN|-?Infinity)(?!\s*+:)"
)


def with_parsed_fields(df: DataFrame, payload: str, fields: Sequence[str]) -> DataFrame:
    """Add the given transaction fields, parsed from a JSON string or binary column.

    A field is null if it is missing, mistyped or non-finite. ``IS_OBJECT_COL`` indicates whether
    the payload is exactly one complete JSON object. If any field is mistyped or non-finite,
    ``MEMBERS_COL`` holds the raw values of all the fields; see :func:`member_as`.
    """
    text = f"string({payload})"
    schema = to_ddl(
        {name: TRANSACTION_SCHEMA[name] for name in fields} | {"damaged": "string"}
    )
    typed_values = {name: f"_typed.{name}" for name in fields}
    fast_path_expr = struct(**typed_values, _is_object="true", _members="NULL")
    strict_struct = struct(
        **{name: _strict_value(name) for name in fields},
        _is_object=f"{MEMBERS_COL} IS NOT NULL",
        _members=MEMBERS_COL,
    )
    fallback_expr = let(MEMBERS_COL, _members(text, fields), strict_struct)
    parse_expr = f"if({_is_exact_parse('_typed', payload, fields)}, {fast_path_expr}, {fallback_expr})"
    typed_df = df.selectExpr(
        "*", f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS}) AS _typed"
    )
    parsed_df = typed_df.selectExpr("*", f"{parse_expr} AS _parsed")
    return parsed_df.selectExpr("*", inline_structs("_parsed")).drop(
        "_typed", "_parsed"
    )


def _is_exact_parse(typed_col: str, payload: str, fields: Sequence[str]) -> str:
    """Check that the first pass had no errors, coercions or trailing text other than a newline."""
    suffix_length = f"if(endswith(string({payload}), '\\n'), 2, 1)"
    prefix = f"string(substr(binary({payload}), 1, octet_length({payload}) - {suffix_length}))"
    start_codes = ", ".join(str(ord(character)) for character in _BARE_VALUE_STARTS)
    fallback_conditions = [
        f"{typed_col} IS NULL OR {typed_col}.damaged IS NOT NULL",
        f"contains({prefix}, '}}')",
        f"NOT is_valid_utf8(string({payload}))",
        *(
            f"ascii({typed_col}.{name}) IN ({start_codes})"
            for name in fields
            if name in TEXT_FIELDS
        ),
        *(
            f"abs({typed_col}.{name}) >= {INFINITY}"
            for name in fields
            if name in MONEY_FIELDS
        ),
    ]
    return f"({' OR '.join(fallback_conditions)}) IS NOT TRUE"


def _members(text: str, fields: Sequence[str]) -> str:
    """Parse fields into a struct of type-tagged strings; null unless the text is one JSON object.

    Strings, including keys, are prefixed with a colon; numbers are suffixed with one and quoted.
    The text is parsed as the first element of an array. A sentinel in the second position confirms
    there is no trailing content. The sentinel is the text's own hash, so the text cannot spoof it.
    """
    element_schema = ", ".join(
        [*(f"`:{name}`: string" for name in fields), "marker: string"]
    )
    tagged = f"""regexp_replace(try_validate_utf8({text}), r'{_STRING_PATTERN}|{_NUMBER_PATTERN}', '"$2:$1"')"""
    sentinel = f"string(xxhash64({text}))"
    envelope = f"""from_json(
        concat('{{"items":[', {tagged}, ',{{"marker":"', {sentinel}, '"}}]}}'),
        'items array<struct<{element_schema}>>, damaged string', {_STRICT_JSON_OPTIONS})"""
    is_single_object = (
        f"framed.damaged IS NULL AND get(framed.items, 1).marker = {sentinel}"
    )
    return let(
        "framed", envelope, f"if({is_single_object}, get(framed.items, 0), NULL)"
    )


def _strict_value(name: str) -> str:
    value = member_as(name, TRANSACTION_SCHEMA[name])
    return finite_or_null(value) if name in MONEY_FIELDS else value


def member_as(name: str, data_type: str) -> str:
    """Extract a ``MEMBERS_COL`` field as ``data_type``; null if its JSON type does not match."""
    member = f"{MEMBERS_COL}.`:{name}`"
    if data_type == "string":
        return f"if(startswith({member}, ':'), substr({member}, 2), NULL)"
    pattern = r"-?\d+" if data_type == "int" else r"[\w.+-]+"
    return rf"try_cast(regexp_extract({member}, r'\A({pattern}):\z') AS {data_type})"


def member_text(name: str) -> str:
    """Extract a string or numeric ``MEMBERS_COL`` field as text; null for other JSON types."""
    return (
        rf"regexp_substr({MEMBERS_COL}.`:{name}`, r'(?s)(?<=\A:).+|\A[\w.+-]+(?=:\z)')"
    )


def is_missing(name: str) -> str:
    """Check whether a parsed field was absent or JSON null, as opposed to invalid."""
    return f"({name} IS NULL AND {MEMBERS_COL}.`:{name}` IS NULL)"


def encode(columns: Iterable[str]) -> str:
    """Serialise the columns as a UTF-8 encoded JSON object, including null fields."""
    text = f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    return f"cast({text} AS binary)"
