"""SQL expressions for splitting a CSV record and casting its fields.

``from_csv`` is only reliable for well-formed lines. It treats missing and empty fields the same,
although quarantine logic must distinguish them; it parses ``15d`` as a number; and a single line
with too many commas fails the whole job. All other lines are therefore parsed field by field.
"""

from collections.abc import Iterable

from riskloom.functions.sql import finite_or_null

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fields without quotes or padding, with numbers too short to overflow.
_SIMPLE_FIELD_PATTERNS = {
    "int": r"-?\d{1,9}+",
    "double": r"-?\d{1,30}+\.?+\d{0,30}+",
    "string": r"[ -!#-+\--~]*+",
}


def is_simple_record(line: str, data_types: Iterable[str]) -> str:
    """Match a line of simple fields of the given types. A non-matching line may still be valid."""
    return rf"({line} RLIKE r'\A{','.join(_SIMPLE_FIELD_PATTERNS[data_type] for data_type in data_types)}\z')"


def fields(line: str) -> str:
    """Split a record into a field array, stripping enclosing quotes and unescaping doubled ones."""
    return rf"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1),
            f -> if(f RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', replace(substr(f, 2, length(f) - 2), '""', '"'), f)),
        split({line}, ','))"""


def parse_int(text: str) -> str:
    """Parse a 32-bit integer; null if invalid. Ignores surrounding spaces and rejects ``12.0``."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS int), NULL)"


def parse_double(text: str) -> str:
    """Parse a finite double; null if invalid. A plain cast would accept ``15d`` and ``0x1p3``."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_field(text: str, data_type: str) -> str:
    """Parse a field as ``data_type``; null if it is empty or malformed."""
    if data_type == "string":
        return f"nullif({text}, '')"
    return parse_int(text) if data_type == "int" else parse_double(text)
