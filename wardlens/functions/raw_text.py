"""Null detection, type validation and casting for raw string columns.

Castability is checked entirely by regex, including numeric ranges and calendar dates. A single
match therefore validates a whole row, and a job casts only the rows and columns that it keeps.

These functions take and return Spark SQL strings. The rules apply to dozens of columns at a time,
and passing a whole projection to Spark as SQL is much faster than making individual Column calls.
"""

from collections.abc import Sequence

from wardlens.schema import Field

# Values treated as null after trimming spaces. Matching is case-sensitive.
NULL_TOKENS = ("", "N/A", "Not Available", "Suppressed")

INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}

# Numbers of any magnitude. Stricter than Spark's casts, which also accept "1e0", "+1" and "1.".
_INTEGER_PATTERN = r"-?\d+(?:\.0+)?"
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"

# MM/DD dates that are valid in every year, and the leap years in which 02/29 is also valid.
_MONTH_DAY_PATTERN = (
    r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0[13578]|1[02])/31"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = rf"\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"


def _integer_range_pattern(bits: int) -> str:
    """Build a regex matching the values that fit in a signed integer of the given bit width."""
    max_value = str(2 ** (bits - 1) - 1)
    shorter_pattern = rf"\d{{1,{len(max_value) - 1}}}"
    same_length_patterns = (
        rf"{max_value[:index]}[0-{int(digit) - 1}]\d{{{len(max_value) - index - 1}}}"
        for index, digit in enumerate(max_value)
        if digit != "0"
    )
    in_range = "|".join((shorter_pattern, *same_length_patterns, max_value))
    return rf"(?:-?0*(?:{in_range})|-0*{int(max_value) + 1})(?:\.0+)?"


# Match exactly the strings castable to each type. Decimals from 99.99995 up would round to 100.
TYPE_PATTERNS = {
    "boolean": "(?i:yes|no)",
    "date": rf"(?:{_MONTH_DAY_PATTERN})/(?!0000)\d{{4}}|02/29/(?:{_LEAP_YEAR_PATTERN})",
    "decimal(6,4)": r"-?(?!0*99\.9999[5-9])0*\d{1,2}(?:\.\d+)?",
    **{
        sql_type: _integer_range_pattern(bits)
        for sql_type, bits in INTEGER_BITS.items()
    },
}


def is_present(text: str) -> str:
    """Check that the text is not a null token. Evaluates to null for null input."""
    return f"find_in_set(trim({text}), '{','.join(NULL_TOKENS)}') = 0"


def is_missing(text: str) -> str:
    return f"({is_present(text)}) IS NOT TRUE"


def is_too_long(text: str, max_length: int | str) -> str:
    """Check whether a non-missing value exceeds ``max_length`` (number or column) code points."""
    return f"(length(trim({text})) > {max_length} AND {is_present(text)})"


def clean_text(text: str) -> str:
    """Trim surrounding spaces and replace null tokens with null."""
    return f"if({is_present(text)}, trim({text}), NULL)"


def is_number(text: str, sql_type: str) -> str:
    """Check whether the text matches the type's numeric format, regardless of range."""
    if sql_type in ("boolean", "date"):
        return "false"
    return rf"trim({text}) RLIKE r'\A{_INTEGER_PATTERN if sql_type in INTEGER_BITS else _NUMBER_PATTERN}\z'"


def all_castable(fields: Sequence[Field]) -> str:
    """Check that every field is missing or castable to its type. Never evaluates to null."""
    typed_fields = [field for field in fields if field.type != "string"]
    if not typed_fields:
        return "true"
    # No valid value contains a semicolon, so an embedded delimiter correctly fails the match.
    concat_args = ", ".join(f"{field.name}, ';'" for field in typed_fields)
    patterns = (
        f"(?> *+(?:{TYPE_PATTERNS[f.type]}|{'|'.join(NULL_TOKENS)}) *+;)"
        for f in typed_fields
    )
    return rf"concat_ws('', {concat_args}) RLIKE r'\A{''.join(patterns)}\z'"


def cast_text(text: str, sql_type: str) -> str:
    """Cast text already validated as missing or castable. Invalid input does not raise an error.

    Decimals round half away from zero.
    """
    value = f"trim({text})"
    if sql_type == "date":
        value = f"concat_ws('-', substr({value}, 7), left({value}, 2), substr({value}, 4, 2))"
    elif sql_type in INTEGER_BITS:
        value = f"substring_index({value}, '.', 1)"
    return f"if({is_present(text)}, try_cast({value} AS {sql_type}), NULL)"
