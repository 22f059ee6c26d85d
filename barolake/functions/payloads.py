"""Column expressions for parsing untrusted JSON and generating event IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from barolake.schemas import TEXT, schema_of

# If the schema has a string field with this name, Spark stores malformed input in it.
CORRUPT_RECORD_COLUMN = "_unread"

# Disable allowNonNumericNumbers so that "NaN" is not parsed as a number.
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_json(text: Column | str, schema: StructType | str) -> Column:
    """Parse a JSON object. Mistyped fields are null, as are all fields of malformed JSON."""
    text = col(text) if isinstance(text, str) else text
    # Spark returns a partial result for JSON truncated right after a nested field's name.
    has_closing_brace = text.endswith("}") | text.rlike(r"\}\s+\z")
    return from_json(when(has_closing_brace, text), schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column | str) -> Column:
    """Return whether the string is one complete JSON object, regardless of its fields."""
    parsed = parse_json(text, schema_of(**{CORRUPT_RECORD_COLUMN: TEXT}))
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream use.

    Predicate pushdown inlines projected expressions into the filter, so three null checks would
    parse a payload four times. Wrapping the expression in a generator blocks the pushdown.
    """
    return explode(array(expr))


def event_id(city: Column | str, timestamp_str: Column | str) -> Column:
    """Return the hex SHA-256 of ``city|timestamp_str``, the ID used by both ingestion paths."""
    return sha2(concat(city, lit("|"), timestamp_str), 256)
