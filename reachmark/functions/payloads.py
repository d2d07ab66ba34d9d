"""Serialize and parse the JSON payloads of dead-letter records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reachmark.functions.values import ColumnOrName
from reachmark.schemas import EVENT_FIELDS, TEXT, schema

# Keep null fields in the payload, since they are usually the reason for the rejection.
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Captures everything up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'

# Spark returns numbers and objects as JSON text, indistinguishable from strings. Before parsing,
# prefix every string, including keys, with a letter that no other JSON value can start with.
_STRING, _TAG = r'"((?:[^"\\]++|\\.)*+)"', "s"

# Spark stops parsing at an object's closing brace. To detect trailing content, parse the payload
# as the first element of an array whose second element must be this untagged sentinel.
_END_MARKER = "_end_of_payload"
_ELEMENT_SCHEMA = schema(
    **dict.fromkeys([*(_TAG + name for name in EVENT_FIELDS), _END_MARKER], TEXT)
)
_WRAPPER_SCHEMA = schema(elements=ArrayType(_ELEMENT_SCHEMA), _corrupt_record=TEXT)


def to_payload(*cols: ColumnOrName) -> Column:
    """Serialize columns to a JSON object, preserving nulls and microsecond timestamp precision."""
    return F.to_json(F.struct(*cols), _WRITE_OPTIONS)


def from_payload(payload: ColumnOrName) -> Column:
    """Parse a payload into a struct of the five event fields as strings.

    Return null unless the payload is exactly one complete JSON object. Missing and non-string
    fields are null. A bare ``NaN``, which DataFrame tools write for missing values, is parsed as
    ``null``.
    """
    tagged = F.regexp_replace(
        F.regexp_replace(payload, _BARE_NAN_PATTERN, "$1null"), _STRING, f'"{_TAG}$1"'
    )
    wrapped = F.concat(
        F.lit('{"elements":['), tagged, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    parsed_once = F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS))
    return F.transform(parsed_once, _extract_event_fields)[0]


def _extract_event_fields(wrapper: Column) -> Column:
    event = F.get(wrapper["elements"], 0)
    marker = F.get(wrapper["elements"], 1)[_END_MARKER]
    is_valid = (
        wrapper["_corrupt_record"].isNull() & event.isNotNull() & marker.isNotNull()
    )
    fields = [
        _extract_tagged_string(event[_TAG + name]).alias(name) for name in EVENT_FIELDS
    ]
    return F.when(is_valid, F.struct(*fields))


def _extract_tagged_string(field: Column) -> Column:
    return F.when(field.startswith(_TAG), F.substr(field, F.lit(len(_TAG) + 1)))
