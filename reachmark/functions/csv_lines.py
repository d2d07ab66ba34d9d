"""Column expressions for parsing individual lines of a CSV feed.

Lines are validated independently, so an unterminated quote cannot corrupt subsequent records.
Spark's CSV parser accepts such malformed input, so each line's structure is checked before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmark.schemas import EVENT_AS_TEXT, EVENT_FIELDS

HEADER = ",".join(EVENT_FIELDS)

# Null markers written by spreadsheet and DataFrame tools.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_EVENT_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EVENT_FIELDS) - 1}}}\z"
)
_ANY_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_NAME_PATTERN = rf'(?<![^,])"?(?:{"|".join(EVENT_FIELDS)})"?(?![^,])'


def is_header(line: Column) -> Column:
    """Check whether the line looks like a header: at least two fields are event field names."""
    passes_prefilter = line.contains("_id") | line.contains("event_")
    return passes_prefilter & (F.regexp_count(line, F.lit(_FIELD_NAME_PATTERN)) >= 2)


def parse_header_layout(header: Column) -> Column:
    """Return a struct of the header's ``width`` and 1-based event field positions (0 if absent)."""
    names = F.transform(_extract_raw_fields(header), _unquote)
    positions = [
        F.array_position(names, name).cast("int").alias(name) for name in EVENT_FIELDS
    ]
    return F.struct(F.size(names).alias("width"), *positions)


def split_by_layout(line: Column, layout: Column) -> Column:
    """Parse a line like ``split_fields``, using a header layout. Missing fields are null."""

    def select_event_fields(fields: Column) -> Column:
        event_fields = [
            _unquote(F.get(fields, layout[name] - 1)).alias(name)
            for name in EVENT_FIELDS
        ]
        return F.when(F.size(fields) == layout["width"], F.struct(*event_fields))

    return F.when(
        line.rlike(_ANY_RECORD_PATTERN),
        F.transform(F.array(_extract_raw_fields(line)), select_event_fields)[0],
    )


def split_records(text: Column) -> Column:
    """Split file contents into records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(r'(?:"[^"]*+"|[^"\r\n]++|")++'), 0)


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_record(line: Column) -> Column:
    """Check that the line is neither empty nor the header, regardless of its position in the file."""
    return ~line.isin("", HEADER)


def split_fields(line: Column) -> Column:
    """Parse a line into a struct of untrimmed strings, or null unless it has exactly five fields."""
    fields = F.from_csv(line, EVENT_AS_TEXT.simpleString(), CSV_DIALECT)
    return F.when(line.rlike(_EVENT_RECORD_PATTERN), fields)


def null_if_missing(
    field: Column, null_values: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Replace empty strings and exact matches of ``null_values`` with null."""
    return F.when(~field.isin("", *null_values), field)
