"""Strict parsing of counts, JSON documents and CSV files stored in string columns."""

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'


def parse_bigint(text: str, allow_point_zero: bool = False) -> str:
    """Parse 1 to 18 ASCII digits as a bigint, else null. ``allow_point_zero`` accepts spreadsheet-style ``3.0``."""
    suffix_pattern = r"(?:\.0)?" if allow_point_zero else ""
    return rf"try_cast(regexp_extract({text}, r'\A([0-9]{{1,18}}){suffix_pattern}\z', 1) AS bigint)"


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse ``text`` as a struct or array of structs; null unless it is exactly one complete value of that type.

    ``from_json`` alone returns partial results for truncated documents and ignores anything after the first value. To
    detect both, the text is wrapped in an array between two markers, and the result must have exactly three elements.
    Each marker holds the hash of the text, so the input cannot spoof it. Parsed structs have an extra ``_marker`` field.
    """
    is_array = data_type.startswith("array<")
    marker = f"""concat('{"[" * is_array}{{"_marker":', xxhash64({text}), '}}{"]" * is_array}')"""
    envelope = f"""concat('{{"parts":[', {marker}, ',', {text}, ',', {marker}, ']}}')"""
    schema_with_marker = data_type.replace("struct<", "struct<_marker: bigint, ", 1)
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parts = (
        f"from_json({envelope}, 'parts array<{schema_with_marker}>', {options}).parts"
    )
    start_marker, end_marker = (
        f"get(get(it, {i}), 0)._marker" if is_array else f"get(it, {i})._marker"
        for i in (0, 2)
    )
    is_complete = f"size(it) = 3 AND {start_marker} = xxhash64({text}) AND {end_marker} = {start_marker}"
    return f"transform(array({parts}), it -> if({is_complete}, it[1], NULL))[0]"


def parse_csv_header(file_text: str) -> str:
    """Extract the column names from the first line of a CSV file."""
    return rf"split(regexp_extract(coalesce({file_text}, ''), r'\A(?:[^\r\n]++|\r(?!\n))*+', 0), ',')"


def csv_records(file_text: str) -> str:
    """Split a CSV file into records, skipping the header and blank lines. Quoted line breaks stay in their record."""
    return (
        f"filter({_extract_csv_records(file_text)}, (line, i) -> i > 0 AND line != '')"
    )


def split_csv_records(text: str) -> str:
    """Split a headerless CSV chunk into records, as in :func:`csv_records`."""
    return f"array_remove({_extract_csv_records(text)}, '')"


def csv_has_unclosed_quote(record: str) -> str:
    """Check whether the last field of a record has an unclosed quote."""
    return rf"""({record} RLIKE r'\A(?:{_CSV_FIELD},)*+"{_QUOTED_CONTENT}\z')"""


def split_csv_fields(record: str) -> str:
    """Split a CSV record into fields without unquoting them."""
    return f"regexp_extract_all(concat(',', {record}), r',({_CSV_FIELD})', 1)"


def csv_field_is_unclosed(field: str) -> str:
    """Check whether a field has an unclosed quote."""
    return rf"""({field} RLIKE r'\A"{_QUOTED_CONTENT}\z')"""


def unquote_csv_field(field: str) -> str:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = rf"""replace(regexp_replace({field}, r'\A"({_QUOTED_CONTENT})"', '$1'), '""', '"')"""
    return f"""if({field} IN ('', '""'), NULL, if(startswith({field}, '"'), {unquoted}, {field}))"""


def _extract_csv_records(text: str) -> str:
    return rf"regexp_extract_all({text}, r'({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)', 1)"
