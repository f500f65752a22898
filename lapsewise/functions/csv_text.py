"""Column expressions for decoding and parsing raw CSV bytes.

Spark's CSV reader applies one encoding and one column order to all of its files. Both vary
between export files, so the contents are decoded and split as column values instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# A quote is special only at the start of a field. All quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_PLAIN_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?+|{_PLAIN_QUOTE}|\r(?!\n))++'
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_utf8(content: Column) -> Column:
    """Check whether the entire content is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def has_bom(content: Column) -> Column:
    """Check whether the content starts with the UTF-8 byte order mark (BOM)."""
    return content.cast("string").startswith(BOM)


def decode(content: Column, use_utf8: Column) -> Column:
    """Decode bytes as UTF-8 where ``use_utf8`` is true, otherwise as Latin-1."""
    return F.when(use_utf8, content.cast("string")).otherwise(
        F.decode(content, LATIN_1)
    )


def decode_file(content: Column) -> Column:
    """Decode a file as UTF-8 and strip any leading BOM, falling back to Latin-1 if invalid."""
    use_utf8 = is_utf8(content)
    without_bom = F.substr(content.cast("string"), F.lit(2))
    return F.when(has_bom(content) & use_utf8, without_bom).otherwise(
        decode(content, use_utf8)
    )


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def tidy_header(name: Column) -> Column:
    """Normalize a header name by trimming whitespace and converting to uppercase."""
    return F.upper(
        F.regexp_replace(name, rf"\A{_WHITE_SPACE}++|{_WHITE_SPACE}++\z", "")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
