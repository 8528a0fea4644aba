"""Expressions for parsing and normalizing raw and quoted fields of comma-delimited lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click file timestamp format, as a Spark datetime pattern and as a regex for the first field.
CLICK_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_CLICK_TIME_FIELD = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ(,|\z)"

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'


def raw_field(line: Column | str, index: int) -> Column:
    """Split a line on every comma and return field ``index`` (0-based), or null if out of range."""
    return F.get(F.split(line, ","), index)


def click_columns_sql(line: str) -> list[str]:
    """Return SQL expressions that parse ``time,user`` into ``click_timestamp`` and ``user_id``.

    Unparseable fields become null. Using SQL strings lets catalog views and DataFrames share
    one definition. The format is checked explicitly because Spark's parsers also accept
    lowercase letters, fractional seconds and UTC offsets.
    """
    user_expr = f"substring_index(substring_index({line}, ',', 2), ',', -1)"
    return [
        f"CASE WHEN {line} RLIKE r'{_CLICK_TIME_FIELD}'"
        f" THEN try_cast(substring_index({line}, ',', 1) AS TIMESTAMP_LTZ) END AS click_timestamp",
        rf"CASE WHEN contains({line}, ',') AND {user_expr} NOT IN ('', r'\N')"
        f" THEN {user_expr} END AS user_id",
    ]


def is_csv_record(line: Column, width: int) -> Column:
    """Check whether a line has exactly ``width`` CSV fields with valid quoting."""
    return line.rlike(_csv_record_pattern(width))


def csv_field(line: Column, index: int, width: int) -> Column:
    """Return field ``index`` (0-based) unquoted; null if it is empty or the line is malformed."""
    raw_value = F.regexp_extract(line, _csv_record_pattern(width), index + 1)
    unquoted = F.regexp_replace(raw_value, r'^"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))


def _csv_record_pattern(width: int) -> str:
    return "^" + ",".join([_CSV_FIELD] * width) + r"\z"


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, then lowercase, trim and collapse repeated spaces."""
    # Spark has no NFC function. Text below U+0300 is already in NFC and stays in the JVM.
    nfc_udf = F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")
    nfc_name = F.coalesce(nfc_udf(F.when(name.rlike(r"[^\x00-\u02FF]"), name)), name)
    return F.regexp_replace(F.trim(F.lower(nfc_name)), " {2,}", " ")


def normalize_number(text: Column) -> Column:
    """Trim a string and strip its leading zeros if it contains only digits."""
    return F.regexp_replace(F.trim(text), r"^(?=[0-9]+\z)0+(?!\z)", "")
