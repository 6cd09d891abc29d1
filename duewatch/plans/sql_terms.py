"""DuckDB expression builders shared by the SQL definitions."""

FIRST_DUE = "DATE '2018-01-01'"
AS_OF = "DATE '2025-06-30'"

WHITESPACE_PATTERN = r"[\t\n\v\f\r\x85\p{Z}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_DATETIME_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_amount(text: str) -> str:
    """Parse a currency string as a decimal."""
    stripped = trim_whitespace(f"replace({text}, 'R$', '')")
    normalized = f"if({text} LIKE '%,%', replace(replace({stripped}, '.', ''), ',', '.'), {stripped})"
    return f"try_cast(regexp_extract({normalized}, '^{_NUMBER_PATTERN}$') AS DECIMAL(18, 2))"


def parse_iso_date(text: str) -> str:
    """Parse the date part of an ISO 8601 string, without time zone conversion."""
    return f"try_cast(regexp_extract(trim({text}, ' '), '^{_ISO_DATETIME_PATTERN}$')[:10] AS DATE)"


def parse_day_first_date(text: str) -> str:
    """Parse a DD/MM/YYYY string as a date."""
    date_text = rf"regexp_extract(trim({text}, ' '), '^\d\d/\d\d/\d{{4}}$')"
    return f"if({date_text} LIKE '%0000', NULL, try_strptime({date_text}, '%d/%m/%Y')::DATE)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a UTC timestamp."""
    iso = f"regexp_extract(trim({text}, ' '), '^{_ISO_DATETIME_PATTERN}$')"
    has_offset = f"regexp_matches({iso}, '(Z|[+-]..:..)$')"
    return f"if({has_offset}, {to_utc(f'try_cast({iso} AS TIMESTAMPTZ)')}, try_cast({iso} AS TIMESTAMP))"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {timestamp})"


def total(amounts: str, condition: str = "true") -> str:
    """Sum the amounts matching `condition` as an exact decimal, defaulting to 0."""
    return f"coalesce(sum({amounts}) FILTER ({condition}), 0)::DECIMAL(38, 2)"


def aging_bucket(age_days: str) -> str:
    """Map an age in days to its aging bucket."""
    return f"""CASE WHEN {age_days} <= 30 THEN '0-30' WHEN {age_days} <= 60 THEN '31-60'
                    WHEN {age_days} <= 90 THEN '61-90' ELSE '91+' END"""


def json_object(text: str) -> str:
    """Parse a string as JSON, returning null unless it is a valid JSON object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def extract_customer_field(value: str, field_name: str) -> str:
    """Extract a field from an embedded customer object, or return a non-object value as text."""
    return f"if(json_type({value}) = 'OBJECT', {value} ->> '{field_name}', {value} ->> '$')"


def hyphenate_uuid(digits: str) -> str:
    """Format 32 hex digits as an 8-4-4-4-12 UUID."""
    return (
        rf"regexp_replace({digits}, '(.{{8}})(....)(....)(....)(.*)', '\1-\2-\3-\4-\5')"
    )


def normalize_id(text: str) -> str:
    """Format a user-entered ID as a UUID if it has 32 hex digits; otherwise trim it."""
    digits = f"regexp_replace({text}, '[^0-9a-fA-F]', '', 'g')"
    return f"coalesce(if(length({digits}) = 32, {hyphenate_uuid(digits)}, {trim_whitespace(text)}), '')"


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return f"regexp_extract({path}, '[^/]*$')"


def parent(path: str) -> str:
    """Return the parent folder of a path, or `/` for a top-level entry."""
    return f"if(regexp_full_match({path}, '/[^/]*'), '/', regexp_extract({path}, '(?s)(.*)/', 1))"
