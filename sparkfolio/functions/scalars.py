"""Scalar Column expressions.

Every function takes and returns ``Column`` objects built from ``pyspark.sql.functions``, so they
stay inside whole-stage code generation. Text-to-number parsing never raises: bad text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and ASCII digits, white space allowed around it.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A plain decimal number: optional sign, digits with an optional fraction, white space around.
DECIMAL_NUMBER_PATTERN = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$"
# A JSON number as printed by a JSON reader, with an exponent if it is very large or small.
JSON_NUMBER_PATTERN = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# A URL: letters, '://', dot-separated host labels ending in a label of letters, optional port
# and path, which may hold spaces but no line break. Case is ignored.
URL_PATTERN = r"(?i)^[a-z]+://([a-z0-9-]+[.])+[a-z]+(:[0-9]+)?(/[^\n]*)?\z"
# An email address: the part before '@', and one label of its host.
EMAIL_NAME_PATTERN = r"^[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+\z"
HOST_LABEL_PATTERN = r"^[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\z"
# Label format of post dates, such as '05 March, 2023'.
DATE_LABEL_FORMAT = "dd MMMM, yyyy"
# Arrows of an upward and a downward move in alert messages.
ARROW_UP = "\U0001F4C8"
ARROW_DOWN = "\U0001F4C9"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c) -> Column:
    """Text read as a 64-bit whole number; anything else (``''``, ``'1.5'``, ``'1,234'``) is NULL."""
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def decimal_number(c, dtype: str = "double") -> Column:
    """Text read as a decimal number of type ``dtype``; other text is NULL."""
    return F.regexp_extract(_col(c), DECIMAL_NUMBER_PATTERN, 1).try_cast(dtype)


def json_number(c, dtype: str = "double") -> Column:
    """A JSON number's text as type ``dtype``, exponents included; other text is NULL."""
    return F.regexp_extract(_col(c), JSON_NUMBER_PATTERN, 1).try_cast(dtype)


def percent(num, den) -> Column:
    """``num / den * 100`` in true division; NULL when an operand is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def date_only(c) -> Column:
    """The date part of a timestamp."""
    return F.to_date(_col(c))


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without time zone; malformed text fails the job."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def date_label(c) -> Column:
    """A date printed like ``05 March, 2023`` (English month names)."""
    return F.date_format(_col(c), DATE_LABEL_FORMAT)


def parse_date_label(c) -> Column:
    """A ``05 March, 2023`` label read back as a date; unreadable labels give NULL."""
    return F.try_to_timestamp(_col(c), F.lit(DATE_LABEL_FORMAT)).cast("date")


def split_first(c, sep: str = ",") -> tuple[Column, Column]:
    """Text before and after the first ``sep``.

    Without a separator the first part is the whole text and the second NULL. Spaces are kept.
    """
    c = _col(c)
    at = F.instr(c, sep)
    before = F.when(at > 0, F.substring_index(c, sep, 1)).otherwise(c)
    after = F.when(at > 0, c.substr(at + F.lit(len(sep)), F.length(c)))
    return before, after


def part_from_right(c, n: int, sep: str = ",") -> Column:
    """The ``n``-th part counting from the right when split on ``sep`` only; missing or empty is NULL."""
    parts = F.split(_col(c), "\\Q" + sep + "\\E", -1)
    return F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))


def recode_yes_no(c) -> Column:
    """``Y`` to ``Yes`` and ``N`` to ``No``, ignoring case and trailing spaces; others unchanged."""
    c = _col(c)
    key = F.upper(F.rtrim(c))
    return F.when(key == "Y", F.lit("Yes")).when(key == "N", F.lit("No")).otherwise(c)


def normalize_symbol(c) -> Column:
    """A ticker as typed, trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def rounded_move(change_pct) -> Column:
    """Percent change rounded half to even to a whole number."""
    return F.bround(_col(change_pct), 0).cast("bigint")


def move_arrow(change) -> Column:
    """Up arrow for a rise, down arrow for a fall, NULL for no change."""
    change = _col(change)
    return F.when(change > 0, F.lit(ARROW_UP)).when(change < 0, F.lit(ARROW_DOWN))


def dollars(c) -> Column:
    """Money printed as ``$1,234.50``: rounded half up to cents, comma-grouped, ``$-`` for negatives."""
    return F.concat(F.lit("$"), F.format_number(F.round(_col(c), 2), 2))


def alert_message(symbol, arrow, abs_pct, title, description) -> Column:
    """The three-line alert text; NULL parts print as empty text."""
    def text(x):
        return F.coalesce(_col(x).cast("string"), F.lit(""))
    return F.concat(text(symbol), F.lit(": "), text(arrow), text(abs_pct), F.lit("%\nHeadline: "),
                    text(title), F.lit(". \nBrief: "), text(description))


def is_blank(c) -> Column:
    """True when the text is NULL or holds only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def is_url(c) -> Column:
    """True when the text is an absolute URL with a dotted host (see ``URL_PATTERN``)."""
    return F.coalesce(_col(c).rlike(URL_PATTERN), F.lit(False))


def is_email(c) -> Column:
    """True when the text, white space around it aside, is an email address; ``a@b`` is one."""
    parts = F.split(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""), "@", -1)
    labels = F.split(F.get(parts, F.lit(1)), "[.]", -1)
    return F.coalesce((F.size(parts) == 2) & F.get(parts, F.lit(0)).rlike(EMAIL_NAME_PATTERN)
                      & F.forall(labels, lambda label: label.rlike(HOST_LABEL_PATTERN)), F.lit(False))


def is_json(c) -> Column:
    """True when the whole text is one JSON value; an object may repeat a key.

    A lone value stays the only one inside a list and inside an object, which rules out text after
    it. Those readers also take single quotes, so a text with one must pass the strict parser too.
    """
    c = _col(c)
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1))
    return F.coalesce(alone & (~c.contains("'") | F.try_parse_json(c).isNotNull()), F.lit(False))


def recode(c, mapping: dict[str, str], case_sensitive: bool = False) -> Column:
    """Replace values found in ``mapping`` (ignoring case and trailing spaces unless asked);
    other values are unchanged."""
    c = _col(c)
    key = F.rtrim(c) if case_sensitive else F.upper(F.rtrim(c))
    out = None
    for old, new in mapping.items():
        probe = old.rstrip(" ") if case_sensitive else old.rstrip(" ").upper()
        out = (F.when(key == probe, F.lit(new)) if out is None else out.when(key == probe, F.lit(new)))
    return c if out is None else out.otherwise(c)


def first_present(a, b) -> Column:
    """``a`` when present, else ``b``."""
    return F.coalesce(_col(a), _col(b))


def format_amount(c, prefix: str = "") -> Column:
    """A number printed with thousands separators and two decimals (rounded half up), after
    ``prefix``."""
    return F.concat(F.lit(prefix), F.format_number(F.round(_col(c), 2), 2))


def signed_trade(side, shares, price) -> Column:
    """The effect of a trade: ``struct(shares_delta, cash_delta)``. A buy adds shares and spends
    shares times price; a sell does the reverse."""
    side, shares, price = _col(side), _col(shares), _col(price)
    sign = F.when(side == "buy", F.lit(1)).when(side == "sell", F.lit(-1))
    return F.struct((sign * shares).alias("shares_delta"),
                    (-sign * shares.cast("decimal(20,0)") * price).alias("cash_delta"))


def move_signal(change, change_pct, threshold: int = 5) -> Column:
    """``struct(rounded_pct, arrow, fires)`` of a day-over-day move."""
    rounded = rounded_move(change_pct)
    return F.struct(rounded.alias("rounded_pct"), move_arrow(change).alias("arrow"),
                    F.coalesce(F.abs(rounded) > threshold, F.lit(False)).alias("fires"))
