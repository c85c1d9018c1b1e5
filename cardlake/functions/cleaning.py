"""Parsing and cleaning of the text columns delivered by the raw exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = " \t\n\v\f\r"

# Accepted transaction time layouts, tried in this order; all are read as UTC.
PLAIN_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d$"
ISO_TS = r"^(\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d(?:\.\d{1,9})?)([+-])(\d{2}):(\d{2})$"
DAY_FIRST_TS = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:[0-5]\d:[0-5]\d)$"

AMOUNT_TEXT = r"^-?\d+(\.\d{0,2})?$"
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim removes spaces only)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def strip_all_ws(c: ColumnOrName) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(_col(c), r"\s+", "")


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_plain_ts(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_TS), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def parse_iso_offset_ts(c: ColumnOrName) -> Column:
    """ISO 8601 with optional fraction and a ``+HH:MM``/``-HH:MM`` offset, converted to UTC."""
    c = _col(c)
    local = F.regexp_extract(c, ISO_TS, 1).try_cast("timestamp_ntz")
    minutes = _group(c, ISO_TS, 3) * 60 + _group(c, ISO_TS, 4)
    ahead = F.when(F.regexp_extract(c, ISO_TS, 2) == "-", -minutes).otherwise(minutes)
    return F.when(c.rlike(ISO_TS), local - F.make_dt_interval(mins=ahead))


def parse_day_first_ts(c: ColumnOrName) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` as a UTC TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_TS), F.regexp_replace(c, DAY_FIRST_TS, "$3-$2-$1 $4").try_cast("timestamp_ntz"))


def parse_transaction_ts(c: ColumnOrName) -> Column:
    """The first layout that parses: plain, ISO with offset, day first; else NULL."""
    return F.coalesce(parse_plain_ts(c), parse_iso_offset_ts(c), parse_day_first_ts(c))


def clean_amount(c: ColumnOrName) -> Column:
    """Trimmed ``[-]digits[.dd]`` as decimal(10,2); anything else, or NULL, becomes 0."""
    t = trim_ws(c)
    parsed = F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(10,2)"))
    return F.coalesce(parsed, F.lit(Decimal("0.00")).cast("decimal(10,2)"))


def lenient_amount(c: ColumnOrName) -> Column:
    """Trimmed ``[-]digits[.digits]`` as a decimal, else NULL (for queries on raw text)."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(30,10)"))


def flag_from_integer(c: ColumnOrName) -> Column:
    """Trimmed text read as an integer: 0 is false, any other integer true, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), ~t.rlike(r"^[+-]?0+$"))


def flag_from_words(c: ColumnOrName) -> Column:
    """True when lower-cased trimmed text is 'true', '1' or 'yes'; false for other text; NULL stays NULL."""
    t = F.lower(trim_ws(c))
    return F.when(_col(c).isNotNull(), t.isin("true", "1", "yes"))


def split_id_list(c: ColumnOrName) -> Column:
    """Comma-separated integer ids as array<bigint>, in order with repeats; bad pieces dropped."""
    ids = F.split(_col(c), ",").try_cast("array<bigint>")  # which ignores white space around each
    return F.filter(ids, lambda x: x.isNotNull())


def number_or_null(c: ColumnOrName) -> Column:
    """Trimmed text as a double, else NULL (also for texts like ``12d``, which a cast alone would accept)."""
    text = trim_ws(c)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def clean_currency(c: ColumnOrName, decimal_type: str = "decimal(12,2)") -> Column:
    """Every '$' removed, trimmed, read as ``[-]digits[.digits]``; anything else NULL."""
    t = trim_ws(F.replace(_col(c), F.lit("$"), F.lit("")))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(decimal_type))


def extract_digits(c: ColumnOrName) -> Column:
    """Every non-digit removed (a minus too) and read as an integer; no digit left gives NULL."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(d != "", d.try_cast("bigint"))


def parse_month_name_date(c: ColumnOrName) -> Column:
    """``Mon d, yyyy`` (English month abbreviation) as a date, else NULL."""
    return F.try_to_date(_col(c), "MMM d, yyyy")


def parse_month_first_date(c: ColumnOrName) -> Column:
    """``M/d/yy`` month first; 00-69 are 20yy and 70-99 are 19yy; invalid gives NULL."""
    c = _col(c)
    p = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    yy = F.regexp_extract(c, p, 3).try_cast("int")
    year = F.when(yy < 70, yy + 2000).otherwise(yy + 1900)
    ts = F.try_make_timestamp_ntz(
        year, _group(c, p, 1), _group(c, p, 2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    )
    return F.when(c.rlike(p), ts.cast("date"))


def truncate_text(c: ColumnOrName, width: int) -> Column:
    """The first ``width`` characters; NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def concat_strict(*cols: ColumnOrName, sep: str = " ") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def tax_inclusive(price: ColumnOrName, rate: float | str | Decimal = "0.21", scale: int = 3) -> Column:
    """price x (1 + rate), exact decimal arithmetic, rounded half away from zero."""
    factor = Decimal(1) + Decimal(str(rate))
    return F.round(_col(price) * F.lit(factor), scale).cast("decimal(28,9)")


def format_currency(c: ColumnOrName) -> Column:
    """'$' and the value rounded half away from zero to two places, no thousands separator."""
    return F.concat(F.lit("$"), F.round(_col(c), 2).cast("decimal(38,2)").cast("string"))


def stable_bucket(key: ColumnOrName, n: int, seed: int = 0) -> Column:
    """An integer in 0..n-1 fixed by the key and the seed alone, however the data is split."""
    return F.pmod(F.xxhash64(F.lit(seed), _col(key)), F.lit(n)).cast("int")
