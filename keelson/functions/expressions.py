"""Column builders for cleansing, conforming and checking warehouse data.

Every function here returns a ``Column`` made only of Spark built-ins, so it
stays inside whole-stage code generation and can be combined freely inside a
single ``select``.  NULL handling follows SQL: a comparison with a NULL operand
is not true, so rows whose predicate is NULL are never reported as offending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Code maps of the cleansing rules: normalized source code -> label.
# Each key is compared with UPPER(TRIM(value)); several codes may share a label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Total Sales"}
# Country aliases: a trimmed value equal to a key, ignoring case, becomes the label.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "n/a"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Join key for text keys that match ignoring letter case and trailing spaces."""
    return F.upper(F.rtrim(col(c)))


def is_padded(c: Column | str) -> Column:
    """True when a value has a leading or trailing U+0020 space; NULL is never padded."""
    c = col(c)
    return c.startswith(" ") | c.endswith(" ")


def any_of(predicates: Sequence[Column]) -> Column:
    """OR over predicates, with SQL semantics (NULL or-ed with false stays NULL)."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Closed code map on UPPER(TRIM(c)); NULL, blank and unknown codes give ``default``."""
    norm = F.upper(F.trim(col(c)))
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code.upper())
    expr = None
    for label, codes in by_label.items():
        cond = norm.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def standardize_value(
    c: Column | str, aliases: Mapping[str, str], missing: str = UNKNOWN
) -> Column:
    """Open value map: known aliases are replaced (ignoring case after trimming spaces),
    NULL or blank gives ``missing`` and anything else passes through trimmed."""
    t = F.trim(col(c))
    expr = F.when(t.isNull() | (t == ""), F.lit(missing))
    upper = F.upper(t)
    for alias, label in aliases.items():
        expr = expr.when(upper == alias.upper(), F.lit(label))
    return expr.otherwise(t)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Removes one leading ``prefix`` matched in any letter case; else unchanged."""
    c = col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substr(c, F.lit(n + 1))
    ).otherwise(c)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Deletes every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def category_id(product_key: Column | str) -> Column:
    """Characters 1-5 of a raw product key with every '-' replaced by '_'."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """Raw product key from character 7 to the end (empty when shorter)."""
    return F.substr(col(product_key), F.lit(7))


def int_to_date(c: Column | str) -> Column:
    """``yyyyMMdd`` integer to date: 0, NULL, a decimal text not eight characters long
    or an impossible calendar date gives NULL.

    Eight characters and positive means 10000000..99999999.  Year, month and day are
    taken arithmetically and checked against the calendar before ``make_date``, which
    is only evaluated for valid dates; no string is built or parsed per row.
    """
    c = col(c)
    y = F.floor(c / 10000).cast("int")
    m = (F.floor(c / 100) % 100).cast("int")
    d = (c % 100).cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = c.between(10_000_000, 99_999_999) & m.between(1, 12) & (d >= 1) & (d <= month_days)
    return F.when(valid, F.make_date(y, m, d))


def int_to_date_strict(c: Column | str) -> Column:
    """Like :func:`int_to_date`, but an impossible date inside the guard raises."""
    c = col(c)
    text = c.cast("string")
    return F.when((c != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """q*|p| when the raw amount is NULL, <= 0 or differs from q*|p|; else the amount.
    Multiplies in 64 bits; in ANSI mode a product beyond the int range is an error."""
    a, q, p = col(amount), col(qty), col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    bad = a.isNull() | (a <= 0) | (a.cast("long") != expected)
    return F.when(bad, expected.cast("int")).otherwise(a)


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is NULL or
    <= 0 (NULL when quantity is 0); else the price."""
    a, q, p = col(amount), col(qty), col(price)
    derived = F.call_function("div", a.cast("long"), F.nullif(q.cast("long"), F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived.cast("int")).otherwise(p)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is ``unknown`` or NULL, else the fallback, else ``unknown``."""
    a = col(primary)
    return F.when(a != F.lit(unknown), a).otherwise(F.coalesce(col(fallback), F.lit(unknown)))


def amount_mismatch(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Sales line arithmetic audit: amount <> quantity * price (64-bit, no abs), or any
    of the three NULL or <= 0."""
    a, q, p = col(amount), col(qty), col(price)
    return (
        (a.cast("long") != q.cast("long") * p.cast("long"))
        | a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
    )


def bad_int_date(c: Column | str, low: int = 19000101, high: int = 20500101) -> Column:
    """Raw integer date that is <= 0, not eight characters as decimal text, or outside
    [low, high]. NULL is never bad.  A positive value has eight digits exactly when it
    lies in 10000000..99999999, so no text is built per row."""
    c = col(c)
    return (c <= 0) | ~c.between(10_000_000, 99_999_999) | (c < low) | (c > high)


def text_as_sortable(c: Column, data_type: str) -> Column:
    """Renders a value as text for profiles: integers in decimal, dates yyyy-MM-dd and
    timestamps yyyy-MM-dd HH:mm:ss."""
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")
