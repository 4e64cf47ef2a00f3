"""Text rules: missing-value tokens, numbers written as text, status, e-mail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing value when it is the whole field.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None")

# Address that stands in for a buyer whose e-mail is missing.
PLACEHOLDER_EMAIL = "unknown@client.com"

# A signed or unsigned decimal number, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Unicode whitespace: ASCII whitespace, the separator categories (spaces
# such as the no-break space, line and paragraph separators) and U+0085.
# An explicit class is much faster than Java's (?U) flag.
_SPACE = r"[\s\p{Z}\x{85}]"

# The same number, allowing Unicode whitespace around it; group 1 is the number.
TRIMMED_DECIMAL_PATTERN = rf"^{_SPACE}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_SPACE}*$"

# Unicode whitespace at either end of a string.
EDGE_SPACE_PATTERN = rf"^{_SPACE}+|{_SPACE}+$"

# Inserted after each non-letter so that initcap starts a new word there.
_RUN_MARK = "\u0000 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null when the text is null or exactly one of the missing-value tokens.

    Looking the text up in an array takes less generated code than ``isin``.
    With many columns that decides whether the JVM compiles it.
    """
    c = _col(c)
    tokens = F.array(*[F.lit(token) for token in MISSING_TOKENS])
    return F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def parse_decimal(c: Column | str) -> Column:
    """Parse text as a double when, trimmed of Unicode whitespace, it is a
    plain decimal number, optionally signed and with an exponent.

    Anything else (``abc``, ``1d``, ``12 units``, ``inf``, ``NaN``,
    ``$19.99``, ``5%``, a missing-value token) is missing. A plain cast would
    accept ``NaN``, ``Infinity`` and a trailing ``d``, so one anchored
    pattern both checks the text and extracts the number. Text of digits and
    dots alone, which is nearly all of it, needs no pattern.
    """
    text = _col(c)
    plain = F.translate(text, "0123456789.", "") == ""
    return F.when(plain, text).otherwise(F.regexp_extract(text, TRIMMED_DECIMAL_PATTERN, 1)).try_cast("double")


def normalize_status(c: Column | str) -> Column:
    """Strip Unicode whitespace, then capitalise the first letter of each
    run of letters and lower-case the rest: ``"\\t in-TRANSIT "`` becomes
    ``"In-Transit"``.

    ``initcap`` only starts a word after a space, so a marker (NUL and a
    space) is put after every non-letter first and removed afterwards. All
    three steps are built-in expressions that stay in generated code.
    """
    stripped = strip_unicode(missing_to_null(c))
    marked = F.regexp_replace(stripped, r"([^\p{L}])", "$1" + _RUN_MARK)
    return F.replace(F.initcap(marked), F.lit(_RUN_MARK), F.lit(""))


def buyer_key(c: Column | str) -> Column:
    """A buyer: the e-mail trimmed and lower-cased; the placeholder is no buyer."""
    b = F.lower(strip_unicode(_col(c)))
    return F.when(b != F.lit(PLACEHOLDER_EMAIL), b)


def email_domain(buyer: Column | str) -> Column:
    """Text after the last '@' of a buyer key; null without '@'."""
    b = _col(buyer)
    return F.when(b.contains("@"), F.substring_index(b, "@", -1))


def mask_email(c: Column | str) -> Column:
    """Keep the first character of the local part, then ``***@`` and the
    lower-cased domain; no '@' gives ``***``; the placeholder is kept."""
    e = _col(c)
    at = F.locate("@", e)
    last_at_domain = F.substring_index(e, "@", -1)
    local_first = F.substring(e, 1, 1)
    masked = F.when(
        F.instr(e, "@") > 0,
        F.concat(F.when(at > 1, local_first).otherwise(F.lit("")), F.lit("***@"), F.lower(last_at_domain)),
    ).otherwise(F.lit("***"))
    return F.when(e.isNull(), F.lit(None).cast("string")).when(e == F.lit(PLACEHOLDER_EMAIL), e).otherwise(masked)
