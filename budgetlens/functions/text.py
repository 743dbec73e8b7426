"""Column expressions for printed text: amounts and ministry labels.

Everything here returns a ``Column`` built from Spark SQL functions, but for
``fold_accents`` and so ``normalize_label``, which are meant for distinct labels.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from budgetlens.session import ship_package

# Characters Python's ``str.isspace`` treats as white space, as one Java
# regex character class (Java's ``\s`` alone is ASCII-only).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


@pandas_udf(StringType())
def _without_marks(text: pd.Series) -> pd.Series:
    return text.map(lambda s: "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)),
                    na_action="ignore")


def fold_accents(col: Column) -> Column:
    """NFKD decomposition followed by removal of combining marks.

    Spark SQL has no such function, so this runs in Arrow batches; apply it
    to distinct labels, not to every line.
    """
    ship_package()
    return _without_marks(col)


def strip_whitespace(col: Column) -> Column:
    """Trim Unicode white space at both ends, as Python's ``str.strip``."""
    return F.regexp_replace(
        col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def squish_whitespace(col: Column) -> Column:
    """Collapse each run of Unicode white space to one space and trim.

    Case and accents are kept.
    """
    return F.trim(F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " "))


def normalize_label(col: Column) -> Column:
    """Comparable form of a printed label.

    null → ''; trim; white-space runs → one space; NFKD without combining
    marks; en and em dashes → '-'; trailing dots dropped; trim; upper case.
    Typographic apostrophes are kept.
    """
    s = F.coalesce(col, F.lit(""))
    s = squish_whitespace(s)
    s = fold_accents(s)
    s = F.translate(s, "–—", "--")
    s = F.regexp_replace(s, "\\.+$", "")
    s = F.trim(s)
    return F.upper(s)


# An amount is an optional minus, ASCII digits, and an optional fraction.
AMOUNT_PATTERN = "^-?[0-9]+(\\.[0-9]+)?\\z"


def parse_amount(col: Column) -> Column:
    """Printed amount → DOUBLE, or null when it is not a plain decimal.

    Trims white space, deletes ASCII apostrophes, spaces and U+00A0, turns
    commas into dots, then accepts only ``-?digits(.digits)?``. A bare cast
    would also accept ``1e3``, ``+5`` or ``NaN``, hence the pattern guard.
    """
    s = F.translate(strip_whitespace(col), ",'  ", ".")
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast("double"))


def is_blank(col: Column) -> Column:
    """True for null or text that is empty after trimming white space."""
    return col.isNull() | (strip_whitespace(col) == "")
