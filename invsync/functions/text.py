"""Text standardisation as native column expressions.

Every helper takes and returns a ``Column`` so that it stays inside whole-stage
code generation.  Regular expressions use the ``(?U)`` flag wherever letters or
white space must be recognised beyond ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invsync.functions.columns import as_col


def trim_ws(c) -> Column:
    """Trim every kind of white space (``trim`` alone only strips spaces)."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return trim_ws(F.regexp_replace(as_col(c), r"(?U)\s+", " "))


def is_blank(c) -> Column:
    """True for null, '' and text made only of white space."""
    c = as_col(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def nonblank(c) -> Column:
    """The value itself, or null when it is blank."""
    c = as_col(c)
    return F.when(~is_blank(c), c)


def trimmed_or_null(c) -> Column:
    """The trimmed value, or null when it is blank."""
    t = trim_ws(c)
    return F.when(t != F.lit(""), t)


def title_case(c) -> Column:
    """Upper-case each letter that starts the string or follows a non-letter.

    ``initcap`` only starts words after spaces (``Hewlett-packard``), so the text
    is cut into letter and non-letter runs and each letter run is capitalised.
    The input is lower-cased first.
    """
    runs = F.regexp_extract_all(F.lower(as_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    caps = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(as_col(c).isNotNull(), F.array_join(caps, ""))


def is_single_case(c) -> Column:
    """True when the cased letters of the text are all lower or all upper."""
    c = as_col(c)
    return (c == F.lower(c)) | (c == F.upper(c))


def slugify(c) -> Column:
    """URL-safe key: lower-case, punctuation dropped, separators as '-', cut to 100."""
    s = F.lower(as_col(c))
    s = F.regexp_replace(s, r"(?U)[^\w\s-]", "")
    s = F.regexp_replace(s, r"(?U)[\s_]+", "-")
    s = F.regexp_replace(s, r"-+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.substring(s, 1, 100)


# Brand spellings that override the generic casing rule, keyed by the
# lower-cased name.
BRAND_OVERRIDES = {"vmware": "VMware", "hpe": "HPE"}


def canonical_vendor(c) -> Column:
    """Canonical display name of a vendor spelling.

    White space is collapsed; brand overrides win; mixed-case text is kept as
    written; otherwise words of up to three letters are upper-cased and every
    other word is title-cased.
    """
    name = collapse_ws(c)
    words = F.split(name, " ")
    recased = F.array_join(
        F.transform(
            words,
            lambda w: F.when(w.rlike(r"^\p{L}{1,3}$"), F.upper(w)).otherwise(title_case(w)),
        ),
        " ",
    )
    expr = F.when(name.isNull(), F.lit(None).cast("string"))
    for low, brand in BRAND_OVERRIDES.items():
        expr = expr.when(F.lower(name) == F.lit(low), F.lit(brand))
    return expr.when(name == F.lit(""), F.lit("")).when(~is_single_case(name), name).otherwise(recased)


def short_hostname(c, keep_ips: bool = True, default: str = "Unknown") -> Column:
    """First DNS label, cut to 64; dotted IPv4 text and anything with ':' stay
    whole; empty gives ``default``."""
    whole = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}$|.*:.*|" if keep_ips else ""
    name = F.substring(F.regexp_extract(trim_ws(c), f"(?s)^({whole}[^.]*)", 1), 1, 64)
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(default))


def strip_instance_port(c) -> Column:
    """Host of a metrics instance: '[v6]:port' gives v6, 'host:port' gives host."""
    return F.regexp_replace(trim_ws(c), r"^\[([^\]]+)\](:[0-9]+)?$|:[^:]*$", "$1")
