"""Text cleaning expressions for customer attributes.

All functions return ``Column`` expressions that run inside the JVM, so they
stay in whole-stage code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` treats as whitespace: ASCII
# controls TAB..CR and FS..US, space, NEL, no-break space, Ogham space mark,
# the U+2000..U+200A spaces, line/paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# Lower-cased country spellings and the canonical label each one maps to.
CANONICAL_COUNTRIES = {
    "uk": "UK",
    "germany": "Germany",
    "france": "France",
    "spain": "Spain",
    "netherlands": "Netherlands",
    "italy": "Italy",
}


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, NBSP, U+3000...)."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, the empty string, or a value made only of whitespace."""
    return c.isNull() | F.regexp_like(c, F.lit(f"^{WHITESPACE_CLASS}*$"))


def title_case(c: Column) -> Column:
    """Title-case each maximal run of letters, keeping other characters.

    Spark's ``initcap`` only starts a new word after a space, so
    ``guinea-bissau`` would become ``Guinea-bissau``. Splitting the value into
    letter and non-letter runs and capitalising each run matches the usual
    title-case rule (``Guinea-Bissau``, ``Côte D'Ivoire``).
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def canonical_country(c: Column) -> Column:
    """Strip, then map known spellings to their label; title-case the rest.

    NULL stays NULL. Cleaning an already clean value leaves it unchanged.
    """
    stripped = strip_whitespace(c)
    lowered = F.lower(stripped)
    expr = None
    for key, label in CANONICAL_COUNTRIES.items():
        cond = lowered == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(title_case(stripped))


def fill_blank(c: Column, default: str) -> Column:
    """Replace NULL, empty or whitespace-only values; keep others untrimmed."""
    return F.when(is_blank(c), F.lit(default)).otherwise(c)
