"""Unicode-aware text tidying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS: \s then covers every Unicode white
# space character (tab, newline, CR, U+00A0, U+2000..U+200A, U+3000, ...),
# unlike trim(), which strips ASCII spaces only.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty after a Unicode trim (null stays null)."""
    return F.length(unicode_trim(col)) == 0


def case_fold(col: Column) -> Column:
    """Full case folding: sharp s becomes ss, ligatures their letters, final sigma a sigma.

    Upper case spells such letters out.  The dotless i would become a dotted one there,
    so it stands aside as a private character.  Putting it back between the two changes
    of case also keeps Spark from merging them.
    """
    spelled = F.upper(F.translate(F.lower(col), "ı", "\ue000"))
    return F.translate(F.lower(F.translate(spelled, "\ue000", "ı")), "ς", "σ")


def tidy_name(col: Column) -> Column:
    """Collapse white-space runs to one space, trim and case-fold."""
    return case_fold(unicode_trim(F.regexp_replace(col, _SPACE_RUN, " ")))
