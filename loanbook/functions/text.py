"""Text normalization that handles all Unicode whitespace; ``trim`` and ``initcap`` only handle ASCII spaces."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"
_WORD_START = rf"(?<=[{_SPACE}\p{{Punct}}&&[^']])"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze_spaces(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space."""
    return F.regexp_replace(text, f"{_SPACE}+", " ")


def normalize_code(code_col: str, canonical_codes: Sequence[str] = ()) -> Column:
    """Trim and uppercase a status code. Values in ``canonical_codes`` skip normalization as a fast path."""
    return F.when(F.col(code_col).isin(*canonical_codes), F.col(code_col)).otherwise(
        F.upper(strip_text(code_col))
    )


def title_case(text: Column | str) -> Column:
    """Convert text to title case, treating whitespace and punctuation as word boundaries.

    Apostrophes are not word boundaries: ``l'isle-d.e.`` becomes ``L'isle-D.E.``.
    """
    words = F.split(F.lower(text), _WORD_START)
    capitalized = F.transform(
        words, lambda word: F.overlay(word, F.upper(word.substr(1, 1)), 1, 1)
    )
    return F.array_join(capitalized, "")


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
