"""Column expressions that normalize text for term counting.

Each step is a plain Spark expression, so a whole cleaning chain compiles
into one projection over the corpus instead of one pass per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.functions.stopwords import ENGLISH_STOPWORDS

# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION = r"\p{Punct}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_whitespace(c) -> Column:
    """Collapse every run of white space to one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def remove_punctuation(c) -> Column:
    """Delete ASCII punctuation, so ``well-known`` becomes ``wellknown``."""
    return F.regexp_replace(_col(c), PUNCTUATION + "+", "")


def lowercase(c) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def remove_digits(c) -> Column:
    """Delete the digits 0-9, also inside words."""
    return F.regexp_replace(_col(c), "[0-9]+", "")


def remove_stopwords(c, words: Iterable[str] = ENGLISH_STOPWORDS) -> Column:
    """Delete whole space-separated words found in ``words`` (case-sensitive).

    The spaces around a deleted word stay, as when a word is cut out of the
    text, so leading and trailing spaces survive; a later squeeze merges them.
    """
    stop = list(words)
    return F.array_join(
        F.transform(
            F.split(_col(c), " "),
            lambda w: F.when(w.isin(stop), F.lit("")).otherwise(w),
        ),
        " ",
    )


STEPS = {
    "squeeze": squeeze_whitespace,
    "punctuation": remove_punctuation,
    "lower": lowercase,
    "stopwords": remove_stopwords,
    "digits": remove_digits,
}

BOOK_STEPS = ("squeeze", "punctuation", "lower", "stopwords", "digits", "squeeze")


def clean_text(c, steps: Sequence[str] = BOOK_STEPS) -> Column:
    """Compose the named steps, in order, into one expression."""
    out = _col(c)
    for step in steps:
        out = STEPS[step](out)
    return out


def tokens(c, min_len: int = 3) -> Column:
    """Space-separated tokens of at least ``min_len`` characters, as an array."""
    return F.filter(F.split(_col(c), " "), lambda w: F.length(w) >= min_len)


def flag_nan(c) -> Column:
    """True when the trimmed text reads as the number NaN; false otherwise.

    Text that does not parse, and null, give false; parsing never raises.
    """
    value = F.trim(_col(c).cast("string")).try_cast("double")
    return F.coalesce(F.isnan(value), F.lit(False))
