"""Text-derived passenger features: title and deck."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorific titles recognised in names, in the priority order of the extraction
# pattern: at one position the earlier word wins (so "Mrs" yields "Mr" unanchored).
TITLE_WORDS = [
    "Mr", "Mrs", "Miss", "Master", "Don", "Rev", "Dr", "Mme", "Ms",
    "Major", "Lady", "Sir", "Mlle", "Col", "Capt", "Countess", "Jonkheer",
]

_ALTERNATION = "|".join(TITLE_WORDS)
#: Unanchored: the leftmost position where any listed word starts.
TITLE_PATTERN = f"({_ALTERNATION})"
#: Anchored: a listed word not preceded by a letter or digit and followed by a full stop.
TITLE_PATTERN_ANCHORED = f"(?<![\\p{{L}}\\p{{N}}])({_ALTERNATION})(?=\\.)"


def extract_title(name, anchored: bool = False) -> Column:
    """The first listed title found in ``name``; NULL when none matches or name is NULL.

    Java regular expressions try alternatives left to right at each position, so
    the match is the leftmost position and, there, the earliest listed word.
    """
    col = F.col(name) if isinstance(name, str) else name
    pattern = TITLE_PATTERN_ANCHORED if anchored else TITLE_PATTERN
    return F.regexp_substr(col, F.lit(pattern))


def extract_deck(cabin, unknown: str = "U") -> Column:
    """First character of the cabin as stored; ``unknown`` where the cabin is NULL or ''."""
    col = F.col(cabin) if isinstance(cabin, str) else cabin
    return F.coalesce(F.nullif(F.substring(col, 1, 1), F.lit("")), F.lit(unknown))


def has_cabin(cabin) -> Column:
    """1 where a cabin is recorded, 0 where it is NULL or ''."""
    col = F.col(cabin) if isinstance(cabin, str) else cabin
    return F.when(col.isNull() | (col == F.lit("")), F.lit(0)).otherwise(F.lit(1))
