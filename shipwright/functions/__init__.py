"""Column expressions: missing-value tests, text features, encodings, numeric features.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from shipwright.functions.missing import blank_to_null, is_missing, is_known, known_value
from shipwright.functions.text import TITLE_WORDS, extract_title, extract_deck, has_cabin
from shipwright.functions.encoding import binary_encode, ordinal_encode, poly_contrasts

__all__ = [
    "blank_to_null", "is_missing", "is_known", "known_value",
    "TITLE_WORDS", "extract_title", "extract_deck", "has_cabin",
    "binary_encode", "ordinal_encode", "poly_contrasts",
    
]
