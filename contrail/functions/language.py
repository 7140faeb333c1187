"""Language routing: which reviews go to a translator, pass through, or are unsupported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH = "english"
TRANSLATE, PASS_THROUGH, UNSUPPORTED = "translate", "english", "unsupported"

# Supported language names and the code a translator expects for each, matched exactly
# and case-sensitively. 'japanese' maps to 'jp' and 'chinese' to 'zh-tw'.
DEFAULT_LANGUAGE_CODES = {
    "portuguese": "pt", "spanish": "es", "italian": "it", "french": "fr",
    "arabic": "ar", "german": "de", "chinese": "zh-tw", "turc": "tr",
    "indian": "hi", "dutch": "nl", "japanese": "jp", "greek": "el",
}


def route(language: Column, code: Column) -> Column:
    """'translate' when the language has a code, 'english' for exactly 'english', else
    'unsupported' (NULL, empty, 'English', ' french' and unknown names included)."""
    return (F.when(code.isNotNull(), F.lit(TRANSLATE))
            .when(language == F.lit(ENGLISH), F.lit(PASS_THROUGH))
            .otherwise(F.lit(UNSUPPORTED)))
