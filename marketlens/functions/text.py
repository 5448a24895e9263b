"""Text normalisation.

Spark's ``trim`` removes only the space character.  Input labels also carry
tabs, non-breaking spaces and other Unicode white space, so stripping uses an
explicit class: ASCII controls tab to carriage return, the separators U+001C to
U+001F, next-line U+0085 and every Unicode separator (category Z).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping the ends of a label.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def normalize_label(c: Column | str) -> Column:
    """Lower-case and strip a label such as a status, city or state."""
    return strip_space(F.lower(F.col(c) if isinstance(c, str) else c))
