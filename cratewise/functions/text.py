"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` alone removes only U+0020.

    Trimming against a character set is slow, so values that start and end with visible ASCII skip it.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def slugify(text: Column) -> Column:
    """Convert a label to a lowercase slug of letters, numbers and underscores for use in column names."""
    underscored = F.translate(F.lower(strip(text)), " -", "__")
    return F.coalesce(
        empty_to_null(F.regexp_replace(underscored, r"[^\p{L}\p{N}_]", "")),
        F.lit("unknown"),
    )
