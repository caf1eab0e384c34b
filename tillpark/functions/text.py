"""Text clean-up expressions shared by staging and enrichment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer characters removed by name stripping: the Unicode White_Space property
# plus the information separators U+001C to U+001F.  Inner characters, case and
# Unicode normal form are left alone.
OUTER_SPACE = "".join(
    map(chr, [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Whole-cell texts that spreadsheet and CSV exports use for a missing value.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(c, F.lit(OUTER_SPACE))


def null_missing_tokens(c: Column) -> Column:
    """Turn a whole-cell missing-value token into NULL; other text is kept as is."""
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)
