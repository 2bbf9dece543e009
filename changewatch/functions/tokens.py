"""Line tokenization for the threshold monitor's token counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: ASCII whitespace and the plus sign.
SEPARATORS = " \t\n\x0b\f\r+"


def tokens(line: Column) -> Column:
    """Split ``line`` into an array of tokens.

    The line is split at every separator, so leading and consecutive separators produce empty tokens, which are
    counted like any other. Trailing empty tokens are dropped. An empty line yields one empty token; null lines
    and lines containing only separators yield none.
    """
    trimmed = F.rtrim(line, F.lit(SEPARATORS))
    has_tokens = (trimmed != "") | (line == "")
    return F.when(has_tokens, F.split(trimmed, f"[{SEPARATORS}]")).otherwise(F.array())
