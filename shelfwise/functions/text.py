"""Text clean-up for names, codes and channels.

Spacing clean-up and lower-casing stay JVM-side.  Full Unicode NFKC
normalisation and case folding have no built-in Spark function, so they run as
an Arrow-batched pandas UDF over whole columns.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def squeeze_spaces(col: Column) -> Column:
    """Trim the ends and collapse each inner run of white space to one space.

    ``(?U)`` makes ``\\s`` match Unicode white space such as no-break spaces,
    not only ASCII.
    """
    collapsed = F.regexp_replace(col, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def tidy_channel(col: Column) -> Column:
    """Channel label with spacing cleaned up and lower-cased; null stays null."""
    return F.lower(squeeze_spaces(col))


def name_key_text(value: str | None) -> str | None:
    """NFKC, full case fold, trimmed, inner white space runs collapsed."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).casefold()
    # Case folding can produce characters that NFKC maps further; repeat until stable.
    folded = unicodedata.normalize("NFKC", text).casefold()
    while folded != text:
        text = folded
        folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(text.split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")
