"""Lenient base64 decoding on the JVM.

Both alphabets are accepted (``+``/``-`` are 62, ``/``/``_`` are 63). Any other
character is skipped, decoding stops at the first ``=``, and bits that do not
fill a byte are dropped, so damaged or unpadded text still decodes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode_symbols(symbols: Column) -> Column:
    size = F.length(symbols)
    rest = size % 4
    whole = F.when(rest == 1, F.substring(symbols, F.lit(1), size - 1)) \
        .when(rest == 2, F.concat(symbols, F.lit("=="))) \
        .when(rest == 3, F.concat(symbols, F.lit("="))) \
        .otherwise(symbols)
    return F.unbase64(whole)


def decode_lenient_base64(text: Column) -> Column:
    before_padding = F.substring_index(text, "=", 1)
    standard = F.replace(F.replace(before_padding, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    symbols = F.regexp_replace(standard, r"[^A-Za-z0-9+/]+", "")
    # As the element of an array, the cleaned text is made once, however often decoding refers to it.
    return F.transform(F.array(symbols), _decode_symbols)[0]
