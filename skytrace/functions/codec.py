"""Decoding landed snapshot bodies.

A body may be plain UTF-8 JSON or gzip bytes, whatever its name says.  Spark
has no gunzip expression, so gzip bodies go through one Arrow-batched pandas
UDF; every other step stays in the JVM.  Callers pass only the gzip rows'
bytes to the UDF (nulls elsewhere), so plain bodies never leave the JVM.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# First two bytes of every gzip member.
GZIP_MAGIC_HEX = "1F8B"


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        out = inflater.decompress(bytes(data))
        if not inflater.eof:
            return None
        # Concatenated gzip members decode one after another, as gunzip does.
        rest = inflater.unused_data
        while rest:
            inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
            out += inflater.decompress(rest)
            if not inflater.eof:
                return None
            rest = inflater.unused_data
        return out
    except zlib.error:
        return None


@F.pandas_udf(BinaryType())
def gunzip(data: pd.Series) -> pd.Series:
    """Inflate gzip bytes; null for null input or a damaged or truncated stream."""
    return data.map(_gunzip_one)


# The optimizer may copy a deterministic expression into every place that uses
# its result, and inflate each body again there.
gunzip = gunzip.asNondeterministic()


def is_gzip(content: Column) -> Column:
    """Content starts with the gzip magic bytes 1F 8B."""
    return F.hex(F.substring(content, 1, 2)) == F.lit(GZIP_MAGIC_HEX)


def decoded_bytes(content: Column) -> Column:
    """Body bytes after gunzip when the content is gzip; null when gunzip fails."""
    gz = is_gzip(content)
    return F.when(gz, gunzip(F.when(gz, content))).otherwise(content)


def decoded_text(body: Column) -> Column:
    """Body bytes as text, null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(body.cast("string")), body.cast("string"))


def is_json_object(text: Column) -> Column:
    """Text holds one complete JSON object and nothing else.

    As the first element of an array, the text must leave the elements after it
    in their places: a truncated body or anything after the object moves them.
    """
    def elements(rest: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(rest)))

    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(is_object & (elements(",0]") == 2) & (elements(",0,0]") == 3), F.lit(False))
