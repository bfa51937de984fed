"""Folding the spellings of a name together. The rules and reports themselves compare exact text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, trim
from pyspark.sql.types import StringType


def normalize_text(name: str) -> Column:
    """Fold the variants of a text in case and outer spaces together; null becomes empty."""
    return coalesce(lower(trim(name)), lit(""))


def normalize_unicode_text(name: str) -> Column:
    """``tidy``, and also fold accented letters that are composed differently, which no built-in does."""

    @arrow_udf(StringType())
    def decomposed(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return decomposed(normalize_text(name))
