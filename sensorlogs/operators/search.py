"""Case-insensitive lookups over raw lines and enriched rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(text: Column) -> Column:
    """Lower case letter by letter: whole-word rules for 'Σ' and 'İ' do not apply."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def search_lines(lines: DataFrame, term: str) -> DataFrame:
    """Lines whose lower-cased value contains the lower-cased ``term``; an empty term
    matches every line. White space and accents are significant."""
    found = _folded(F.col("value")).contains(_folded(F.lit(term)))
    return lines.where(found).select("file_name", "line_no", "value")


def readings_by_code(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Enriched rows whose code equals one of ``codes._code`` ignoring letter case
    (whole codes, leading zeros significant). ``codes`` is a tiny parameter table."""
    wanted = codes.select(F.lower(F.col("_code")).alias("_wanted")).distinct()
    return readings.join(wanted, F.lower(F.col("code")) == F.col("_wanted"), "left_semi")


def code_parameter(spark, code: str) -> DataFrame:
    """A one-row parameter table for :func:`readings_by_code`; blanks are trimmed."""
    return spark.createDataFrame([(code.strip(),)], "_code string")
