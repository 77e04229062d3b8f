"""Form-rule checks as Column expressions: each rule yields its failure name or NULL, and a row's
failures are the non-NULL names in rule order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions import is_blank, is_email, is_url


def failures(*checks: Column) -> Column:
    """Array of the failure names of ``checks`` that fired, in order."""
    return F.array_compact(F.array(*checks))


def required(c, name: str = "required") -> Column:
    """``name`` when the value is NULL or only white space."""
    return F.when(is_blank(c), F.lit(name))


def required_or_length(c, low: int, high: int) -> Column:
    """``required`` when blank, else ``length`` unless ``low`` to ``high`` characters long
    (counted as Unicode code points, white space included)."""
    col = F.col(c) if isinstance(c, str) else c
    n = F.length(col)
    return F.when(is_blank(col), F.lit("required")).when((n < low) | (n > high), F.lit("length"))


def required_or_url(c, prefix: str = "") -> Column:
    """``required`` when blank, else ``url`` when the text is not an absolute URL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_blank(col), F.lit(prefix + "required")).when(~is_url(col), F.lit(prefix + "url"))


def required_or_email(c, prefix: str = "") -> Column:
    """``required`` when blank, else ``email`` when the text is not an email address."""
    return F.when(is_blank(c), F.lit(prefix + "required")).when(~is_email(c), F.lit(prefix + "email"))


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Tag each row with the names of the ``(name, failing condition)`` rules it fails, in rule
    order, and whether it is valid. Split with ``where("valid")`` and ``where("NOT valid")``."""
    tagged = failures(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.withColumn("failures", tagged).withColumn("valid", F.size("failures") == 0)
