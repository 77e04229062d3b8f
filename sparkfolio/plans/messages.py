"""Contact form messages: required fields and the email rule, before messages are passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators.validation import failures, required, required_or_email
from sparkfolio.session import new_output_dir
from sparkfolio.sources.sinks import write_snapshot
from sparkfolio.sources.tables import read_table


def message_failures(messages: DataFrame) -> DataFrame:
    """Each message once, with the form rules it fails (at most one per field, in field order)."""
    rules = failures(required("name", "name:required"), required_or_email("email", "email:"),
                     required("phone", "phone:required"), required("message", "message:required"))
    return messages.dropDuplicates(["message_id"]).withColumn("failures", rules).selectExpr("*", "size(failures) = 0 as valid")


def validate_contact_messages_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check every message; write valid and rejected ones to separate outputs."""
    out = output or new_output_dir(spark, "contact_messages")
    checked = write_snapshot(message_failures(read_table(spark, folder, "contact_messages")), f"{out}/all")
    checked.where("valid").drop("failures", "valid").write.parquet(f"{out}/valid")
    checked.where("not valid").drop("valid").write.parquet(f"{out}/rejected")
    return checked.select("message_id", "failures", "valid")


VALIDATE_CONTACT_MESSAGES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (message_id) * FROM contact_messages), f AS (
  SELECT message_id, list_filter([
    CASE WHEN name IS NULL OR NOT regexp_matches(name, '\S') THEN 'name:required' END,
    CASE WHEN email IS NULL OR NOT regexp_matches(email, '\S') THEN 'email:required'
         WHEN NOT regexp_matches(email, '^\s*[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?([.][A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*\s*$')
         THEN 'email:email' END,
    CASE WHEN phone IS NULL OR NOT regexp_matches(phone, '\S') THEN 'phone:required' END,
    CASE WHEN message IS NULL OR NOT regexp_matches(message, '\S') THEN 'message:required' END
  ], lambda x: x IS NOT NULL) AS failures FROM m
)
SELECT message_id, failures, len(failures) = 0 AS valid FROM f
"""
