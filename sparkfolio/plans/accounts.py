"""Account registration: validate sign-up forms and add accounts with unique usernames.

Sign-ups are taken in (ts, signup_id) order; among sign-ups that pass the form and whose
username is not taken by an existing account, the first of each username wins and later ones
are ``taken``. Accepted sign-ups get dense new user ids after the largest existing one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.sequence import dense_ids
from sparkfolio.operators.validation import failures, required_or_length
from sparkfolio.session import new_output_dir
from sparkfolio.sources.sinks import write_snapshot
from sparkfolio.sources.tables import read_table

# Allowed lengths, in characters, of a username and of a password.
USERNAME_LENGTH = (4, 15)
PASSWORD_LENGTH = (3, 80)


def register_accounts(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per sign-up: its failures, whether it is accepted and its new user id.

    The first claim on each username is found with a partial aggregation (one row per username)
    joined back, so a username many people try at once does not gather in one task.
    """
    form = failures(required_or_length("username", *USERNAME_LENGTH),
                    required_or_length("password", *PASSWORD_LENGTH),
                    required_or_length("confirmation", *PASSWORD_LENGTH))
    checked = signups.withColumn("__form", form).withColumn(
        "__mismatch", (F.size("__form") == 0) & ~F.col("password").eqNullSafe(F.col("confirmation")))
    existing = accounts.select(F.col("username").alias("__taken_name")).distinct()
    candidates = checked.where((F.size("__form") == 0) & ~F.col("__mismatch"))
    free = candidates.join(existing, F.col("username") == F.col("__taken_name"), "left_anti")
    winners = (free.groupBy("username").agg(F.min(F.struct("ts", "signup_id")).alias("__first"))
               .select(F.col("__first.signup_id").alias("signup_id"), F.lit(True).alias("__wins")))
    decided = checked.join(winners, "signup_id", "left")
    all_failures = F.when(F.size("__form") > 0, F.col("__form")) \
        .when(F.col("__mismatch"), F.array(F.lit("mismatch"))) \
        .when(F.col("__wins").isNull(), F.array(F.lit("taken"))) \
        .otherwise(F.array().cast("array<string>"))
    tagged = decided.select("signup_id", "ts", "username", "password", all_failures.alias("failures"))
    accepted = tagged.where(F.size("failures") == 0)
    start = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0)) + 1).first()[0]
    ids = dense_ids(accepted.select("signup_id", "ts"), [F.col("ts"), F.col("signup_id")], start, "user_id")
    return (tagged.join(ids.select("signup_id", "user_id"), "signup_id", "left")
            .select("signup_id", "username", "failures", (F.size("failures") == 0).alias("accepted"),
                    "user_id"))


_LEN = r"""CASE WHEN {0} IS NULL OR NOT regexp_matches({0}, '\S') THEN 'required'
              WHEN length({0}) < {1} OR length({0}) > {2} THEN 'length' END"""

REGISTER_ACCOUNTS_SQL = r"""
WITH f AS (
  SELECT *, list_filter([""" + _LEN.format("username", 4, 15) + ", " + _LEN.format("password", 3, 80) + ", " \
    + _LEN.format("confirmation", 3, 80) + r"""], lambda x: x IS NOT NULL) AS form FROM signups
), m AS (
  SELECT *, len(form) = 0 AND password IS DISTINCT FROM confirmation AS mismatch FROM f
), c AS (
  SELECT *, CASE WHEN len(form) = 0 AND NOT mismatch AND username NOT IN (SELECT username FROM accounts)
            THEN row_number() OVER (PARTITION BY username, len(form) = 0 AND NOT mismatch
                                           AND username NOT IN (SELECT username FROM accounts)
                                    ORDER BY ts, signup_id) END AS claim
  FROM m
), d AS (
  SELECT signup_id, ts, username,
         CASE WHEN len(form) > 0 THEN form WHEN mismatch THEN ['mismatch'] WHEN claim IS DISTINCT FROM 1 THEN ['taken']
              ELSE CAST([] AS VARCHAR[]) END AS failures
  FROM c
)
SELECT signup_id, username, failures, len(failures) = 0 AS accepted,
       CASE WHEN len(failures) = 0 THEN (SELECT max(user_id) FROM accounts)
            + row_number() OVER (PARTITION BY len(failures) = 0 ORDER BY ts, signup_id) END AS user_id
FROM d
"""


def register_accounts_job(spark: SparkSession, folder: str, opening_cash: str = "10000",
                          output: str | None = None) -> DataFrame:
    """Append accepted sign-ups to a new accounts snapshot with ``opening_cash`` each, and write
    the rejected sign-ups with their failures. Returns the decision per sign-up."""
    out = output or new_output_dir(spark, "registration")
    signups = read_table(spark, folder, "signups")
    accounts = read_table(spark, folder, "accounts")
    decided = write_snapshot(register_accounts(signups, accounts), f"{out}/decisions")
    new = (decided.where("accepted").join(signups.select("signup_id", "ts"), "signup_id")
           .select("user_id", "username", F.lit(Decimal(opening_cash)).cast("decimal(18,4)").alias("cash"),
                   F.col("ts").alias("created_at")))
    accounts.unionByName(new).write.parquet(f"{out}/accounts")
    decided.where("NOT accepted").write.parquet(f"{out}/rejected")
    return decided
