"""Blog jobs: validating post changes, cleaning HTML, publishing, editing, deleting, merging the
change log into the posts table, and monthly counts per author.

``blog_posts`` holds the stored posts; ``post_changes`` holds create, edit and delete requests as
delivered (repeats and late rows included); ``accounts`` names the authors. Changes apply in
(ts, change_id) order. Post ids are never reused: a create takes the largest id ever present
plus one, so created ids are a dense sequence over the valid creates in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import date_label, parse_date_label
from sparkfolio.operators.relational import first_per_key
from sparkfolio.operators.sequence import dense_ids
from sparkfolio.operators.text import clean_html
from sparkfolio.operators.validation import failures, required, required_or_url
from sparkfolio.session import new_output_dir
from sparkfolio.sources.sinks import write_snapshot
from sparkfolio.sources.tables import read_table

ACTIONS = ["create", "edit", "delete"]
CONTENT = ["title", "subtitle", "img_url", "body"]
POST_COLUMNS = ["id", "user_name", "title", "subtitle", "img_url", "body", "timestamp"]


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id. Repeated deliveries are identical copies, so a hash distinct over
    the whole row removes them."""
    return changes.distinct()


def change_failures(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each change with the form rules it fails (``field:rule``, at most one per field, in field
    order) and whether it is valid. An unknown action is checked for nothing else."""
    known = accounts.select(F.col("user_id").alias("__uid")).distinct().withColumn("__known", F.lit(True))
    c = unique_changes(changes).join(known, F.col("user_id") == F.col("__uid"), "left")
    action = F.col("action")
    good_action = action.isin(*ACTIONS)
    has_content = action.isin("create", "edit")
    rules = failures(
        F.when(~good_action | action.isNull(), F.lit("action:invalid")),
        F.when(good_action & action.isin("edit", "delete") & F.col("post_id").isNull(), F.lit("post_id:required")),
        *[F.when(good_action & has_content, required(f, f"{f}:required")) for f in ["title", "subtitle"]],
        F.when(good_action & has_content, required_or_url("img_url", "img_url:")),
        F.when(good_action & has_content, required("body", "body:required")),
        F.when(good_action & (action == "create") & F.col("__known").isNull(), F.lit("user_id:unknown")))
    return (c.withColumn("failures", rules).withColumn("valid", F.size("failures") == 0)
            .drop("__uid", "__known"))


def validate_post_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    return change_failures(changes, accounts).select("change_id", "action", "failures", "valid")


def validate_post_changes_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tag every change; write valid and rejected changes to separate outputs."""
    out = output or new_output_dir(spark, "post_change_checks")
    tagged = write_snapshot(change_failures(read_table(spark, folder, "post_changes"),
                                            read_table(spark, folder, "accounts")), f"{out}/all")
    tagged.where("valid").write.parquet(f"{out}/valid")
    tagged.where("NOT valid").write.parquet(f"{out}/rejected")
    return tagged.select("change_id", "action", "failures", "valid")


_BLANK = r"({0} IS NULL OR NOT regexp_matches({0}, '\S'))"
_URL = r"regexp_matches({0}, '^[a-z]+://([a-z0-9-]+[.])+[a-z]+(:[0-9]+)?(/[^\n]*)?$', 'i')"

VALIDATE_POST_CHANGES_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM post_changes),
f AS (
  SELECT c.change_id, c.action, list_filter([
    CASE WHEN action IS NULL OR action NOT IN ('create', 'edit', 'delete') THEN 'action:invalid' END,
    CASE WHEN action IN ('edit', 'delete') AND post_id IS NULL THEN 'post_id:required' END,
    CASE WHEN action IN ('create', 'edit') AND """ + _BLANK.format("title") + r""" THEN 'title:required' END,
    CASE WHEN action IN ('create', 'edit') AND """ + _BLANK.format("subtitle") + r""" THEN 'subtitle:required' END,
    CASE WHEN action IN ('create', 'edit') AND """ + _BLANK.format("img_url") + r""" THEN 'img_url:required'
         WHEN action IN ('create', 'edit') AND NOT """ + _URL.format("img_url") + r""" THEN 'img_url:url' END,
    CASE WHEN action IN ('create', 'edit') AND """ + _BLANK.format("body") + r""" THEN 'body:required' END,
    CASE WHEN action = 'create' AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM accounts))
         THEN 'user_id:unknown' END
  ], lambda x: x IS NOT NULL) AS failures
  FROM c
)
SELECT change_id, action, failures, len(failures) = 0 AS valid FROM f
"""


def _valid(changes: DataFrame, accounts: DataFrame, action: str) -> DataFrame:
    checked = change_failures(changes, accounts)
    return checked.where(F.col("valid") & (F.col("action") == action))


def _cleaned_content():
    return [F.col("title"), F.col("subtitle"), F.col("img_url"), clean_html("body").alias("body")]


def created_posts(changes: DataFrame, accounts: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Valid creates as posts, numbered after the largest stored id in (ts, change_id) order.

    Columns: change_id, ts, id, user_name, title, subtitle, img_url, body (cleaned), timestamp.
    """
    creates = _valid(changes, accounts, "create")
    names = accounts.select("user_id", F.col("username").alias("user_name"))
    start = blog_posts.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    numbered = dense_ids(creates.select("change_id", "ts", "user_id", *CONTENT),
                         [F.col("ts"), F.col("change_id")], start, "id")
    return (numbered.join(names, "user_id", "left")
            .select("change_id", "ts", "id", "user_name", *_cleaned_content(),
                    date_label("ts").alias("timestamp")))


def publish_posts(changes: DataFrame, accounts: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Validated, attributed, cleaned and dated new posts, one per valid submission."""
    return created_posts(changes, accounts, blog_posts).select(
        "change_id", "id", "user_name", "title", "subtitle", "img_url", "body", "timestamp")


def publish_posts_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the new posts to a new snapshot of the posts table and write the rejected
    submissions with their failed rules. Returns the new posts."""
    out = output or new_output_dir(spark, "publish")
    changes = read_table(spark, folder, "post_changes")
    accounts = read_table(spark, folder, "accounts")
    posts = read_table(spark, folder, "blog_posts")
    new = write_snapshot(publish_posts(changes, accounts, posts), f"{out}/new_posts")
    posts.unionByName(new.select(*POST_COLUMNS)).write.parquet(f"{out}/posts")
    (change_failures(changes, accounts).where((F.col("action") == "create") & ~F.col("valid"))
     .write.parquet(f"{out}/rejected"))
    return new


def edit_posts(changes: DataFrame, accounts: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Every stored post, overwritten by its latest valid edit (if any); unknown ids add nothing."""
    edits = first_per_key(_valid(changes, accounts, "edit"), ["post_id"],
                          [F.col("ts").desc(), F.col("change_id").desc()])
    latest = edits.select(F.col("post_id").alias("id"), *[F.col(c).alias(f"__{c}") for c in CONTENT])
    joined = blog_posts.join(latest, "id", "left")
    edited = F.col("__title").isNotNull()
    return joined.select(
        "id", *[F.when(edited, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) for c in ["title", "subtitle", "img_url"]],
        F.when(edited, clean_html("__body")).otherwise(F.col("body")).alias("body"),
        edited.alias("edited"))


def delete_posts(changes: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Stored posts not named by any delete request."""
    deletes = (changes.where((F.col("action") == "delete") & F.col("post_id").isNotNull())
               .select(F.col("post_id").alias("id")).distinct())
    return blog_posts.join(deletes, "id", "left_anti")


DELETE_POSTS_SQL = r"""
SELECT * FROM blog_posts WHERE id NOT IN (
  SELECT post_id FROM post_changes WHERE action = 'delete' AND post_id IS NOT NULL)
"""


def apply_post_changes(changes: DataFrame, accounts: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """The posts table after every valid change in (ts, change_id) order.

    Because ids are never reused, the sequential result has a set form: a post survives unless a
    valid delete names it after it came to exist, and it shows its latest valid edit made after
    it came to exist. Only these joins and per-id picks are needed, never a fold.
    """
    created = created_posts(changes, accounts, blog_posts)
    posts = (blog_posts.select(*POST_COLUMNS, F.lit(None).cast("struct<ts:timestamp_ntz,change_id:bigint>").alias("__born"))
             .unionByName(created.select(*POST_COLUMNS, F.struct("ts", "change_id").alias("__born"))))
    checked = change_failures(changes, accounts).where("valid")
    acts = (checked.where(F.col("action").isin("edit", "delete"))
            .select(F.col("post_id").alias("id"), "action", F.struct("ts", "change_id").alias("__at"),
                    *[F.col(c).alias(f"__{c}") for c in CONTENT]))
    return merge_acts(posts, acts, clean_html("__body"))


def merge_acts(posts: DataFrame, acts: DataFrame, body: Column) -> DataFrame:
    """Posts after their deletes and latest edits.

    ``posts`` has ``__born``, the time and change that created a post (null for stored ones); ``acts`` has
    ``id``, ``action``, its time and change as ``__at``, and the new content, of which ``body`` is the edited body.
    """
    alive = posts.select("id", "__born")
    applicable = acts.join(alive, "id").where(F.col("__born").isNull() | (F.col("__at") > F.col("__born")))
    deleted = applicable.where(F.col("action") == "delete").select("id").distinct()
    last_edit = first_per_key(applicable.where(F.col("action") == "edit"), ["id"], [F.col("__at").desc()])
    survivors = posts.join(deleted, "id", "left_anti").join(
        last_edit.select("id", *[f"__{c}" for c in CONTENT]), "id", "left")
    edited = F.col("__title").isNotNull()
    return survivors.select(
        "id", "user_name",
        *[F.when(edited, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) for c in ["title", "subtitle", "img_url"]],
        F.when(edited, body).otherwise(F.col("body")).alias("body"),
        "timestamp")


def apply_post_changes_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the merged posts table as a new snapshot, never over its input."""
    merged = apply_post_changes(read_table(spark, folder, "post_changes"), read_table(spark, folder, "accounts"),
                                read_table(spark, folder, "blog_posts"))
    return write_snapshot(merged, output or new_output_dir(spark, "posts_merged"))


def post_history(changes: DataFrame, accounts: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Every version of every post, deleted ones included, with the time it stood.

    Changes apply as in :func:`apply_post_changes`. Posts, edits and deletes of an id meet in one
    shuffle; a change counts if it comes after the post's creation and before its first delete.
    """
    at = F.struct("ts", "change_id")
    stored = blog_posts.select("id", F.lit("post").alias("action"), "user_name", *CONTENT,
                               F.lit(None).cast("struct<ts:timestamp_ntz,change_id:bigint>").alias("at"))
    created = created_posts(changes, accounts, blog_posts).select(
        "id", F.lit("post").alias("action"), "user_name", *CONTENT, at.alias("at"))
    valid = change_failures(changes, accounts).where("valid")
    nobody = F.lit(None).cast("string").alias("user_name")
    edits = valid.where("action = 'edit'").select(F.col("post_id").alias("id"), "action", nobody, *_cleaned_content(), at.alias("at"))
    deletes = valid.where("action = 'delete'").select(F.col("post_id").alias("id"), "action", nobody, *CONTENT, at.alias("at"))
    post = Window.partitionBy("id")
    is_post = F.col("action") == "post"
    known = (stored.unionByName(created).unionByName(edits).unionByName(deletes)
             .withColumns({"exists": F.max(is_post).over(post), "born": F.max(F.when(is_post, F.col("at"))).over(post),
                           "author": F.max(F.when(is_post, F.col("user_name"))).over(post)})
             .where(is_post | (F.col("exists") & (F.col("born").isNull() | (F.col("at") > F.col("born"))))))
    ended = known.withColumn("end", F.min(F.when(F.col("action") == "delete", F.col("at"))).over(post))
    versions = ended.where(is_post | ((F.col("action") == "edit") & (F.col("end").isNull() | (F.col("at") < F.col("end")))))
    order = post.orderBy(F.col("at").asc_nulls_first())
    return versions.select(
        "id", F.row_number().over(order).cast("bigint").alias("version"), "at.change_id", F.col("author").alias("user_name"),
        *CONTENT, F.col("at.ts").alias("valid_from"), F.coalesce(F.lead("at.ts").over(order), "end.ts").alias("valid_to"))


def post_history_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the history as a new snapshot, never over its input."""
    return write_snapshot(post_history(*_tables(spark, folder)), output or new_output_dir(spark, "post_history"))


def posts_per_author_month(blog_posts: DataFrame) -> DataFrame:
    """Posts per author and month of the post's date label (unreadable labels form a NULL month)."""
    month = F.trunc(parse_date_label("timestamp"), "month")
    return blog_posts.groupBy("user_name", month.alias("month")).agg(F.count(F.lit(1)).alias("posts"))


POSTS_PER_AUTHOR_MONTH_SQL = r"""
SELECT user_name, CAST(date_trunc('month', try_strptime(timestamp, '%d %B, %Y')) AS DATE) AS month, COUNT(*) AS posts
FROM blog_posts GROUP BY 1, 2
"""


def clean_post_html(blog_posts: DataFrame) -> DataFrame:
    """Every post with its body cleaned to the allowed tags and attributes."""
    return blog_posts.select("id", "user_name", "title", clean_html("body").alias("body"))


def _tables(spark, folder):
    return (read_table(spark, folder, "post_changes"), read_table(spark, folder, "accounts"),
            read_table(spark, folder, "blog_posts"))


def edit_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return edit_posts(*_tables(spark, folder))


def delete_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return delete_posts(read_table(spark, folder, "post_changes"), read_table(spark, folder, "blog_posts"))


def posts_per_author_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return posts_per_author_month(read_table(spark, folder, "blog_posts"))


def clean_post_html_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_post_html(read_table(spark, folder, "blog_posts"))
