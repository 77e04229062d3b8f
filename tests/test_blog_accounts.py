"""Blog and registration jobs against SQL statements or sequential brute-force versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sparkfolio.operators.text import clean_html_text
from sparkfolio.plans import accounts as registration
from sparkfolio.plans import blog
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    (blog.validate_post_changes_job, blog.VALIDATE_POST_CHANGES_SQL),
    (blog.delete_posts_job, blog.DELETE_POSTS_SQL),
    (blog.posts_per_author_month_job, blog.POSTS_PER_AUTHOR_MONTH_SQL),
    (registration.register_accounts_job, registration.REGISTER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_matches_sql(spark, job, sql, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


URL = re.compile(r"^[a-z]+://([a-z0-9-]+[.])+[a-z]+(:[0-9]+)?(/[^\n]*)?$", re.I)


def _blank(v):
    return v is None or not re.search(r"\S", v)


def _valid(c, users):
    if c.action not in ("create", "edit", "delete"):
        return False
    if c.action in ("edit", "delete") and c.post_id is None:
        return False
    if c.action in ("create", "edit"):
        if any(_blank(getattr(c, f)) for f in ("title", "subtitle", "img_url", "body")):
            return False
        if not URL.match(c.img_url):
            return False
    if c.action == "create" and c.user_id not in users:
        return False
    return True


def sequential_posts(changes, accounts, posts):
    """Apply every valid change one at a time, in (ts, change_id) order."""
    users = {a.user_id: a.username for a in accounts}
    table = {p.id: p.asDict() for p in posts}
    next_id = max(table) + 1 if table else 1
    unique = {c.change_id: c for c in changes}
    for c in sorted(unique.values(), key=lambda c: (c.ts, c.change_id)):
        if not _valid(c, users):
            continue
        if c.action == "create":
            table[next_id] = dict(id=next_id, user_name=users[c.user_id], title=c.title, subtitle=c.subtitle,
                                  img_url=c.img_url, body=clean_html_text(c.body),
                                  timestamp=c.ts.strftime("%d %B, %Y"))
            next_id += 1
        elif c.action == "edit" and c.post_id in table:
            table[c.post_id].update(title=c.title, subtitle=c.subtitle, img_url=c.img_url,
                                    body=clean_html_text(c.body))
        elif c.action == "delete":
            table.pop(c.post_id, None)
    return table


@pytest.mark.parametrize("copy", ["small", "odd"])
def test_apply_changes_matches_sequential(spark, copy, request):
    folder = request.getfixturevalue(copy)
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    got = {r.id: r.asDict() for r in blog.apply_post_changes(read("post_changes"), read("accounts"),
                                                             read("blog_posts")).collect()}
    want = sequential_posts(read("post_changes").collect(), read("accounts").collect(),
                            read("blog_posts").collect())
    assert got == want


def test_late_create_shifts_ids_and_edit_before_create_is_ignored(spark):
    # Made-up posts, accounts and changes for the test.
    posts = spark.createDataFrame([(5, "ann", "t", "s", "http://a.org/x", "<p>b</p>", "01 May, 2023")],
                                  "id long, user_name string, title string, subtitle string, img_url string, "
                                  "body string, timestamp string")
    accounts = spark.createDataFrame([(1, "ann")], "user_id long, username string")
    t = lambda h: dt.datetime(2023, 5, 2, h)
    rows = [(1, t(9), "create", None, 1, "A", "s", "http://a.org/1", "x"),
            (2, t(8), "edit", 7, None, "E", "s", "http://a.org/2", "y"),
            (3, t(7), "create", None, 1, "B", "s", "http://a.org/3", "z"),
            (4, t(10), "edit", 7, None, "F", "s", "http://a.org/4", "w"),
            (5, t(11), "delete", 6, None, None, None, None, None)]
    changes = spark.createDataFrame(rows, "change_id long, ts timestamp_ntz, action string, post_id long, "
                                          "user_id long, title string, subtitle string, img_url string, body string")
    got = {r.id: r.title for r in blog.apply_post_changes(changes, accounts, posts).collect()}
    assert got == {5: "t", 7: "F"}


def test_edit_and_delete_by_key(spark, small):
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    edited = blog.edit_posts(read("post_changes"), read("accounts"), read("blog_posts"))
    assert edited.count() == read("blog_posts").count()
    twice = blog.edit_posts(read("post_changes"), read("accounts"),
                            edited.join(read("blog_posts").select("id", "user_name", "timestamp"), "id"))
    assert sorted((r.id, r.title, r.body) for r in twice.collect()) == \
        sorted((r.id, r.title, r.body) for r in edited.collect())


def test_registration_hand_case(spark):
    # Made-up sign-up forms and accounts for the test.
    accounts = spark.createDataFrame([(3, "taken")], "user_id long, username string")
    t = lambda m: dt.datetime(2023, 1, 1, 0, m)
    rows = [(1, t(1), "   ", "pw1", "pw1"), (2, t(2), "abc", "pw1", "pw1"), (3, t(3), "abcd", "pw1", "pw2"),
            (4, t(4), "a" * 16, "pw1", "pw1"), (5, t(5), "taken", "pw1", "pw1"), (6, t(6), "Taken", "pw1", "pw1"),
            (7, t(8), "newer", "pw1", "pw1"), (8, t(7), "newer", "pw1", "pw1"), (9, t(9), "ok12", "pw", "pw")]
    signups = spark.createDataFrame(rows, "signup_id long, ts timestamp_ntz, username string, password string, "
                                          "confirmation string")
    got = {r.signup_id: (r.failures, r.user_id) for r in registration.register_accounts(signups, accounts).collect()}
    assert got == {1: (["required"], None), 2: (["length"], None), 3: (["mismatch"], None),
                   4: (["length"], None), 5: (["taken"], None), 6: ([], 4), 7: (["taken"], None),
                   8: ([], 5), 9: (["length", "length"], None)}
