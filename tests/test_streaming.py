"""Streaming jobs: input arriving in pieces, late and repeated rows, stop and restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from qasieve import schemas
from qasieve.plans import core, stats
from qasieve.sources.tables import read_table
from qasieve.streaming import answer_scores, jobs
from tests.compare import rows_of


def _chunks(src: str, n: int, reverse: bool = False) -> list[str]:
    """Split a table into n files, in table order (or reversed), in a fresh folder."""
    t = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="chunks-")
    step = -(-t.num_rows // n)
    parts = [t.slice(i * step, step) for i in range(n)]
    if reverse:
        parts = parts[::-1]
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(p, path)
        paths.append(path)
    return paths


def _feed(paths: list[str], upto: int, inbox: str) -> None:
    for p in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


def _run_in_two_goes(spark, src, run, schema, n=6, reverse=False):
    """Stream the first half, stop, then restart from the checkpoint with the rest."""
    paths = _chunks(src, n, reverse)
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="out-")
    for upto in (n // 2, n):
        _feed(paths, upto, inbox)
        run(jobs.read_stream(spark, inbox, schema, files_per_batch=1), out, out + "/_checkpoint")
    return out


@pytest.mark.parametrize("reverse", [False, True])
def test_current_posts_after_restart(spark, odd, reverse):
    out = _run_in_two_goes(spark, odd + "/posts.parquet", jobs.run_current_posts, schemas.POSTS,
                           reverse=reverse)
    assert rows_of(jobs.read_current_posts(spark, out).collect()) == rows_of(
        core.current_posts(spark, odd).collect())


def test_facts_and_scores_after_restart(spark, odd):
    tags, users = read_table(spark, odd, "tags"), read_table(spark, odd, "users")

    def run_facts(s, out, cp):
        jobs.run_post_facts(s, tags, users, out, cp)

    def run_scores(s, out, cp):
        answer_scores.run_answer_scores(s, tags, users, out)

    out = _run_in_two_goes(spark, odd + "/posts.parquet", run_facts, schemas.POSTS, reverse=True)
    assert rows_of(jobs.read_post_facts(spark, out).collect()) == rows_of(core.post_facts(spark, odd).collect())
    out = _run_in_two_goes(spark, odd + "/posts.parquet", run_scores, schemas.POSTS, reverse=True)
    assert rows_of(answer_scores.read_answer_scores(spark, out).collect()) == rows_of(
        core.avg_score_before(spark, odd).collect())


def test_quarantine_withdraws_orphans_once_parents_arrive(spark, odd):
    users = read_table(spark, odd, "users")

    def run(s, out, cp):
        jobs.run_posts_quarantine(s, users, out, cp)

    out = _run_in_two_goes(spark, odd + "/posts.parquet", run, schemas.POSTS, reverse=True)
    assert rows_of(jobs.read_posts_quarantine(spark, out).collect()) == rows_of(
        stats.posts_quarantine(spark, odd).collect())


def _post(i, kind, parent=None, day=1, owner=1):
    at = datetime(2020, 1, day)
    tags = "<x>" if kind == 1 else None
    values = {"_Id": i, "_PostTypeId": kind, "_ParentId": parent, "_CreationDate": datetime(2020, 1, 1),
              "_OwnerUserId": owner, "_LastActivityDate": at, "_Tags": tags, "_Body": f"body {i}"}
    return tuple(values.get(f) for f in schemas.POSTS.fieldNames())


def _stream_batches(spark, batches, run):
    """Stream each list of posts as a micro-batch of its own."""
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="out-")
    for rows in batches:
        spark.createDataFrame(rows, schemas.POSTS).coalesce(1).write.mode("append").parquet(inbox)
        run(jobs.read_stream(spark, inbox, schemas.POSTS), out, out + "/_checkpoint")
    return out


def test_clean_posts_do_not_depend_on_the_order_of_arrival(spark):
    users = spark.createDataFrame([(1,)], "_Id bigint")
    answer, question, twice, lost = _post(2, 2, parent=1), _post(1, 1), _post(3, 1), _post(4, 2, parent=99)

    def run(s, out, cp):
        jobs.run_posts_quarantine(s, users, out, cp)

    for batches in ([[answer], [question, twice], [twice, lost]], [[lost, twice, twice, question, answer]]):
        out = _stream_batches(spark, batches, run)
        got = jobs.read_clean_posts(spark, out).collect()
        assert sorted((r["_Id"], r["_Body"]) for r in got) == [(1, "body 1"), (2, "body 2")]
        assert sorted((r["_Id"], r["reason"]) for r in jobs.read_posts_quarantine(spark, out).collect()) == [
            (3, "duplicate_copy"), (4, "orphan_answer")]


def test_merging_rewrites_only_the_touched_ranges(spark):
    def run(s, out, cp):
        jobs.run_current_posts(s, out, cp, ids_per_range=10)

    out = _stream_batches(spark, [[_post(1, 1, day=2), _post(11, 1)], [_post(12, 1), _post(11, 1, day=3)],
                                  [_post(1, 1, day=1)]], run)
    table = jobs.read_current_posts(spark, out)
    assert sorted((r["_Id"], r["_LastActivityDate"].day) for r in table.collect()) == [(1, 2), (11, 3), (12, 1)]
    written = sorted(os.path.relpath(p, out).split("/")[1::2] for p in glob.glob(f"{out}/table/*/*/_range=*"))
    assert [(b[-1], r[-1]) for b, r in written] == [("0", "0"), ("0", "1"), ("1", "1"), ("2", "0")]
    assert "Union" not in table._jdf.queryExecution().toString()


def test_daily_counts_after_restart(spark, odd):
    out = _run_in_two_goes(spark, odd + "/posts.parquet", jobs.run_daily_tag_questions, schemas.POSTS)
    got = rows_of(jobs.read_daily_tag_questions(spark, out).collect())
    from qasieve.plans.sql import statement
    from tests.compare import duck
    assert got == duck(odd, statement("stream_daily_tag_questions"))
