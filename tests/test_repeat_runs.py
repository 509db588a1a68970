"""Jobs that run a second time, and inputs that only look right."""

import tempfile

import pytest
from clickforge.plans import outbox, validation
from clickforge.plans.validation import DOMAIN_RULES
from clickforge.streaming import jobs as S
from tests.conftest import sf_dir


class RecordingTransport:
    """Answers 200 with the names of the headers it was sent."""

    def __call__(self, body, headers, event_id):
        return 200, " ".join(sorted(k.lower() for k in headers))

    def close(self):
        pass


class Recording:
    def __call__(self, url=None, timeout_ms=None):
        return RecordingTransport()


class Guarded(Recording):
    needs_secret = True


@pytest.mark.parametrize("late_first", [True, False])
def test_stream_dedup_keeps_late_events(spark, late_first):
    import os

    root = tempfile.mkdtemp()
    nav = spark.read.parquet(f"{sf_dir('sf0.01')}/nav_events.parquet")
    late = "received_at >= timestamp '2026-09-20'"
    parts = [nav.where(late), nav.where(f"not ({late})")]
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    os.makedirs(f"{root}/nav_events.parquet")
    for part in parts if late_first else parts[::-1]:
        part.coalesce(1).write.mode("append").parquet(f"{root}/nav_events.parquet")
        got = S.stream_dedup_nav_events(spark, root, out=out, checkpoint=checkpoint)
    keys = ["run_id", "user_id", "session_no", "nav_id"]
    assert got.count() == nav.select(*keys).distinct().count()


def test_text_after_an_object_is_not_json(spark):
    # made-up bodies: each starts with a whole object and goes on
    bodies = ["{} rest", "{}{}", "{},{}", '{},"c":{}', "{}]"]
    got = outbox.with_body_reason(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r.reason for r in got.collect()} == {"not_json"}


def test_domain_patterns_end_with_the_text(spark):
    rule = dict((c, ok) for c, ok, _ in DOMAIN_RULES)["title"]
    condition = validation.in_domain(rule)
    rows = spark.createDataFrame([("Title_5",), ("Title_5\n",)], "title string")
    assert [r.title for r in rows.where(condition).collect()] == ["Title_5"]
