"""Keyed merge: outcomes, ambiguity, superseded rows and idempotence."""

from __future__ import annotations

from invsync.operators.merge import PREVIEW, Compare, merge_outcomes
from invsync.plans.campus import upsert_devices

STORED = "id bigint, serial string, name string, status string"
DESIRED = "source_url string, page int, pos int, serial string, name string, status string"


def test_outcomes(spark):
    stored = spark.createDataFrame(
        [(1, "S1", "a", "active"), (2, "S2", "b", "offline"), (3, "S3", "c", "x"), (4, "S3", "c", "y"), (5, "S5", "e", "active")],
        STORED,
    )
    desired = spark.createDataFrame(
        [
            ("u", 0, 0, "S1", "a", "active"),
            ("u", 0, 1, "S2", "b", "active"),
            ("u", 0, 2, "S9", "z", "active"),
            ("u", 0, 3, "S3", "c", "active"),
            ("u", 0, 4, "  ", "d", "active"),
            ("u", 0, 5, "S5", "e", "offline"),
            ("u", 1, 0, "S5", "e", "active"),
            ("u", 1, 1, "S1", "a", None),
        ],
        DESIRED,
    )
    out = merge_outcomes(desired, stored, ["serial", "name"], ["source_url", "page", "pos"], [Compare("status")], labels=PREVIEW)
    got = {(r.page, r.pos): (r.outcome, r.reason) for r in out.collect()}
    assert got == {
        (0, 0): ("skipped", "superseded"),
        (0, 1): ("would_update", None),
        (0, 2): ("would_create", None),
        (0, 3): ("error", "ambiguous"),
        (0, 4): ("error", "missing_key"),
        (0, 5): ("skipped", "superseded"),
        (1, 0): ("would_noop", None),
        (1, 1): ("would_noop", None),
    }


def test_second_run_changes_nothing(spark):
    stored = spark.createDataFrame([(1, "S1", "a", "offline"), (2, "S2", "b", "x"), (3, "S2", "b", "y")], STORED)
    desired = spark.createDataFrame(
        [("u", 0, 0, "S1", "a", "active"), ("u", 0, 1, "S2", "b", "active"), ("u", 0, 2, "S7", "g", "active")], DESIRED
    )
    first = upsert_devices(desired, stored)
    assert sorted(r.outcome for r in first.collect()) == ["ambiguous", "ambiguous", "created", "updated"]
    second = upsert_devices(desired, first.drop("outcome"))
    outcomes = sorted(r.outcome for r in second.collect())
    assert outcomes == ["ambiguous", "ambiguous", "noop", "noop"]
