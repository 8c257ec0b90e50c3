"""Snapshot comparison on hand-made dimensions, answers worked out by hand."""

from petstar.operators.snapshot_diff import DIFF_COLUMNS, dimension_diff

SCHEMA = "k1 string, k2 string, attr int, id long"


def _diff(spark, before, after):
    b = spark.createDataFrame(before, SCHEMA)
    a = spark.createDataFrame(after, SCHEMA)
    rows = dimension_diff("t", b, a, ["k1", "k2"], ["k1", "k2", "attr"]).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_added_dropped_changed_unchanged(spark):
    before = [("a", "x", 1, 0), ("b", "x", 2, 1), ("c", None, 3, 2), (None, None, 4, 3)]
    # Ids differ on purpose: renumbering alone is no change.
    after = [("a", "x", 1, 7), ("b", "x", 5, 8), ("c", None, 3, 9), ("d", "y", 6, 10)]
    got = _diff(spark, before, after)
    assert list(got) == list(DIFF_COLUMNS)
    assert got == {"dimension": "t", "keys_before": 4, "keys_after": 4, "added": 1,
                   "dropped": 1, "changed": 1, "unchanged": 2}


def test_repeated_key_counts_once_and_repeats_matter(spark):
    before = [("a", "x", 1, 0), ("a", "x", 1, 1), ("b", "x", 2, 2), ("b", "x", 3, 3)]
    after = [("a", "x", 1, 0), ("b", "x", 3, 1), ("b", "x", 2, 2)]
    got = _diff(spark, before, after)
    # "a" lost one of its two identical rows: changed. "b" holds the same two rows: unchanged.
    assert got == {"dimension": "t", "keys_before": 2, "keys_after": 2, "added": 0,
                   "dropped": 0, "changed": 1, "unchanged": 1}


def test_null_attribute_equals_null(spark):
    before = [("a", "x", None, 0), ("b", "x", None, 1)]
    after = [("a", "x", None, 5), ("b", "x", 1, 6)]
    got = _diff(spark, before, after)
    assert (got["changed"], got["unchanged"]) == (1, 1)
