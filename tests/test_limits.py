"""Column limits on small made-up rows."""

from tidemark.operators.limits import column_limits


def test_only_values_past_a_limit_count(spark):
    rows = [("é" * 20, 999999999999.9999), ("x" * 20 + " ", -1e12), (None, None), ("a", float("inf"))]
    frame = spark.createDataFrame(rows, "name string, n double")
    found = {(r.check, r.column): (r.row_count, r.unexpected_count, r.success) for r in column_limits("t", frame, {"name": 20}, ["n"]).collect()}
    assert found == {("too_long", "name"): (4, 1, False), ("out_of_range", "n"): (4, 2, False)}
    assert all(r.success and r.row_count == 0 for r in column_limits("t", frame.limit(0), {"name": 20}, ["n"]).collect())
