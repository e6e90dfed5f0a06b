"""Alignment of a rebuilt table with the stored one, by state."""

import pytest

from lotwise.operators.alignment import TablesDiffer, require_aligned, table_alignment

COLUMNS = ["id", "model", "price"]
ROWS = [(1, "a", 1.0, "x"), (2, None, 2.0, "x"), (3, "b", None, "y"), (4, "b", 4.0, None), (5, "c", 5.0, "z"), (6, "c", 6.0, "z")]


@pytest.mark.parametrize("change, differs", [
    ({}, set()), ({1: []}, {"x"}), ({1: [ROWS[0]] * 2}, {"x"}), ({5: [(5, "c", 6.0, "z")], 6: [(6, "c", 5.0, "z")]}, {"z"}), ({3: [(3, None, None, "y")]}, {"y"}),
    ({5: [], 6: [ROWS[5]] * 2}, {"z"}), ({4: [(4, "b", 4.5, None)]}, {None}), ({3: [], 1: [*ROWS[:1], (9, "a", 1.0, "w")]}, {"y", "w"})])
def test_one_change_is_noticed(spark, change, differs):
    schema = "id long, model string, price double, state string"
    rebuilt = spark.createDataFrame(ROWS, schema)
    stored = spark.createDataFrame([x for r in reversed(ROWS) for x in change.get(r[0], [r])], schema)
    for report in (table_alignment(rebuilt, stored, "state", COLUMNS), table_alignment(stored, rebuilt, "state", COLUMNS)):
        assert {r.state for r in report.collect() if not r.aligned} == differs
        if differs:
            with pytest.raises(TablesDiffer):
                require_aligned(report)
        else:
            require_aligned(report)
