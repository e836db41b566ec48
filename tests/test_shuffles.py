"""How often whole rows are shuffled, which decides how jobs grow with the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from runway.operators.row_id import sequential_row_id
from runway.plans.connections import missed_connections
from runway.plans.current import current_flights
from runway.plans.monthly_flights import merge_changes
from tests.test_history import made_up_rows


def shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange ")


def test_current_flights_are_shuffled_once(spark, capsys):
    assert shuffles(current_flights(made_up_rows(spark), whole=True), capsys) == 1


def test_numbering_shuffles_rows_once(spark, capsys):
    """The other three shuffles move one row a block."""
    rows = made_up_rows(spark)
    assert shuffles(sequential_row_id(rows, ["src_file", "src_line"]), capsys) <= 4


def test_flights_merged_into_their_months_are_shuffled_once(spark, capsys):
    """The merged rows are written by month as they are."""
    flights = current_flights(made_up_rows(spark)).withColumns(
        {"added_in": F.lit(1), "changed_in": F.lit(1), "loaded_from": F.array("src_file")}).checkpoint()
    merged = merge_changes(flights)
    assert merged.columns[0] == "month_start" and shuffles(merged, capsys) == 1


def test_connections_merge_the_flights_once(spark, capsys):
    """Both sides of the join read the same stored legs."""
    rows = made_up_rows(spark, DEP_DELAY="0", ARR_DELAY="0")
    assert shuffles(missed_connections(current_flights(rows, ["DEP_DELAY", "ARR_DELAY"])), capsys) <= 3
