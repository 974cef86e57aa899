import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest

from gridflow.model.preparation import prepare, write_prepared
from gridflow.operators.completeness import IncompleteTableError, require_complete
from gridflow.operators.features import fill_nulls
from gridflow.operators.medians import (
    impute_group_medians,
    collect_medians,
    compute_medians_from_counts,
    value_counts,
)
from gridflow.schema import NUMERIC_COLUMNS
from gridflow.sources.tables import load_history
from gridflow.workspace import create_local_dataframe
from tests.comparing import to_sorted_rows


def test_median_of_even_count_averages_middle_values(spark):
    df = create_local_dataframe(
        spark, [(value, None) for value in (1, 2, 3, 4, None)], "a double, b double"
    )
    medians = collect_medians(df, ["a", "b"])
    assert medians == {"a": 2.5, "b": None}
    imputed_df = fill_nulls(df, medians)
    assert sorted(row["a"] for row in imputed_df.collect()) == [1, 2, 2.5, 3, 4]
    require_complete(imputed_df, ["a"])
    with pytest.raises(IncompleteTableError, match="b"):
        require_complete(imputed_df, ["a", "b"])


@pytest.mark.parametrize(
    "max_sorted", [10**6, 50], ids=["sorted whole", "narrowed first"]
)
def test_group_medians_are_exact_with_full_sort_or_range_narrowing(spark, max_sorted):
    rng = random.Random(3)
    groups = defaultdict(list)
    groups["dense"] = [1 + rng.random() * 1e-9 for _ in range(2000)]
    groups["odd count"] = [rng.gauss(0, 1e6) for _ in range(701)]
    groups["one hot value"] = [5.0] * 900 + [rng.uniform(-10, 10) for _ in range(600)]
    groups["two far halves"] = [-1e9 - i for i in range(300)] + [
        1e9 + i for i in range(300)
    ]
    groups["infinite"] = [float("inf")] * 3 + [float("-inf"), 0.0]
    groups[None] = [float(i % 97) for i in range(500)]
    groups["single"] = [-0.25]
    rows = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in [*values, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["group"]
    )
    medians_df = compute_medians_from_counts(counts_df, ["group"], max_sorted)
    actual = {
        row["group"]: (row["n_values"], row["median"]) for row in medians_df.collect()
    }
    assert actual == {
        group: (len(values), statistics.median(values))
        for group, values in groups.items()
    }


def test_all_null_group_falls_back_to_global_median(spark):
    values = [(1, 10), (1, 20), (1, None), (2, None), (None, 90), (None, None)]
    df = create_local_dataframe(
        spark,
        [(key, value, None) for key, value in values],
        "key int, a double, b double",
    )
    assert set(to_sorted_rows(impute_group_medians(df, ["a", "b"], "key"))) == {
        (1, 10.0, None, 0),
        (1, 20.0, None, 0),
        (1, 15.0, None, 1),
        (2, 20.0, None, 1),
        (None, 90.0, None, 0),
        (None, 20.0, None, 1),
    }


def test_prepare_fails_on_all_null_column_unless_skip_empty_is_set(
    spark, awkward_dir, tmp_path
):
    no_battery_df = load_history(spark, awkward_dir, [2020])
    with pytest.raises(IncompleteTableError, match="battery_charge, battery_discharge"):
        write_prepared(no_battery_df, str(tmp_path / "prepared"))
    assert not (tmp_path / "prepared").exists()
    assert len(prepare(no_battery_df, skip_empty=True).features) == 26


def test_report_counts_nulls_before_and_after_imputation(spark, awkward_dir, tmp_path):
    history_df = load_history(spark, awkward_dir)
    _, report_df = write_prepared(history_df, str(tmp_path))
    report_by_column = {row["column_name"]: row for row in report_df.collect()}
    assert set(report_by_column) == set(NUMERIC_COLUMNS)
    assert (
        report_by_column["nuclear_mw"]["n_missing_before"]
        == history_df.filter("nuclear_mw IS NULL").count()
    )
    assert {row["n_missing_after"] for row in report_by_column.values()} == {0}
