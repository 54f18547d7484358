"""Check that the approximate jobs stay within their documented error bounds of the exact results."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_date

from headrace.jobs import estimates, shared_sql
from headrace.jobs.audits_sql import LATE_WRITES
from headrace.jobs.monitoring_sql import FINAL_REPORTS
from headrace.operators import sketches
from tests.comparison import run_sql, collect_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(
    actual: tuple, values: list[int], probabilities: tuple[float, ...]
) -> None:
    count, *quantiles, max_value = actual
    assert (count, max_value) == (len(values), max(values)) and quantiles == sorted(
        quantiles
    )
    for probability, quantile in zip(probabilities, quantiles, strict=True):
        assert quantile in values
        assert (
            sum(value <= quantile for value in values) >= (probability - 0.01) * count
        )
        assert sum(value < quantile for value in values) <= (probability + 0.01) * count


def iter_scalar_fields(
    value, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_scalar_fields(child, (*path, key))
    elif not isinstance(value, list | None):
        yield "__".join(path), (isinstance(value, bool), value)


def test_field_profile(spark, tables_dir):
    record_counts = Counter()
    values_by_field = defaultdict(list)
    for resource, payload in collect_tuples(
        run_sql(f"SELECT resource, payload FROM {shared_sql.objects()}", tables_dir)
    ):
        record_counts[resource] += 1
        for name, value in iter_scalar_fields(json.loads(payload)):
            values_by_field[resource, name].append(value)
    expected = {
        key: (record_counts[key[0]], len(values), approx_count(len(set(values))))
        for key, values in values_by_field.items()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_field_profile(spark, tables_dir))
    } == expected


def test_key_growth(spark, tables_dir):
    query = f"SELECT {shared_sql.utc_date('updated_at')} AS day, list(order_id) FROM db_orders GROUP BY day"
    expected, seen_keys = [], set()
    for day, keys in collect_tuples(
        run_sql(f"{query} HAVING day IS NOT NULL ORDER BY day", tables_dir)
    ):
        seen_keys.update(keys)
        expected.append(
            (day, len(keys), approx_count(len(set(keys))), approx_count(len(seen_keys)))
        )
    assert (
        sorted(collect_tuples(estimates.approx_key_growth(spark, tables_dir)))
        == expected
    )


def test_lateness_quantiles(spark, tables_dir):
    lags = dict(
        collect_tuples(
            run_sql(
                f"SELECT batch_no, list(lag_seconds) FROM ({LATE_WRITES}) GROUP BY ALL",
                tables_dir,
            )
        )
    )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            estimates.approx_lateness_quantiles(spark, tables_dir)
        )
    }
    assert actual.keys() == lags.keys()
    for batch_no, values in lags.items():
        assert_quantiles(actual[batch_no], values, (0.5, 0.9, 0.99))


def test_run_durations(spark, tables_dir):
    query = f"""
        SELECT tenant, source_type, list(micros // 1000) FROM {FINAL_REPORTS} JOIN load_specs USING (spec_id)
        WHERE NOT failed AND micros >= 0 GROUP BY ALL"""
    durations = {row[:2]: row[2] for row in collect_tuples(run_sql(query, tables_dir))}
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_run_durations(spark, tables_dir))
    }
    assert actual.keys() == durations.keys()
    for group, values in durations.items():
        assert_quantiles(actual[group], values, (0.5, 0.95, 0.99))


def test_hot_keys(spark, tables_dir):
    hot_keys_by_column = defaultdict(dict)
    for table, column, value, *counts in collect_tuples(
        estimates.approx_hot_keys(spark, tables_dir)
    ):
        hot_keys_by_column[table, column][value] = tuple(counts)
    columns = [
        ("db_orders", "customer_id"),
        ("db_orders", "order_id"),
        ("db_events", "customer_id"),
    ]
    for table, column in [*columns, ("db_stock", "depot_id")]:
        exact_counts = Counter(
            pq.read_table(f"{tables_dir}/{table}.parquet")[column]
            .drop_null()
            .to_pylist()
        )
        actual, total = hot_keys_by_column[table, column], exact_counts.total()
        assert {
            value for value in exact_counts if exact_counts[value] > 0.01 * total
        } <= actual.keys()
        for value, counts in actual.items():
            assert exact_counts[value] >= 0.005 * total and counts == (
                pytest.approx(exact_counts[value], abs=0.005 * total),
                total,
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    """One key covers 1.25% of the rows and another 0.4%; 10% of rows have a null key and the rest are distinct."""
    key_expr = "CASE WHEN id % 80 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 WHEN id % 10 = 3 THEN NULL ELSE id END AS key"
    df = spark.range(400_000, numPartitions=8).selectExpr(key_expr)
    heavy_hitters = collect_tuples(
        sketches.find_heavy_hitters(df, ["key"], min_share=0.01)
    )
    assert heavy_hitters == [("key", -1, pytest.approx(5_000, abs=1_800), 360_000)]
    growth_df = sketches.estimate_key_growth(
        sketches.daily_key_sketches(df, current_date(), "key")
    )
    assert growth_df.first().approx_keys_to_date == approx_count(
        360_000 - 5_000 - 1_600
    )
