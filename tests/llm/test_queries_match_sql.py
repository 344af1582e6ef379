"""Check that corpus queries expressible in SQL match their DuckDB reference queries."""

import pytest

from clicktide.llm import queries, queries_sql
from clicktide.llm.__main__ import main
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "exact_duplicates", "near_duplicates", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))

    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_quality_query_uses_single_scan_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_dir))

    assert plan.count("FileScan") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data", sample_dir, "--output", str(tmp_path / "out")])

    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df, run_sql(sample_dir, queries_sql.URL_VERDICTS))
