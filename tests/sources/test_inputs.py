import pytest

from streetledger.sources.inputs import Inputs
from tests.support.comparing import assert_same_rows


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "1")
    files = {
        "long.csv": [f"line {line_no}" * (line_no % 4) for line_no in range(1, 200)],
        "short.csv": ["a", "b"],
    }
    (tmp_path / "landed/requests").mkdir(parents=True)
    for file_name, lines in files.items():
        (tmp_path / "landed/requests" / file_name).write_text("\r\n".join(lines))
    expected = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(Inputs(spark, str(tmp_path)).request_lines, expected)


def test_reads_one_page_per_file_with_optional_metadata_from_file_name(spark, tmp_path):
    (tmp_path / "landed/pages").mkdir(parents=True)
    (tmp_path / "landed/pages/7-4000-2000-2.json").write_text("[\n]")
    (tmp_path / "landed/pages/export.json").write_text("[{}]")
    pages_df = Inputs(spark, str(tmp_path)).pages.drop("page_id", "fetched_at")
    assert_same_rows(
        pages_df, [(7, 4000, 2000, 2, "[\n]"), (None, None, None, None, "[{}]")]
    )


def test_csv_table_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "area_population.csv").write_text(
        "population,side,area_number\n500,East,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        Inputs(spark, str(tmp_path)).population.collect()


def test_only_history_input_is_optional(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.history_if_any.isEmpty()
    with pytest.raises(FileNotFoundError, match="requests_raw"):
        inputs.raw.count()
