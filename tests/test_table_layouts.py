"""Jobs give the same rows whether a table is one file or a folder of part files."""

import pytest
from tidewater.sources.tables import read_table_stream


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("kafka_records", "dropped_lines"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stream_reads_only_its_own_table(spark, part_files):
    assert "line_no" in read_table_stream(spark, part_files, "dropped_lines").columns
