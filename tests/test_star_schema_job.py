"""The job as it is submitted: raw CSV files and a text dictionary in, seven tables out."""

from __future__ import annotations

from runway.plans import star_schema
from runway.sources.landed import read_dictionary_lines, read_landed_rows
from tests.oracle import rows_of_spark


def test_raw_files_give_the_same_tables_as_parquet(spark, small_dir, tmp_path):
    rows = read_landed_rows(spark, small_dir).dropDuplicates(["src_file", "src_line"]).toPandas()
    rows = rows.sort_values(["src_file", "src_line"], ignore_index=True)
    # A file's lines are numbered as they stand in it.
    rows["src_line"] = rows.groupby("src_file").cumcount() + 1
    (tmp_path / "csv").mkdir()
    for name, own in rows.groupby("src_file"):
        own.drop(columns=["src_file", "src_line", "loaded_at"]).to_csv(tmp_path / "csv" / name, index=False)
    lines = [r.line for r in read_dictionary_lines(spark, small_dir).orderBy("line_no").collect()]
    (tmp_path / "dictionary.txt").write_text("\n".join(lines) + "\n")
    rows.drop(columns="loaded_at").to_parquet(tmp_path / "rows.parquet")

    star_schema.main(["--rows", f"{tmp_path}/csv", "--rows-format", "csv", "--dictionary", f"{tmp_path}/dictionary.txt",
                      "--dictionary-format", "text", "--output", f"{tmp_path}/from_files"])
    star_schema.main(["--rows", f"{tmp_path}/rows.parquet", "--dictionary", f"{small_dir}/dictionary_lines.parquet",
                      "--output", f"{tmp_path}/from_parquet"])
    for name in star_schema.STAR_TABLES:
        got, want = (spark.read.parquet(star_schema.table_path(f"{tmp_path}/{part}", name))
                     for part in ("from_files", "from_parquet"))
        assert got.columns == want.columns and got.count() > 0
        assert rows_of_spark(got) == rows_of_spark(want), name
