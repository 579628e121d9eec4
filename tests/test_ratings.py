"""Rating files taken in as a stream.  Files and lines are made up."""

from mlweave.streaming.ratings import current_file_ratings, start_rating_intake


def take_in(spark, folder, out):
    start_rating_intake(spark, str(folder), str(out), files_per_trigger=2).awaitTermination()
    return sorted(tuple(r) for r in current_file_ratings(spark, str(out)).collect())


def test_rating_files_in_any_order_and_twice(spark, tmp_path):
    files = {"2026-01-03.csv": ["1,10,3.0", "2,10,4.5", "1,10,2.0"], "2026-01-01.csv": ["1,10,5.0", "3,11,1", "x,1,2", "3,11,", "3,11,9"],
             "2026-01-02.csv": [" 2 , 10 , 1 ", "", "3,12,5,5"]}
    want = [(1, 10, 2.0, "2026-01-03.csv", 3), (2, 10, 4.5, "2026-01-03.csv", 2), (3, 11, 1.0, "2026-01-01.csv", 2)]
    for case, order in enumerate([sorted(files), sorted(files, reverse=True)]):
        folder, out = tmp_path / f"in{case}", tmp_path / f"out{case}"
        folder.mkdir()
        for name in order:
            (folder / name).write_text("\n".join(files[name]) + "\n")
            found = take_in(spark, folder, out)
        assert found == want
        batches = sorted((out / "ratings").glob("batch_id=*"))
        assert take_in(spark, folder, out) == want and sorted((out / "ratings").glob("batch_id=*")) == batches
        again = folder / "again"  # the same file in another folder
        again.mkdir()
        (again / "2026-01-01.csv").write_text("\n".join(files["2026-01-01.csv"]) + "\n")
        assert take_in(spark, folder, out) == want
        rejects = {(r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(str(out / "quarantine")).collect()}
        assert rejects == {("2026-01-01.csv", 3, "bad_id"), ("2026-01-01.csv", 4, "bad_number"), ("2026-01-01.csv", 5, "out_of_range"),
                           ("2026-01-02.csv", 2, "blank"), ("2026-01-02.csv", 3, "field_count")}
