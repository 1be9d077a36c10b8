import pytest

from panelcast.jobs import ingest

HEAD = "Symbol,Date,open,high,low,close,volume"


def test_files_with_other_columns_give_one_table(spark, tmp_path):
    given, out = tmp_path / "in", str(tmp_path / "out")
    (given / "late").mkdir(parents=True)
    row = "2024-01-02 03:04:05.000006,1,2,1,+1.5,1e3"
    (given / "a.csv").write_text(f'{HEAD}\n000001,{row}\n" ab",{row}\nBAD,2024-01-02,1,2,1,n/a,5\nSHORT,2024-01-02\n,{row}\nX,someday,1,2,1,1,5\n')
    (given / "late" / "b.csv").write_text('"volume",close,low,high,open,note,time,symbol\n7,4,3,5,4,"two\nlines, ""quoted""",2024-01-03,000001\n')
    rows = ingest.ingest_csv(spark, str(given), out).orderBy("symbol", "ts").collect()
    assert [(r["symbol"], str(r["ts"]), *r[2:]) for r in rows] == [
        ("000001", "2024-01-02 03:04:05.000006", 1, 2, 1, 1.5, 1000), ("000001", "2024-01-03 00:00:00", 4, 5, 3, 4, 7), ("AB", "2024-01-02 03:04:05.000006", 1, 2, 1, 1.5, 1000)]
    dropped = spark.read.parquet(f"{out}/bars/dropped=true")
    assert sorted(r["reason"] for r in dropped.collect()) == ["broken line", "invalid close", "no symbol", "no time"]
    assert dropped.where("reason = 'invalid close'").first()["given"]["close"] == "n/a"
    assert tuple(spark.read.parquet(f"{out}/report").first()) == (7, 4)


def test_missing_folder_and_columns_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_csv(spark, str(tmp_path / "none"))
    (tmp_path / "a.csv").write_text("symbol,date,open,high,low,close\nA,2024-01-01,1,1,1,1\n")
    with pytest.raises(ValueError, match="volume"):
        ingest.ingest_csv(spark, str(tmp_path))
