"""Compressed, converted and titled text files."""

import gzip

from quarry.plans.recalls import scan_recall_csv_files
from quarry.sources.delimited import convert_tsv_to_csv, scan_csv, scan_tsv_gzip


def test_gzip_files_are_read_together(spark, tmp_path):
    for i in range(3):
        with gzip.open(tmp_path / f"part{i}.tsv.gz", "wt", encoding="utf-8") as f:
            f.write("name\tvalue\n" + "".join(f"n{i}{k}\t\"{k} é\n" for k in range(4)))
    found = scan_tsv_gzip(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted((f"n{i}{k}", f'"{k} é') for i in range(3) for k in range(4))
    assert found.rdd.getNumPartitions() <= 3


def test_tsv_becomes_csv_unchanged(spark, tmp_path):
    rows = [("a,b", ' "x" '), ("é", "1;2"), ("'", "end")]
    (tmp_path / "in.tsv").write_text("first\tsecond\n" + "".join("\t".join(r) + "\n" for r in rows), encoding="utf-8")
    convert_tsv_to_csv(spark, str(tmp_path / "in.tsv"), str(tmp_path / "out"))
    found = scan_csv(spark, str(tmp_path / "out"))
    assert found.columns == ["first", "second"] and sorted(map(tuple, found.collect())) == sorted(rows)


def test_recall_files_are_read_alike_however_they_split(spark, tmp_path):
    # Made-up recalls.
    rows = [f'"May {k}, 2001",R-{k:03},Class I,"Ham, ""{k}""",,"1,{k:03}"' for k in range(200)]
    text = "Recalls of 2001\nRecall Date,Recall Number,Recall Class,Product,Reason for Recall,Pounds Recalled\n" + "\n \t\n".join([*rows, "x, R-2 ,,", ",,,,,9,extra"])
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(text, encoding="utf-8")
    want = [(f"May {k}, 2001", f"R-{k:03}", "Class I", f'Ham, "{k}"', None, f"1,{k:03}") for k in range(200)]
    want += [("x", " R-2 ", None, None, None, None), (None, None, None, None, None, "9")]
    want = sorted([(name, *r) for name in ("a.csv", "b.csv") for r in want], key=repr)
    for size in ("134217728", "900"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert sorted(map(tuple, scan_recall_csv_files(spark, str(tmp_path)).collect()), key=repr) == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
