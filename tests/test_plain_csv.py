"""Plain CSV conversion: each file keeps its own columns, typed by what they hold."""

import tempfile
from datetime import datetime, timezone

from fathomkit.sources.plain_csv import convert_plain


def test_files_of_each_layout_are_written_typed_and_whole(spark):
    early, late = (datetime(2026, 1, day, tzinfo=timezone.utc) for day in (1, 2))
    drops = spark.createDataFrame([
        ("a.csv", early, "id,depth\n9,9.5\n"),  # replaced by the later version
        ("a.csv", late, "id,depth\n1,2.5\n2,\n"),
        ("b.csv", early, "id,depth\n3,4\n4,0.5\n"),
        ("c.csv", early, 'note,at\n"x, y",2026-01-05T10:00:00Z\n'),
    ], "path string, modified_utc timestamp, content string")
    types = convert_plain(drops, tempfile.mkdtemp(prefix="fathomkit-plain-")).collect()
    assert {(r.path, r.column_name, r.inferred_type) for r in types} == {
        ("a.csv", "id", "bigint"), ("a.csv", "depth", "double"), ("b.csv", "id", "bigint"), ("b.csv", "depth", "double"),
        ("c.csv", "note", "string"), ("c.csv", "at", "timestamp")}
    numbers, notes = ({r.folder for r in types if r.path in paths} for paths in (("a.csv", "b.csv"), ("c.csv",)))
    assert len(numbers) == len(notes) == 1
    read = lambda folder: spark.read.parquet(*folder)
    assert sorted((r.path, r.id, r.depth) for r in read(numbers).collect() if r.depth) == [
        ("a.csv", 1, 2.5), ("b.csv", 3, 4.0), ("b.csv", 4, 0.5)]
    assert read(numbers).count() == 4
    assert [r.note for r in read(notes).where("at = timestamp '2026-01-05 10:00:00'").collect()] == ["x, y"]
