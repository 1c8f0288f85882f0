"""Tables that jobs write on the way."""

from pathlib import Path
from urllib.parse import urlparse

from ledgerlens.session import discard, materialize


def test_discard_removes_only_written_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    kept, gone = materialize(given, "kept"), materialize(given, "gone")
    folder = Path(urlparse(gone.inputFiles()[0]).path).parent
    discard(gone, given)
    discard(gone)
    assert not folder.exists()
    assert kept.count() == given.count() == 3
