"""Micro-batches of a stream that finds many files waiting."""

from clicklens.streaming.backlog import files_per_batch


def test_a_long_backlog_needs_no_more_batches(spark, tmp_path):
    for i in range(50):
        (tmp_path / f"clicks-{i}.tsv").write_text("")
    assert files_per_batch(spark, str(tmp_path), 4) == 7
    assert files_per_batch(spark, str(tmp_path), 20) == 20
