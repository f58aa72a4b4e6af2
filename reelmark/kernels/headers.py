"""Skip the header line of each file in a stream of text files."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's first line. The ``file`` column is null after a file's first block."""
    prev_file = pa.nulls(1, pa.int64())
    for batch in filter(len, batches):
        files = batch["file"]
        is_same_file = pc.equal(
            files, pa.concat_arrays([prev_file, files[:-1]])
        ).fill_null(False)
        prev_file = files[-1:]
        yield batch.select(["value"]).filter(pc.or_(is_same_file, files.is_null()))
