"""A Spark data source that reads binary record files by byte range.

Records have a fixed size, so a file can be cut anywhere between two of them:
each task reads its own range, and neither a file nor its content is ever held
whole.  The driver only lists names and sizes, as for any file source.

    spark.dataSource.register(RecordFiles)
    spark.read.format("image_records").load(folder)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pixelframe.functions.columns import NUM_CLASSES
from pixelframe.sources.record_files import CHANNELS, PIXEL_BYTES, RECORD_BYTES, SIDE, filesystem_for

#: About 50 MB of a file.
RECORDS_PER_TASK = 16_384
RECORDS_PER_BATCH = 1024


@dataclass
class RecordRange(InputPartition):
    """Records ``first`` to ``stop`` of a file whose record 0 has the image id ``base``."""

    path: str
    base: int
    first: int
    stop: int


class RecordFiles(DataSource):
    """Image rows of every complete ``.bin`` file below a folder.

    Files that end within a record, and records whose label byte is no class,
    give no rows.  Option ``recordsPerTask`` sets how much of a file a task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "image_records"

    def schema(self) -> str:
        return ("image_id bigint, path string, record_index int, label int, channels int, height int, width int, "
                "pixels array<smallint>")

    def reader(self, schema) -> DataSourceReader:
        return RecordRangeReader(self.options["path"], int(self.options.get("recordsPerTask", RECORDS_PER_TASK)))


class RecordRangeReader(DataSourceReader):
    def __init__(self, folder: str, records_per_task: int):
        if records_per_task < 1:
            raise ValueError("recordsPerTask must be at least 1")
        self.folder, self.records_per_task = folder, records_per_task

    def partitions(self) -> list[RecordRange]:
        fs, root = filesystem_for(self.folder)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        ranges, base = [], 0
        for file in sorted(found, key=lambda f: f.path):
            if file.type != pafs.FileType.File or not file.path.endswith(".bin") or file.size % RECORD_BYTES:
                continue
            records = file.size // RECORD_BYTES
            ranges += [RecordRange(file.path, base, k, min(k + self.records_per_task, records))
                       for k in range(0, records, self.records_per_task)]
            base += records
        return ranges or [RecordRange("", 0, 0, 0)]

    def read(self, partition: RecordRange) -> Iterator[pa.RecordBatch]:
        if partition.first == partition.stop:
            return
        fs, _ = filesystem_for(self.folder)
        with fs.open_input_file(partition.path) as file:
            for first in range(partition.first, partition.stop, RECORDS_PER_BATCH):
                n = min(RECORDS_PER_BATCH, partition.stop - first)
                data = np.frombuffer(file.read_at(n * RECORD_BYTES, first * RECORD_BYTES), np.uint8).reshape(n, RECORD_BYTES)
                at = np.flatnonzero(data[:, 0] < NUM_CLASSES)
                index = (first + at).astype(np.int32)
                pixels = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * PIXEL_BYTES,
                                                  data[at, 1:].astype(np.int16).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(partition.base + index.astype(np.int64)), pa.array([partition.path] * len(at), pa.string()),
                     pa.array(index), pa.array(data[at, 0].astype(np.int32)),
                     *[pa.array(np.full(len(at), v, np.int32)) for v in (CHANNELS, SIDE, SIDE)], pixels],
                    names=["image_id", "path", "record_index", "label", "channels", "height", "width", "pixels"])
