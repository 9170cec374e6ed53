import tracemalloc

import pyarrow as pa

from cdcmart.sources.archives import unpack


def test_unpack_peak_memory_does_not_scale_with_files_per_batch(spark, monkeypatch):
    # Use a synthetic download record.
    download = dict(
        file_id=1, source_name="s", content_type="text/plain", payload=b"a,b\n" * 750
    )
    downloads = spark.createDataFrame([download])
    monkeypatch.setattr(type(downloads), "mapInArrow", lambda df, func, schema: func)
    unpack_batches = unpack(downloads, as_text=True)

    def measure_peak_memory(file_count: int) -> int:
        batch = pa.RecordBatch.from_pylist([download] * file_count)
        tracemalloc.start()
        try:
            assert (
                sum(len(chunks) for chunks in unpack_batches(iter([batch])))
                == file_count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_memory(500) > measure_peak_memory(5000)
