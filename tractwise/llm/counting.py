"""Map-side aggregation of counts before a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

_MAX_BUFFER_BYTES = 24 << 20


def partial_sums(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum the last column, grouped by the others, in bounded memory. Output keys may repeat."""
    buffer, buffer_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffer_bytes += table.nbytes
        if buffer_bytes > _MAX_BUFFER_BYTES:
            buffer = [_sum_by_key(buffer)]
            buffer_bytes = buffer[0].nbytes
            if buffer_bytes > _MAX_BUFFER_BYTES // 2:
                yield from buffer.pop().to_batches()
                buffer_bytes = 0
    if buffer:
        yield from _sum_by_key(buffer).to_batches()
    pa.default_memory_pool().release_unused()


def _sum_by_key(tables: list[pa.Table]) -> pa.Table:
    *key_cols, count_col = tables[0].column_names
    groups = pa.concat_tables(tables).group_by(key_cols, use_threads=False)
    return groups.aggregate([(count_col, "sum")]).rename_columns([*key_cols, count_col])
