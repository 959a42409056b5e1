"""A corpus split into fixed document blocks, for multi-pass jobs that join intermediate results back to the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import monotonically_increasing_id

from tagpulse.llm.words import chunk_bounds
from tagpulse.llm.workers import arrow_schema, prepare_workers
from tagpulse.scratch import new_scratch_path

BLOCK_BYTES = 4 << 20

# Blocks are already compressed, and large enough that the writer must be able to close a row group after any row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


@dataclass(frozen=True)
class BlockTable:
    """A materialized table of ``count`` blocks, each with a unique ID, holding ``text_bytes`` of text in total.

    Blocks follow the input order, so key skew cannot affect their size.
    """

    table: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockTable:
        """Pack all columns of ``docs``, without a shuffle, into blocks of at most ``block_bytes`` plus one text."""
        spark = docs.sparkSession
        schema_ddl = "text_bytes BIGINT, rows BINARY"
        prepare_workers(spark)
        schema = arrow_schema(schema_ddl)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_bounds(batch["text"], block_bytes):
                    yield pa.record_batch(
                        [[batch["text"][chunk].nbytes], [_serialize(batch[chunk])]],
                        schema=schema,
                    )

        blocks = docs.mapInArrow(pack_blocks, schema_ddl).withColumn(
            "block", monotonically_increasing_id()
        )
        path = new_scratch_path(spark, "blocks")
        blocks.write.options(**_PARQUET_OPTIONS).parquet(path)
        table = spark.read.schema(blocks.schema).parquet(path)
        num_blocks, text_bytes = table.selectExpr(
            "count(*)", "coalesce(sum(text_bytes), 0)"
        ).first()
        return cls(table.select("block", "rows"), num_blocks, text_bytes)

    def map(
        self, func: Callable[[int, pa.Table], pa.Table], schema_ddl: str
    ) -> DataFrame:
        """Apply ``func(block_id, documents)`` to each block."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield from func(block_id, _deserialize(payload)).to_batches()

        return self.table.mapInArrow(map_blocks, schema_ddl)

    def revisit(
        self,
        grouped: GroupedData,
        func: Callable[[int, pa.Table, pa.Table], dict],
        schema_ddl: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``grouped`` and apply ``func(block_id, documents, group_rows)`` to each.

        ``grouped`` must be grouped by block ID, and ``func`` returns a dict of output columns.
        """
        schema = arrow_schema(schema_ddl)

        def process_cogroup(block: pa.Table, group_rows: pa.Table) -> pa.Table:
            return pa.table(
                func(
                    block["block"][0].as_py(),
                    _deserialize(block["rows"][0]),
                    group_rows,
                ),
                schema,
            )

        return (
            self.table.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(process_cogroup, schema_ddl)
        )
