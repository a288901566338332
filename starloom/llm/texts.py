"""Running a function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BATCH_BYTES = 4 << 20


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: list[str],
    results: StructType,
    function: Callable[[list[bytes | None]], dict[str, list]],
) -> DataFrame:
    """``row``, a struct of the columns ``keep``, and the ``results`` that
    ``function`` gives for a list of texts in UTF-8.

    The struct keeps the table's own columns apart from the results, whatever
    their names are. Texts come in lists of about ``BATCH_BYTES``, so memory
    is bounded by that and the longest text.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).cast("binary").alias("text"))
    schema = StructType([StructField("row", source.schema["row"].dataType), *results.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(results)
        for batch in batches:
            texts, start, size = batch.column(1), 0, 0
            lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
            for end, length in enumerate(lengths, 1):
                size += length
                if size >= BATCH_BYTES or end == len(lengths):
                    found = function(texts.slice(start, end - start).to_pylist())
                    columns = [pa.array(found[f.name], f.type) for f in wanted]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns], ["row", *wanted.names])
                    start, size = end, 0

    return source.mapInArrow(run, schema)
