"""Running Python work over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters handed to the work at once; one longer text goes alone.
BATCH_CHARS = 4_000_000

Rows = list[tuple]


def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Rows]:
    """Rows of the batches as tuples whose last field is a text (null: empty),
    cut into lists of at most ``BATCH_CHARS`` characters."""
    for batch in batches:
        *others, texts = [c.to_pylist() for c in batch.columns]
        rows, chars = [], 0
        for row in zip(*others, texts, strict=True):
            text = row[-1] or ""
            if rows and chars + len(text) > BATCH_CHARS:
                yield rows
                rows, chars = [], 0
            rows.append((*row[:-1], text))
            chars += len(text)
        if rows:
            yield rows


def map_texts(
    docs: DataFrame,
    columns: list[str | Column],
    work: Callable[[Iterator[Rows]], Iterator[Rows]],
    schema: str,
) -> DataFrame:
    """``work`` on the rows of each partition; the last of ``columns`` is the
    text. ``work`` gets and yields lists of tuples, so memory stays bounded by
    a batch; ``schema`` names what it yields."""
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in work(in_chunks(batches)):
            if rows:
                cols = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(cols, out, strict=True)], schema=out
                )

    # Plain names, since the call can't take those that need quoting.
    return docs.select(*columns).toDF(*(f"_{i}" for i in range(len(columns)))).mapInArrow(run, schema)


def documents(spark, data_dir: str) -> DataFrame:
    """The folder's ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
