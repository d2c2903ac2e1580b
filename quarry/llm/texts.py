"""Running a Python function over every whole text of a table, in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a run of characters other than the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Characters that markup and tables use and prose rarely does.
SYMBOLS = "#*$%&|<>"


def map_texts(docs: DataFrame, columns: str, make: Callable[[], Callable[[list[str | None]], list[tuple]]],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` and, beside them, the ``columns`` computed from each text.

    ``make`` runs once per task and returns the function that turns a list of texts into one tuple of
    column values per text; costly set-up (a tokenizer, a model) belongs there. Null texts reach it as
    None. Other columns of ``docs`` are not read, so they may have any name, those of ``columns``
    included. Rows stay in the task that scanned them: nothing is shuffled.
    """
    read = keep if text in keep else (*keep, text)
    source = docs.select(*[F.col(f"`{name}`") for name in read])
    added = StructType.fromDDL(columns)
    schema = StructType(source.schema.fields[:len(keep)] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            rows = compute(batch.column(read.index(text)).to_pylist())
            values = list(zip(*rows)) or [()] * len(added)
            made = [pa.array(v, f.type) for v, f in zip(values, list(arrow)[len(keep):])]
            kept = [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *made], schema=arrow)

    return source.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
