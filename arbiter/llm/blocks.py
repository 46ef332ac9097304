"""Work on blocks of rows that must meet in one task, each of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def in_blocks(rows: DataFrame, work: Callable[[list[tuple]], list[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each ``block`` (the first column) that has more than one row.

    Many small blocks share a task; the rows of one are held in memory together.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, waiting = None, []
        for batch in batches:
            found = []
            for row in zip(*(batch[c] for c in batch.columns)):
                if row[0] != block:
                    if len(waiting) > 1:
                        found += work(waiting)
                    block, waiting = row[0], []
                waiting.append(row)
            yield pd.DataFrame(found, columns=names)
        if len(waiting) > 1:
            yield pd.DataFrame(work(waiting), columns=names)

    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(run, schema)
