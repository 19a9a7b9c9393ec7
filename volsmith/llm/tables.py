"""Steps shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volsmith.session import work_dir


#: Bytes that Python workers are sent at once. Each batch is held several times, by the executor and by its workers.
ARROW_BYTES = "16m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach, so a lost executor never
    costs more than its running tasks. From the first such step on, the session sends
    Python workers smaller batches.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def by_size(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters; a longer text stands alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
