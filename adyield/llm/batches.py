"""Column functions over Arrow batches, and the word split shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: ASCII capitals to small letters, every other byte unchanged.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text: str | None) -> list[bytes]:
    """Runs of bytes other than space and ``\\x09-\\x0D``, with A-Z in lower case.

    UTF-8 never uses those separators inside a character, so this equals
    splitting the text itself.  Null and blank texts have no words.
    """
    return text.encode().translate(LOWER).split() if text else []


def batched(make: Callable[[], Callable[..., pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function whose task-long state ``make()`` builds once per task.

    ``make()`` returns a function from Arrow arrays (one per argument column)
    to one Arrow array of the same length.
    """
    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield apply(batch)

    return arrow_udf(one, returns)


def texts(batch: pa.Array) -> Iterator[str | None]:
    """The strings of a batch one by one, so that only one is held as a Python object."""
    return (x.as_py() for x in batch)
