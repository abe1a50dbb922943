"""Names for working columns that no column of the caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(docs: DataFrame, *wanted: str) -> list[str]:
    """Each name of ``wanted``, with as many underscores after it as it takes to be new in ``docs``, whatever the case."""
    taken, out = {c.lower() for c in docs.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def others(docs: DataFrame, *replaced: str) -> list[str]:
    """The columns of ``docs`` except those that a result replaces, quoted for ``select``."""
    gone = {c.lower() for c in replaced}
    return [quoted(c) for c in docs.columns if c.lower() not in gone]


def quoted(name: str) -> str:
    """The name as an identifier, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"
