"""Change events that arrive as JSON text (for example from a broker topic).

Each text is parsed against the change-event layout of the captured table. A text that is
not JSON, or not an event (no `op` and no `seq`), is flagged rather than failing the run;
the capture operators then skip and count it with the other malformed events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptide.schemas import change_event


def parse_change_events(texts: DataFrame, row: T.StructType, value_col: str = "value") -> DataFrame:
    """Change events parsed from the JSON column `value_col`, plus `_unreadable` (true for
    texts that do not parse as an event). `source.ts_ms` and `seq` are read as numbers,
    `captured_at` as an ISO timestamp."""
    layout = change_event(row)
    parsed = F.from_json(F.col(value_col), layout, {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    staged = texts.select(F.explode(F.array(parsed)).alias("_e"))
    unreadable = F.col("_e").isNull() | (F.col("_e.seq").isNull() & F.col("_e.op").isNull())
    return staged.select(
        *[F.col("_e").getField(f.name).alias(f.name) for f in layout.fields],
        F.coalesce(unreadable, F.lit(True)).alias("_unreadable"),
    )
