"""Row counts observed during writes or checkpoints, and table fingerprints."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, xxhash64


class RowCounts:
    """Named row count observations for a single query plan.

    Only observe after the plan's last shuffle: Spark may run an earlier stage twice for sampling,
    or prune it from the final plan if it is empty.
    """

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(
        self, df: DataFrame, name: str, condition: Column | None = None
    ) -> DataFrame:
        """Return ``df`` with a row count observation registered under ``name``.

        The first action counts all rows, or only those matching ``condition`` if given.
        """
        self._observations[name] = Observation()
        count = F.count("*") if condition is None else count_if(condition)
        return df.observe(self._observations[name], count.alias("rows"))

    def result(self) -> dict[str, int]:
        """Return the counts by name once the observed actions have finished."""
        return {
            name: observation.get["rows"]
            for name, observation in self._observations.items()
        }


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent checksum of the rows in one scan, without shuffling them."""
    columns = [df[name] for name in sorted(df.columns)]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).first()
    return f"{count}-{int(hash_sum or 0) % (1 << 64):016x}"
