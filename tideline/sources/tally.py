"""Metrics observed during a write, which avoid a second scan to count the rows."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Tally:
    """Collects the row count and any additional aggregates for a single write.

    Attach it after the write's last shuffle. Spark counts each task of the final stage once, whereas an earlier stage
    that is recomputed after executor loss would double-count its rows.
    """

    def __init__(self, **measures: Column):
        self._measures = {"rows": F.count("*"), **measures}
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. Write the result only once."""
        return df.observe(
            self._observation,
            *(measure.alias(name) for name, measure in self._measures.items())
        )

    def __getitem__(self, name: str):
        """Return a metric by name. The write must have finished."""
        return self._observation.get[name]
