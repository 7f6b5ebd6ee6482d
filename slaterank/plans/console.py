"""Console output for the end-to-end jobs."""

import time

from pyspark.sql import DataFrame

from slaterank.sources.scratch import materialize

PREVIEW_ROWS = 10


class Console:
    """Prints previews, the result and the time elapsed since creation, unless ``quiet`` is set."""

    def __init__(self, quiet: bool) -> None:
        self._quiet = quiet
        self._started = time.monotonic()

    def preview(self, title: str, df: DataFrame) -> None:
        if not self._quiet:
            print(title)
            df.show(PREVIEW_ROWS, truncate=200)

    def report(self, title: str, result: DataFrame) -> DataFrame:
        """Print and return ``result``, materialized to avoid recomputation. No-op if ``quiet``."""
        if self._quiet:
            return result
        result = materialize(result)
        self.preview(title, result.orderBy(*result.columns))
        print(f"Elapsed: {time.monotonic() - self._started:.1f} seconds")
        return result
