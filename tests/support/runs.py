"""Run the catalog queries concurrently against one dataset."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tests.support.results import Database, collect_dicts
from tiffin.queries.catalog import QUERIES


class QueryRuns:
    """Cached query results keyed by name. Queries run concurrently because planning time dominates on small tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.database = Database(folder)
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._futures = {name: self._pool.submit(self._run, name) for name in QUERIES}
        self._results = {}

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self._results:
            future = self._futures[name]
            self._results[name] = (
                self._run(name) if future.cancel() else future.result()
            )
        return self._results[name]

    def __enter__(self) -> "QueryRuns":
        return self

    def __exit__(self, *exc_info) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, name: str) -> list[dict]:
        return collect_dicts(QUERIES[name](self.spark, self.folder))
