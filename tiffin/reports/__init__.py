"""Read-only reports on loads, data quality, history and deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.model.spec import Entity

# Entities paired with their raw tables, for reports that span the warehouse.
RawTables = Sequence[tuple[Entity, DataFrame]]
