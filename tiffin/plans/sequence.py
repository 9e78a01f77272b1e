"""A registry of gap-free surrogate keys, for consumers that need keys to be consecutive as well as unique."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampNTZType

from tiffin.model.schemas import clean_schema, column
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.ordering import add_row_numbers
from tiffin.operators.relational import aggregate
from tiffin.operators.validation import get_valid_rows
from tiffin.sources.store import Store, Table


class SurrogateKeyRegistry:
    """Assigns surrogate keys from 1, ordered by first batch and then by business key. Assignments are permanent."""

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        key_fields = [
            clean_schema(entity)[name]
            for name in (entity.upsert.surrogate_key, *entity.key)
        ]
        first_batch = column(
            "first_batch_ts",
            TimestampNTZType(),
            "First batch with a valid row for the key",
        )
        store.declare(
            Table(
                "keys",
                StructType([*key_fields, first_batch]),
                f"{entity.description}: numbered keys",
            )
        )

    def read(self) -> DataFrame:
        """Read every business key with its surrogate key and first batch timestamp."""
        return self.store.read("keys")

    def register(self, raw: DataFrame) -> None:
        """Assign the next surrogate keys to the unregistered business keys of valid rows."""
        key = list(self.entity.key)
        last_assigned = self.store.counter("keys")
        new_keys = aggregate(
            get_valid_rows(raw, self.entity), key, first_batch_ts=f"min({LOAD_TIME})"
        )
        if last_assigned:
            new_keys = new_keys.join(self.read(), key, "left_anti")
        rows = add_row_numbers(
            new_keys,
            ["first_batch_ts", *key],
            self.entity.upsert.surrogate_key,
            after=last_assigned,
        )
        with self.store.commit() as commit:
            commit.set_counter(
                "keys", last_assigned + commit.append("keys", rows).metrics["row_count"]
            )
