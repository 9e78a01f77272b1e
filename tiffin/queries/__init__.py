"""Built-in queries over a folder of exported tables (see ``tiffin.sources.dataset``).

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables
use a new folder under ``spark.checkpoint.dir`` and never modify ``data_dir``.
"""

from datetime import datetime

# Timestamp of the next load into the exported raw tables, and the offset their feeds were consumed up to.
NEXT_LOAD = datetime(2024, 3, 8, 3)
CONSUMED_THROUGH = datetime(2024, 3, 3, 12)
