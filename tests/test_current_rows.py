"""Current rentals and payments are collapsed once a landing, and later landings add what they touched."""

import datetime as dt
import os
import tempfile

from fleetstar.plans import warehouse
from fleetstar.sources.schemas import SCHEMAS
from fleetstar.sources.tables import Sources


def rental(key, hour, returned=None):
    stamp = dt.datetime(2024, 1, 1, hour)
    return (key, None, 1, 1, 1, dt.date(2024, 1, 1), returned, None, stamp, stamp)


def test_later_landings_replace_the_rows_they_touch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = dt.date(2024, 1, 5)
    nights = [[rental(1, 1), rental(1, 2), rental(2, 1)], [rental(1, 3, back), rental(3, 3)], [rental(3, 4, back)]]
    landings = [os.path.join(root, str(n)) for n in range(len(nights))]
    for folder, rows in zip(landings, nights):
        payment = spark.createDataFrame([], SCHEMAS["payment"])
        warehouse.write_current(Sources(spark, folder).with_tables(rental=spark.createDataFrame(rows, SCHEMAS["rental"]), payment=payment), folder)
    src = warehouse.read_current(Sources(spark, root), landings)
    found = sorted((r["rental_id"], r["technical_timestamp"].hour, r["return_date"]) for r in src.current["rental"].collect())
    assert found == [(1, 3, back), (2, 1, None), (3, 4, back)]
    # Landings without collapsed rows are read from their extracts.
    assert warehouse.read_current(Sources(spark, root), [os.path.join(root, "none")]).current == {}
    assert "rental" not in src.with_tables(rental=src.current["rental"]).current
