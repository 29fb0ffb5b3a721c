import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chainlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("chainlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def events():
    """Made-up events of few SKUs, orders and days; one SKU has most of them. Some fields are null or unreadable."""
    rng, rows = random.Random(2), []
    start, text = dt.datetime(2026, 4, 1), lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")

    def moment(days=12):
        return start + dt.timedelta(hours=6 * rng.randrange(4 * days))

    for i in range(700):
        kind = rng.choice(["order_created", "order_delayed", "inventory_low", "inventory_low", "Order_Created"])
        sku = rng.choice(["A", "A", "A", "B", "b", None])
        order = rng.choice([f"O{rng.randrange(60)}", None])
        old, new, expected = (rng.choice([text(moment(20)), text(moment(20)), "soon", None]) for _ in range(3))
        rows.append((f"E{i % 500}", kind, text(moment()), rng.choice(["Norte", "Sul", None]), sku, rng.choice([None, 0, 5, 40]), order, expected, old, new, rng.choice([None, 3, 9]), moment(4)))
    return rows + rows[:40]
