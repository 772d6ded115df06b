import os
import tempfile

import pytest
from shelfwise.plans import encoding as plan


def test_encode_ids_writes_without_losing_rows(spark, sf_small):
    out = tempfile.mkdtemp(prefix="enc-")
    written = plan.encode_ids(spark, sf_small, out).count()
    assert written == spark.read.parquet(f"{sf_small}/reviews.parquet").count()
    prods = spark.read.parquet(os.path.join(out, "products.parquet"))
    assert prods.count() == spark.read.parquet(f"{sf_small}/products.parquet").count()
    assert prods.select("item_idx").distinct().count() == prods.count()
    again = plan.encode_ids(spark, sf_small, out)
    assert again.count() == written
