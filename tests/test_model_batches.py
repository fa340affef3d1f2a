"""A model's batches, over invented orders."""

import pyarrow as pa
from pyspark.sql import types as T

from sessionflow.operators import attribution


def test_a_model_gets_a_large_batch_in_parts():
    class Orders:
        schema = T.StructType()

        def mapInArrow(self, run, schema):
            return run

    run = attribution.with_model_weights(Orders(), attribution.EvenModel)
    batch = pa.RecordBatch.from_pylist([{"order_id": f"o{i}", "user_id": "v", "ts_ms": i, "sessions": [{"session_id": "s"}]}
                                        for i in range(1200)])
    parts = list(run(iter([batch])))
    assert max(p.num_rows for p in parts) <= attribution.ORDERS_AT_ONCE
    assert [r["order_id"] for p in parts for r in p.to_pylist()] == [f"o{i}" for i in range(1200)]
    assert {w for p in parts for r in p.to_pylist() for w in r["weights"]} == {100.0}
