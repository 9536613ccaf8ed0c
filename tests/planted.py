"""Synthetic customers whose labels follow a known rule."""

import numpy as np
import pyarrow as pa

from regulars.catalogue import MODEL_INPUTS
from regulars.schema import LABEL_COL
from regulars.sources.folders import materialize

SIGNAL_FEATURES = MODEL_INPUTS[:12]
CONSTANT_FEATURE = MODEL_INPUTS[-1]


def make_synthetic_customers(spark, num_customers: int, seed: int):
    """Generate customers with about 25% positive labels and twelve noisy predictive features."""
    rng = np.random.default_rng(seed)
    loyalty = rng.uniform(size=num_customers)
    columns = {name: rng.normal(size=num_customers).round(1) for name in MODEL_INPUTS}
    columns |= {
        name: (loyalty + rng.normal(0, 0.08, num_customers)).round(2)
        for name in SIGNAL_FEATURES
    }
    columns |= {
        CONSTANT_FEATURE: np.zeros(num_customers),
        LABEL_COL: (loyalty > 0.75).astype("int32"),
    }
    table = pa.table(
        {"customer_id": [f"{seed}-{i}" for i in range(num_customers)], **columns}
    )
    return materialize(spark.createDataFrame(table).coalesce(1))
