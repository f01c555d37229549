"""Apply vectorised functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.columns import null_to_empty, with_struct_fields

# Intermediate arrays are tens of times larger than the text, so this bounds worker memory.
CHUNK_BYTES = 1 << 20
# Spark's default Arrow batch spans many chunks and is held in several off-heap buffers.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. A longer text is yielded alone, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield texts[start:stop]
        start = stop


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, which `compute` returns keyed by name for each chunk of texts.

    Only `text` is sent to Python, as non-null, valid UTF-8. Sets the session's Arrow batch byte
    limit to `BATCH_BYTES` unless one is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_LIMIT, conf.get(BATCH_LIMIT, str(BATCH_BYTES)))
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    compute(texts), arrow_schema
                ).to_struct_array()

    # Stop Spark from inlining the UDF into a downstream filter and evaluating it twice.
    nondeterministic_udf = compute_udf.asNondeterministic()
    return with_struct_fields(
        docs, nondeterministic_udf(make_valid_utf8(null_to_empty())), return_type.names
    )
