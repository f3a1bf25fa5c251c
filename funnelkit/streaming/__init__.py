"""Structured Streaming forms of the ingestion, enrichment, video and alarm jobs.

Every stream uses ``foreachBatch``: each micro-batch runs the batch operators and
writes its outputs into folders named by the batch id, overwriting them. A batch
replayed after a failure therefore rewrites the same rows, and state (cursors,
first attempts) is stored as versions keyed by batch id inside the checkpoint
location, read back as "the newest version before this batch".
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# State functions travel with the query, so the package needs no installation on executors.
register_pickle_by_value(sys.modules[__name__])
