"""Shuffle write metrics for the Spark jobs run in a block of code."""

import contextlib
from types import SimpleNamespace


@contextlib.contextmanager
def shuffle_meter(spark):
    """Yield an object whose `bytes` is set on exit to the shuffle bytes written in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    metrics = SimpleNamespace()
    baseline_bytes = get_shuffle_write_bytes()
    yield metrics
    metrics.bytes = get_shuffle_write_bytes() - baseline_bytes
