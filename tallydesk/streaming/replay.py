"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.session import run_concurrently
from tallydesk.sources.inputs import prepare_delivery, read_input, stream_input
from tallydesk.streaming.job import ARRIVAL_COLUMNS, Batch, StreamingJob

# Low accuracy is enough because deliveries only need to be roughly equal in size.
_QUANTILE_ACCURACY = 100


def _arrival_boundaries(feeds: Batch, num_deliveries: int) -> list[int]:
    """Return the arrival quantiles that split the combined feeds into ``num_deliveries`` parts."""
    arrivals = (
        df.select(F.col(ARRIVAL_COLUMNS[feed]).cast("long"))
        for feed, df in feeds.items()
    )
    all_arrivals = reduce(DataFrame.union, arrivals).toDF("arrival")
    probabilities = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    quantiles = all_arrivals.agg(
        F.percentile_approx("arrival", probabilities, _QUANTILE_ACCURACY)
    ).first()[0]
    return (quantiles or [0] * num_deliveries)[:-1]


def _split_by_arrival(
    df: DataFrame, arrival_col: str, boundaries: list[int]
) -> list[DataFrame]:
    parts = []
    for upper_bound in boundaries:
        in_range = F.col(arrival_col) <= F.lit(upper_bound).cast(
            df.schema[arrival_col].dataType
        )
        parts.append(df.filter(in_range))
        df = df.filter(~in_range)
    return [*parts, df]


def replay(
    job_factory: Callable[[], StreamingJob], data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Replay the stored feeds through the warehouse's ``inbox`` and return the job's result.

    Each delivery is processed in a separate run, as under a scheduler: a new job instance resumes
    from the checkpoint, processes the available data and stops. Tables are compacted at the end.
    """
    job = job_factory()
    spark = job.warehouse.spark
    inbox = f"{job.warehouse.path}/inbox"
    feeds = {feed: read_input(spark, data_dir, feed) for feed in job.feeds}
    boundaries = _arrival_boundaries(feeds, num_deliveries)
    write_tasks = [
        partial(prepare_delivery, part, inbox, feed)
        for feed, df in feeds.items()
        for part in _split_by_arrival(df, ARRIVAL_COLUMNS[feed], boundaries)
    ]
    staged_deliveries = run_concurrently(spark, write_tasks)
    for i in range(num_deliveries):
        for deliver in staged_deliveries[i::num_deliveries]:
            deliver()
        streams = {feed: stream_input(spark, inbox, feed) for feed in job.feeds}
        job.start(streams, availableNow=True).awaitTermination()
        job = job_factory()
    job.compact()
    return job.result()
