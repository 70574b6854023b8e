"""Closed trade sessions enriched while the stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import trading
from logtide.plans.trading import sessions_with_news
from logtide.schemas import ddl_schema
from logtide.sources.tables import POSITION
from logtide.streaming import runner

NEWS = ddl_schema("record_key STRING, record_ts TIMESTAMP, log_partition INT, log_offset BIGINT, value STRING")
SESSIONS = ddl_schema("customerId STRING, symbol STRING, industry STRING, session_start TIMESTAMP, "
                      "session_end TIMESTAMP, count BIGINT")


def needed_news(news: DataFrame, closed_until) -> DataFrame:
    """News that a session ending after ``closed_until`` may still need: the latest
    record of each industry up to then, and all later ones."""
    if closed_until is None:
        return news
    past = F.col("record_ts") <= F.lit(closed_until)
    latest = news.where(past).groupBy("record_key").agg(
        F.max(F.struct("record_ts", *POSITION, "value")).alias("last")).select("record_key", "last.*")
    return latest.unionByName(news.where(~past))


class SessionNews:
    """Attaches to each closed session its industry's news as the session ended.

    News and sessions come in one stream, so one checkpoint covers both.  A session
    closes behind the watermark in order of its end: once one has closed, every open or
    future session ends later, and news superseded by then is dropped.
    """

    def __init__(self, spark: SparkSession, path: str, deliver: Callable[[DataFrame, int], None]):
        self.history = runner.VersionedTable(spark, path, NEWS)
        self.deliver = deliver

    @staticmethod
    def merge(trades: DataFrame, news: DataFrame) -> DataFrame:
        """One stream of closed sessions and news.  ``trades`` carries a watermark; only
        trades move it."""
        sessions = trading.session_counts(trades).select(F.struct(*SESSIONS.fieldNames()).alias("session"))
        items = news.where(F.col("record_key").isNotNull()).select(F.struct(*NEWS.fieldNames()).alias("news"))
        return sessions.unionByName(items, allowMissingColumns=True)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        news = batch.where(F.col("news").isNotNull()).select("news.*")
        sessions = batch.where(F.col("session").isNotNull()).select("session.*")
        known = self.history.latest_before(batch_id).unionByName(news).distinct()
        self.deliver(sessions_with_news(sessions, known), batch_id)
        closed_until = sessions.agg(F.max("session_end")).first()[0]
        self.history.fold(batch_id, lambda previous: needed_news(known, closed_until))
        batch.unpersist()
