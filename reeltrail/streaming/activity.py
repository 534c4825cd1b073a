"""Live tables built from the activity event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, window

from reeltrail.functions import times
from reeltrail.functions.columns import alias_columns
from reeltrail.functions.signals import activity_counts, is_event_type
from reeltrail.operators import reports
from reeltrail.operators.playback import (
    AD_ATTRIBUTION_WINDOW,
    VIEWING_KEYS,
    filter_viewing_events,
)
from reeltrail.operators.ranking import top_k
from reeltrail.operators.timelines import EVENT_TIME_COLUMN, filter_timestamped_events
from reeltrail.schemas import ACTIVITY
from reeltrail.storage import cached
from reeltrail.streaming.keyed_state import collect_clicks_and_plays, match_first_plays
from reeltrail.streaming.live_table import LiveTable


class RunningReports(LiveTable):
    """The null profile and the three reports over the full history, in the stacked schema."""

    kind = ACTIVITY
    columns = reports.STACKED_SCHEMA
    output_mode = "complete"
    large_state = False

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return reports.compute_report_counts(stream_df)

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        with cached(changes_df) as counts_df:
            # Populate the cache first so that state is updated once rather than once per report.
            counts_df.count()
            self.table.write(reports.stack_counts(counts_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.newest()


class CampaignWindows(LiveTable):
    """Click and play counts per campaign and UTC hour. Late events update their original window."""

    kind = ACTIVITY
    columns = (
        "window_start timestamp, utm_campaign string, "
        "events bigint, ad_clicks bigint, play_starts bigint, play_completes bigint"
    )
    keys = ("window_start", "utm_campaign")
    large_state = False

    def changes(self, stream_df: DataFrame) -> DataFrame:
        window_start = times.period_start(
            times.period(col(EVENT_TIME_COLUMN), times.HOUR), times.HOUR
        )
        grouped = filter_timestamped_events(stream_df).groupBy(
            window_start.alias("window_start"), "utm_campaign"
        )
        return grouped.agg(*alias_columns(activity_counts()))


class TrendingMovies(LiveTable):
    """The most played movies per 24-hour window, sliding every six hours.

    Counts only increase, so a movie in the current top k was also in the top k of the batch that
    last updated it. Each batch therefore publishes only the top k of its updated counts.
    """

    kind = ACTIVITY
    columns = "window_start timestamp, rank int, movie_id string, plays bigint"
    length, step, top = "24 hours", "6 hours", 10

    def changes(self, stream_df: DataFrame) -> DataFrame:
        plays_df = filter_timestamped_events(
            stream_df.filter(is_event_type("play_start")), "movie_id"
        )
        counts_df = plays_df.groupBy(
            window(EVENT_TIME_COLUMN, self.length, self.step), "movie_id"
        ).count()
        return counts_df.select(
            col("window.start").alias("window_start"),
            "movie_id",
            col("count").alias("plays"),
        )

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.write(self._ranked(changes_df), batch_id)

    def read(self) -> DataFrame:
        grouped = self.table.read().groupBy("window_start", "movie_id")
        return self._ranked(grouped.agg(F.max("plays").alias("plays")))

    def _ranked(self, counts_df: DataFrame) -> DataFrame:
        ranked_df = top_k(
            counts_df, ["window_start"], [desc("plays"), "movie_id"], self.top
        )
        return ranked_df.select(*self.table.schema.names)


class AdPlayMatches(LiveTable):
    """Distinct ad clicks, each matched to its movie's first play in the next 30 minutes, if any.

    A stream-stream join would pair every click with every play for a high-volume visitor, and could
    not update a match when an earlier play arrives late. See `collect_clicks_and_plays` for the
    state stored per ``period``. The period must not change during the table's lifetime.
    """

    kind = ACTIVITY
    columns = (
        "user_id string, movie_id string, period bigint, utm_campaign string, "
        "click_time timestamp, play_time timestamp"
    )
    keys = (*VIEWING_KEYS, "period")
    period = times.HOUR

    def changes(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_viewing_events(stream_df, "ad_click", "play_start")
        events_df = events_df.withColumn("is_click", is_event_type("ad_click"))
        return collect_clicks_and_plays(events_df, AD_ATTRIBUTION_WINDOW, self.period)

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.write(match_first_plays(changes_df, AD_ATTRIBUTION_WINDOW), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("period")
