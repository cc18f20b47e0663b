"""Every ready-made query, by name. Each takes a session and a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from placefeed.plans.activity import accounts, anomalies, estimates
from placefeed.plans.archive import compaction, regions, retention, tracking
from placefeed.plans.content import hashtags, languages, links, mood
from placefeed.plans.geography import coverage, maps, movement, towns
from placefeed.plans.learning import centres, classifiers, forecast, themes
from placefeed.plans.network import conversations, mentions
from placefeed.plans.serving import audits, dashboard, loads
from placefeed.plans.topic import extracts, offsets, payloads
from placefeed.streaming.consume import (
    archiving,
    preview,
    results,
    subscriptions,
    validation,
    viewer,
)
from placefeed.streaming.ingest import delimited, producer, raw_archive
from placefeed.streaming.live import (
    breakouts,
    hourly_mood,
    population,
    replies,
    sessions,
    unique,
    volume,
)
from placefeed.streaming.serve import deletions, end_to_end, feeds, profiles, upkeep

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        delimited.delimited_country_feed,
        delimited.quoted_country_feed,
        producer.box_feed_to_topic,
        producer.keyword_feed_to_topic,
        producer.sample_posts,
        raw_archive.raw_archive_replay,
        archiving.topic_to_archive,
        preview.console_preview,
        results.publish_results,
        subscriptions.start_at_latest,
        subscriptions.resume_after_stop,
        viewer.viewer_session,
        validation.payload_rejects,
        deletions.serving_deletions,
        upkeep.serving_table_upkeep,
        end_to_end.feed_to_dashboard,
        feeds.country_feed,
        feeds.country_feed_by_id,
        feeds.profile_location_feed,
        profiles.author_profile_upsert,
        breakouts.hashtag_breakouts_stream,
        hourly_mood.sentiment_stream,
        population.population_map_stream,
        replies.reply_pairs_stream,
        sessions.author_sessions_stream,
        unique.unique_posts_stream,
        volume.post_volume_stream,
        volume.late_posts_stream,
        extracts.topic_interval,
        extracts.brief_posts,
        offsets.partition_ends,
        offsets.offset_gaps,
        offsets.consumer_lag,
        offsets.commit_rewinds,
        payloads.feed_health,
        payloads.resend_delays,
        payloads.schema_drift,
        payloads.feed_topic_reconcile,
        audits.serving_reconcile,
        audits.time_key_losses,
        audits.location_filter_agreement,
        audits.width_sizing,
        dashboard.dashboard_rollup,
        loads.serving_table_rebuild,
        loads.serving_backfill_upsert,
        loads.width_rejects,
        compaction.archive_compaction,
        retention.archive_retention,
        regions.region_posts,
        regions.box_fanout,
        tracking.track_rule_hits,
        hashtags.top_hashtags,
        hashtags.trending_hashtags,
        hashtags.hashtag_pairs,
        hashtags.hashtag_groups,
        languages.language_mix,
        languages.approx_frequent_terms,
        links.top_link_hosts,
        mood.daily_sentiment,
        mood.hashtag_sentiment,
        mood.lexicon_growth,
        accounts.heavy_posters,
        anomalies.volume_spikes,
        anomalies.place_silences,
        estimates.approx_active_authors,
        estimates.approx_country_overlap,
        estimates.approx_delay_quantiles,
        coverage.geotag_coverage,
        coverage.box_spillover,
        coverage.border_check,
        coverage.point_quality,
        maps.geo_density,
        maps.map_tiles,
        maps.geo_hotspots,
        movement.population_flows,
        movement.weekly_country_shift,
        towns.posts_by_nearest_town,
        towns.profile_geocoding,
        conversations.most_answered_posts,
        conversations.reply_threads,
        mentions.mention_rank,
        mentions.country_spread,
        mentions.mention_communities,
        centres.activity_centres,
        classifiers.sentiment_classifier,
        classifiers.country_from_text,
        forecast.volume_forecast,
        themes.post_themes,
    )
}
