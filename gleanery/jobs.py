"""Registry of runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from gleanery.plans.ads import (
    extraction,
    ingest,
    rejections,
    reprocessing,
    selector_learning,
    sql_sync,
    validation,
)
from gleanery.plans.campaign import (
    cleaning,
    clients,
    files,
    profiles,
    publishing,
    reports,
)
from gleanery.plans.crawl import archive, requests, result_pages, routes, seeded
from gleanery.plans.crawl import monitoring as crawl_monitoring
from gleanery.plans.market import (
    comparables,
    dynamics,
    letting,
    matching,
    models,
    quality,
    rent_index,
    segments,
    study,
)
from gleanery.plans.prices import (
    audit,
    checks,
    daily_cycle,
    history,
    restating,
    tracking,
)
from gleanery.plans.prices import monitoring as price_monitoring
from gleanery.streaming import ads as ad_streams
from gleanery.streaming import campaign as campaign_streams
from gleanery.streaming import prices as price_streams
from gleanery.streaming import requests as request_streams

JOBS_BY_SUBJECT = {
    "crawl": (
        requests.start_requests,
        result_pages.extract_result_links,
        result_pages.expand_result_pages,
        result_pages.next_page_edges,
        requests.plan_next_requests,
        requests.filter_offsite_requests,
        requests.dedupe_requests,
        requests.restore_page_context,
        requests.retry_failed_fetches,
        requests.approx_known_url_screen,
        routes.follow_pagination,
        seeded.crawl_from_seeds,
        routes.resolve_moved_ads,
        routes.merge_moved_ads,
        archive.archive_page_versions,
        crawl_monitoring.ad_sighting_summary,
        crawl_monitoring.crawl_coverage,
        crawl_monitoring.crawl_rate_audit,
        crawl_monitoring.unreadable_pages,
    ),
    "ads": (
        extraction.extract_ads_a,
        extraction.extract_ads_b,
        extraction.select_page_nodes,
        extraction.extraction_health,
        selector_learning.relearn_field_selectors,
        validation.validate_listing_items,
        validation.quarantine_ad_pages,
        validation.export_item_feed,
        rejections.item_rule_report,
        rejections.unreadable_value_shapes,
        rejections.recover_rejected_items,
        rejections.repeatedly_rejected_ads,
        ingest.preview_last_seen,
        ingest.ingest_portal_a,
        ingest.ingest_portal_b,
        ingest.load_listing_items,
        reprocessing.reextract_archive,
        reprocessing.release_quarantined_ads,
        sql_sync.sync_sql_database,
        sql_sync.track_database_prices,
    ),
    "prices": (
        checks.price_check_worklist,
        checks.extract_check_prices,
        tracking.track_prices,
        tracking.track_portal_b_prices,
        tracking.track_moved_ad_prices,
        tracking.append_price_changes,
        daily_cycle.replay_daily_cycle,
        history.rebuild_price_history,
        restating.restate_price_history,
        history.current_rents,
        history.price_validity_periods,
        audit.store_consistency_audit,
        audit.repair_price_history,
        price_monitoring.price_check_coverage,
        price_monitoring.approx_distinct_ads_checked,
        price_monitoring.approx_hot_urls,
    ),
    "campaign": (
        files.read_campaign_csv,
        files.infer_campaign_csv_types,
        cleaning.clean_campaign_files,
        publishing.publish_campaign_tables,
        cleaning.clean_campaign_rows,
        cleaning.campaign_check_report,
        profiles.campaign_value_mappings,
        profiles.campaign_delivery_drift,
        clients.upsert_client_master,
        reports.campaign_conversion_cube,
        reports.campaign_monthly_economics,
        reports.campaign_contact_returns,
        reports.campaign_response_model,
    ),
    "market": (
        study.build_study_dataset,
        study.rent_statistics,
        study.approx_rent_quantiles,
        quality.repair_place_names,
        quality.rent_outliers,
        matching.cross_portal_matches,
        matching.relisted_flats,
        matching.flat_identity_clusters,
        comparables.comparable_rents,
        dynamics.month_end_asking_rents,
        dynamics.daily_market_stock,
        dynamics.time_on_market_survival,
        letting.rent_effect_on_letting,
        dynamics.weekly_price_moves,
        dynamics.largest_rent_cuts,
        rent_index.quality_adjusted_rent_index,
        segments.postcode_market_segments,
        models.hedonic_rent_model,
        models.impute_missing_area,
        models.rent_cut_risk,
    ),
    "streaming": (
        ad_streams.stream_ingest_listings,
        ad_streams.track_streamed_ads,
        ad_streams.stream_item_quality,
        price_streams.stream_price_changes,
        price_streams.stream_current_prices,
        price_streams.stream_check_spells,
        request_streams.stream_request_frontier,
        request_streams.stream_unanswered_requests,
        campaign_streams.stream_campaign_deliveries,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
