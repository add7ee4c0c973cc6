"""Readers and writers for the stored tables the reports use."""

from trafficlens.sources.tables import (
    RAW_PAGE_VIEW_COLUMNS,
    check_raw_page_views,
    read_crawled_pages,
    read_dwell_times,
    read_finished_reads,
    read_locations,
    read_page_views,
    read_profiles,
    read_site_rules,
    read_table,
)
