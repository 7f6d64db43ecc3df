"""Every job that SQL can state is compared with its reference SQL run in DuckDB.

The marts' SQL materializes the many-to-many joins, so it also checks the
eager aggregation the Spark jobs use instead.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_bag, data_root, duck_for
from wagelake.operators import bronze as bronze_ops
from wagelake.operators import listing_history, listings, marts, quality, sketches, summaries
from wagelake.plans import bronze, reports, silver

CASES = [
    ("bronze_typed_load", bronze.bronze_typed_load, bronze_ops.BRONZE_TYPED_LOAD_SQL),
    ("history_quarantine", bronze.history_quarantine, bronze_ops.HISTORY_QUARANTINE_SQL),
    ("csv_round_trip", bronze.csv_round_trip, bronze.CSV_ROUND_TRIP_SQL),
    ("enrich_dataset", bronze.enrich_dataset, bronze.ENRICH_DATASET_SQL),
    ("normalize_silver", silver.normalize_silver, silver.NORMALIZE_SILVER_COUNTS_SQL),
    ("publish_marts", silver.publish_marts, silver.PUBLISH_MARTS_COUNTS_SQL),
    ("medallion_refresh", silver.medallion_refresh, silver.MEDALLION_REFRESH_COUNTS_SQL),
    ("avg_salary_by_job_title", silver.avg_salary_by_job_title, marts.AVG_SALARY_BY_JOB_TITLE_SQL),
    ("salary_distribution_by_experience", silver.salary_distribution_by_experience,
     marts.SALARY_DISTRIBUTION_BY_EXPERIENCE_SQL),
    ("salary_trends_over_years", silver.salary_trends_over_years, marts.SALARY_TRENDS_OVER_YEARS_SQL),
    ("avg_salary_by_company_size", silver.avg_salary_by_company_size, marts.AVG_SALARY_BY_COMPANY_SIZE_SQL),
    ("avg_salary_by_remote_ratio", silver.avg_salary_by_remote_ratio, marts.AVG_SALARY_BY_REMOTE_RATIO_SQL),
    ("raw_salary_by_title", reports.raw_salary_by_title, summaries.RAW_SALARY_BY_TITLE_SQL),
    ("raw_salary_by_experience", reports.raw_salary_by_experience, summaries.RAW_SALARY_BY_EXPERIENCE_SQL),
    ("raw_salary_by_company_size", reports.raw_salary_by_company_size, summaries.RAW_SALARY_BY_COMPANY_SIZE_SQL),
    ("raw_salary_by_remote_ratio", reports.raw_salary_by_remote_ratio, summaries.RAW_SALARY_BY_REMOTE_RATIO_SQL),
    ("avg_salary_usd_by_job_title", reports.avg_salary_usd_by_job_title,
     summaries.AVG_SALARY_USD_BY_JOB_TITLE_SQL),
    ("salary_by_title_and_year", reports.salary_by_title_and_year, summaries.SALARY_BY_TITLE_AND_YEAR_SQL),
    ("salary_yoy_change_by_title", reports.salary_yoy_change_by_title, summaries.SALARY_YOY_CHANGE_BY_TITLE_SQL),
    ("top_titles_per_year", reports.top_titles_per_year, summaries.TOP_TITLES_PER_YEAR_SQL),
    ("salary_usd_by_residence_level", reports.salary_usd_by_residence_level,
     summaries.SALARY_USD_BY_RESIDENCE_LEVEL_SQL),
    ("currency_mix_by_year", reports.currency_mix_by_year, summaries.CURRENCY_MIX_BY_YEAR_SQL),
    ("remote_share_by_year", reports.remote_share_by_year, summaries.REMOTE_SHARE_BY_YEAR_SQL),
    ("salary_band_histogram", reports.salary_band_histogram, summaries.SALARY_BAND_HISTOGRAM_SQL),
    ("salary_by_size_and_remote", reports.salary_by_size_and_remote, summaries.SALARY_BY_SIZE_AND_REMOTE_SQL),
    ("median_salary_usd_by_title", reports.median_salary_usd_by_title, summaries.MEDIAN_SALARY_USD_BY_TITLE_SQL),
    ("title_fanout", reports.title_fanout, summaries.TITLE_FANOUT_SQL),
    ("residence_fanout", reports.residence_fanout, summaries.RESIDENCE_FANOUT_SQL),
    ("mart_fanout_effect", reports.mart_fanout_effect, summaries.MART_FANOUT_EFFECT_SQL),
    ("implied_usd_rates", reports.implied_usd_rates, summaries.IMPLIED_USD_RATES_SQL),
    ("history_profile", reports.history_profile, quality.HISTORY_PROFILE_SQL),
    ("duplicate_history_rows", reports.duplicate_history_rows, quality.DUPLICATE_HISTORY_ROWS_SQL),
    ("listing_required_fields", reports.listing_required_fields, listings.LISTING_REQUIRED_FIELDS_SQL),
    ("listing_rejects", reports.listing_rejects, listings.LISTING_REJECTS_SQL),
    ("first_listing_per_url", reports.first_listing_per_url, listings.FIRST_LISTING_PER_URL_SQL),
    ("run_quota_listings", reports.run_quota_listings, listings.RUN_QUOTA_LISTINGS_SQL),
    ("listing_batch_conform", reports.listing_batch_conform, listings.LISTING_BATCH_CONFORM_SQL),
    ("clean_salary_text", reports.clean_salary_text, listings.CLEAN_SALARY_TEXT_SQL),
    ("unseen_listings", reports.unseen_listings, listings.UNSEEN_LISTINGS_SQL),
    ("listing_current_state", reports.listing_current_state, listings.LISTING_CURRENT_STATE_SQL),
    ("listing_salary_changes", reports.listing_salary_changes, listings.LISTING_SALARY_CHANGES_SQL),
    ("listing_lifetimes", reports.listing_lifetimes, listings.LISTING_LIFETIMES_SQL),
    ("daily_listing_counts", reports.daily_listing_counts, listings.DAILY_LISTING_COUNTS_SQL),
    ("listing_version_history", reports.listing_version_history, listing_history.LISTING_VERSION_HISTORY_SQL),
    ("open_listings_by_day", reports.open_listings_by_day, listing_history.OPEN_LISTINGS_BY_DAY_SQL),
    ("salary_load_diff", reports.salary_load_diff, quality.SALARY_LOAD_DIFF_SQL),
    ("company_rating_summary", reports.company_rating_summary, listings.COMPANY_RATING_SUMMARY_SQL),
    ("listing_salary_by_location", reports.listing_salary_by_location, listings.LISTING_SALARY_BY_LOCATION_SQL),
    ("unknown_listing_titles", reports.unknown_listing_titles, listings.UNKNOWN_LISTING_TITLES_SQL),
    ("approx_frequent_titles", reports.approx_frequent_titles, sketches.FREQUENT_TITLES_SQL),
    ("search_seed_urls", reports.search_seed_urls, reports.SEARCH_SEED_URLS_SQL),
]


# Jobs whose choice among tied rows is open: only these columns are compared.
KEY_ONLY = {"first_listing_per_url": ["run_id", "url", "card_pos"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    path = data_root() / folder
    if not path.exists():
        pytest.skip(f"no sample folder {folder}")
    got_df = job(spark, str(path))
    rel = duck_for(path).sql(sql)
    if name in KEY_ONLY:
        keys = KEY_ONLY[name]
        got = got_df.select(*keys).collect()
        idx = [rel.columns.index(k) for k in keys]
        want = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    else:
        got = got_df.collect()
        want = rel.fetchall()
    assert_same_bag(got, want, f"{name} on {folder}")
