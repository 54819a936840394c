"""Table-level jobs: each takes a session and a folder of landing tables
(`incident_lines`, `weather_lines`, `listing_lines`, `prose_lines`,
`sequence_lines`, stored as Parquet) and returns the analysis result.

These are thin: they read the tables and call the DataFrame functions in
`rawtally.plans`, which hold the logic and work on any DataFrame with the
landing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawtally.plans import estimates, history, incident_table as typed, incidents, kmers, listings, merge, models, quality, reconciliation, sequences, text, weather
from rawtally.session import work_dir
from rawtally.storage import stored
from rawtally import sources
from rawtally.sources import read_landing_table, read_report_files, read_symbol_counts, read_weapon_counts, write_report


def incident_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "incident_lines")


def weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "weather_lines")


def listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "listing_lines")


def prose_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "prose_lines")


def sequence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "sequence_lines")


# --- incidents ---------------------------------------------------------------


def incident_count_by_state(spark, tables_dir):
    return incidents.incident_count_by_state(incident_table(spark, tables_dir))


def incident_count_by_state_csv(spark, tables_dir):
    return incidents.incident_count_by_state(incident_table(spark, tables_dir), dialect="csv")


def fatalities_by_state(spark, tables_dir):
    return incidents.fatalities_by_state(incident_table(spark, tables_dir))


def avg_fatalities(spark, tables_dir):
    return incidents.avg_fatalities(incident_table(spark, tables_dir))


def stolen_gun_incidents(spark, tables_dir):
    return incidents.stolen_gun_incidents(incident_table(spark, tables_dir))


def avg_fatalities_by_weapon(spark, tables_dir):
    return incidents.avg_fatalities_by_weapon(incident_table(spark, tables_dir))


def participants_by_city_gender(spark, tables_dir):
    return incidents.participants_by_city_gender(incident_table(spark, tables_dir))


def participants_by_state_city_gender(spark, tables_dir):
    return incidents.participants_by_state_city_gender(incident_table(spark, tables_dir))


def avg_age_by_weapon_state(spark, tables_dir):
    return incidents.avg_age_by_weapon_state(incident_table(spark, tables_dir))


def weapon_count_by_state(spark, tables_dir):
    return incidents.weapon_count_by_state(incident_table(spark, tables_dir))


def weapon_count_by_state_csv(spark, tables_dir):
    return incidents.weapon_count_by_state(incident_table(spark, tables_dir), dialect="csv")


def top_weapon_by_state(spark, tables_dir):
    return incidents.top_weapon_by_state(incident_table(spark, tables_dir))


def incident_pct_by_gender(spark, tables_dir):
    return incidents.incident_pct_by_gender(incident_table(spark, tables_dir))


def gender_share_by_state(spark, tables_dir):
    return incidents.gender_share_by_state(incident_table(spark, tables_dir))


def incident_count_by_state_dedup(spark, tables_dir):
    return incidents.incident_count_by_state_dedup(incident_table(spark, tables_dir))


def weapon_share_by_state(spark, tables_dir):
    return incidents.weapon_share_by_state(incident_table(spark, tables_dir))


def age_histogram_by_state(spark, tables_dir):
    return incidents.age_histogram_by_state(incident_table(spark, tables_dir))


def age_stats_by_weapon(spark, tables_dir):
    return incidents.age_stats_by_weapon(incident_table(spark, tables_dir))


def killed_histogram(spark, tables_dir):
    return incidents.killed_histogram(incident_table(spark, tables_dir))


def weapon_pair_counts(spark, tables_dir):
    return incidents.weapon_pair_counts(incident_table(spark, tables_dir))


def top_cities_by_state(spark, tables_dir):
    return incidents.top_cities_by_state(incident_table(spark, tables_dir))


def monthly_incidents_by_state(spark, tables_dir):
    return incidents.monthly_incidents_by_state(incident_table(spark, tables_dir))


def stolen_guns_by_weapon(spark, tables_dir):
    return incidents.stolen_guns_by_weapon(incident_table(spark, tables_dir))


def state_incident_summary(spark, tables_dir):
    return incidents.state_incident_summary(incident_table(spark, tables_dir))


def read_incidents_raw(spark, tables_dir):
    return sources.read_incidents_raw(incident_table(spark, tables_dir))


def read_incidents_csv(spark, tables_dir):
    return sources.read_incidents_csv(incident_table(spark, tables_dir))


def top_weapon_from_saved_counts(spark, tables_dir):
    """Rank from weapon counts written as text and read back, as a two-job
    chain does when the counting and ranking jobs run separately."""
    folder = work_dir(spark, "weapon-counts")
    counts = incidents.weapon_count_by_state(incident_table(spark, tables_dir))
    write_report(counts, folder, ["state", "weapon_type"], ["n"], num_files=4)
    return incidents.top_weapon_from_counts(read_weapon_counts(spark, folder))


def weapon_count_report(spark, tables_dir, num_files: int = 1, mode: str = "error"):
    """Write the weapon counts as a sorted report and list its lines."""
    folder = work_dir(spark, "weapon-report")
    counts = incidents.weapon_count_by_state(incident_table(spark, tables_dir))
    write_report(counts, folder, ["state", "weapon_type"], ["n"], num_files=num_files, mode=mode)
    return read_report_files(spark, folder)


# --- quality -------------------------------------------------------------------


def incident_rejects(spark, tables_dir):
    return quality.incident_rejects(incident_table(spark, tables_dir))


def weather_rejects(spark, tables_dir):
    """Write the rejected lines to a quarantine table and read it back."""
    return stored(quality.weather_rejects(weather_table(spark, tables_dir)), "weather-rejects")


def listing_rejects(spark, tables_dir):
    """Write the rejected lines to a quarantine table and read it back."""
    return stored(quality.listing_rejects(listing_table(spark, tables_dir)), "listing-rejects")


def incident_reject_summary_by_file(spark, tables_dir):
    return quality.incident_reject_summary_by_file(incident_table(spark, tables_dir))


def field_count_profile(spark, tables_dir):
    return quality.field_count_profile(
        {
            "incident_lines": incident_table(spark, tables_dir),
            "weather_lines": weather_table(spark, tables_dir),
            "listing_lines": listing_table(spark, tables_dir),
        }
    )


def field_shift_lines(spark, tables_dir):
    return quality.field_shift_lines(incident_table(spark, tables_dir))


def state_name_variants(spark, tables_dir):
    return quality.state_name_variants(incident_table(spark, tables_dir))


def city_spelling_clusters(spark, tables_dir):
    return quality.city_spelling_clusters(incident_table(spark, tables_dir))


def incident_deliveries_by_day(spark, tables_dir):
    return quality.incident_deliveries_by_day(incident_table(spark, tables_dir))


def incident_lines_distinct(spark, tables_dir):
    return quality.incident_lines_distinct(incident_table(spark, tables_dir))


# --- history -----------------------------------------------------------------------


def incidents_latest_version(spark, tables_dir):
    return history.incidents_latest_version(incident_table(spark, tables_dir))


def incident_duplicate_clusters(spark, tables_dir):
    return history.incident_duplicate_clusters(incident_table(spark, tables_dir))


def incident_incremental_merge(spark, tables_dir, store: str | None = None):
    """Merge the landed incident files day by day into a store (a fresh one
    under the checkpoint folder unless given) and return the current table."""
    store = store or work_dir(spark, "incident-store")
    return merge.incident_incremental_merge(spark, incident_table(spark, tables_dir), store)


# --- estimates, samples and models -------------------------------------------------


def approx_distinct_incidents_by_state(spark, tables_dir):
    return estimates.approx_distinct_incidents_by_state(incident_table(spark, tables_dir))


def approx_age_quantiles_by_state(spark, tables_dir):
    return estimates.approx_age_quantiles_by_state(incident_table(spark, tables_dir))


def stratified_incident_sample(spark, tables_dir, fraction: float = 0.01, seed: int = 7):
    return estimates.stratified_incident_sample(incident_table(spark, tables_dir), fraction, seed)


def fatal_incident_classifier(spark, tables_dir):
    return models.fatal_incident_classifier(incident_table(spark, tables_dir))


def listing_price_regressor(spark, tables_dir):
    return models.listing_price_regressor(listing_table(spark, tables_dir))


def weapon_type_imputation(spark, tables_dir):
    return models.weapon_type_imputation(incident_table(spark, tables_dir))


# --- text and sequences ----------------------------------------------------------


def word_count(spark, tables_dir):
    return text.word_count(prose_table(spark, tables_dir))


def top_words(spark, tables_dir):
    return text.top_words(prose_table(spark, tables_dir))


def word_count_by_file(spark, tables_dir):
    return text.word_count_by_file(prose_table(spark, tables_dir))


def word_line_frequency(spark, tables_dir):
    return text.word_line_frequency(prose_table(spark, tables_dir))


def word_bigram_count(spark, tables_dir):
    return text.word_bigram_count(prose_table(spark, tables_dir))


def approx_distinct_words(spark, tables_dir):
    return text.approx_distinct_words(prose_table(spark, tables_dir))


def approx_top_words(spark, tables_dir):
    return text.approx_top_words(prose_table(spark, tables_dir))


def read_sequences(spark, tables_dir):
    return sources.read_sequences(sequence_table(spark, tables_dir))


def symbol_count(spark, tables_dir):
    return sequences.symbol_count(sequence_table(spark, tables_dir))


def symbol_entropy(spark, tables_dir):
    return sequences.symbol_entropy(sequence_table(spark, tables_dir))


def symbol_entropy_from_saved_counts(spark, tables_dir):
    """Entropy terms from symbol counts written as text and read back."""
    folder = work_dir(spark, "symbol-counts")
    counts = sequences.symbol_count(sequence_table(spark, tables_dir))
    write_report(counts, folder, ["symbol"], ["n"], num_files=2)
    return sequences.entropy_terms(read_symbol_counts(spark, folder))


def entropy_total(spark, tables_dir):
    return sequences.entropy_total(sequence_table(spark, tables_dir))


def entropy_per_record(spark, tables_dir):
    return sequences.entropy_per_record(sequence_table(spark, tables_dir))


def base_composition_per_record(spark, tables_dir):
    return sequences.base_composition_per_record(sequence_table(spark, tables_dir))


# --- weather and listings --------------------------------------------------------


def read_weather(spark, tables_dir):
    return sources.read_weather(weather_table(spark, tables_dir), on_error="mark")


def avg_temperature(spark, tables_dir):
    return weather.avg_temperature(weather_table(spark, tables_dir), on_error="skip")


def max_wind_temp_by_month(spark, tables_dir):
    return weather.max_wind_temp_by_month(weather_table(spark, tables_dir), on_error="skip")


def monthly_weather_means(spark, tables_dir):
    return weather.monthly_weather_means(weather_table(spark, tables_dir))


def approx_temperature_quantiles_by_month(spark, tables_dir):
    return weather.approx_temperature_quantiles_by_month(weather_table(spark, tables_dir))


def read_listings(spark, tables_dir):
    return sources.read_listings(listing_table(spark, tables_dir), on_error="mark")


def avg_price_by_state(spark, tables_dir):
    return listings.avg_price_by_state(listing_table(spark, tables_dir), on_error="skip")


def price_median_by_state(spark, tables_dir):
    return listings.price_median_by_state(listing_table(spark, tables_dir))


def approx_price_quantiles_by_state(spark, tables_dir):
    return listings.approx_price_quantiles_by_state(listing_table(spark, tables_dir))


def listings_current(spark, tables_dir):
    return listings.listings_current(listing_table(spark, tables_dir))


def listing_price_changes(spark, tables_dir):
    return listings.listing_price_changes(listing_table(spark, tables_dir))


def price_stats_by_state_bedrooms(spark, tables_dir):
    return listings.price_stats_by_state_bedrooms(listing_table(spark, tables_dir))


def comparable_listing_prices(spark, tables_dir):
    return listings.comparable_listing_prices(listing_table(spark, tables_dir))


# --- typed incidents, their history and the agencies' reports ----------------------


def agency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_table(spark, tables_dir, "agency_lines")


def incident_table_load(spark, tables_dir):
    """Load the typed incident table into a new store and read it back."""
    store = work_dir(spark, "incident-store")
    typed.load_incident_table(incident_table(spark, tables_dir), store)
    return typed.loaded_tables(spark, store)[0]


def incident_history(spark, tables_dir):
    return history.incident_history(incident_table(spark, tables_dir))


def participant_outcomes_by_state(spark, tables_dir):
    return typed.participant_outcomes_by_state(typed.typed_incidents(incident_table(spark, tables_dir)))


def incident_surges_by_state(spark, tables_dir):
    return typed.incident_surges_by_state(stored(typed.typed_incidents(incident_table(spark, tables_dir)).select("state", "date"), "incident-dates"))


def fatality_reconciliation(spark, tables_dir):
    return reconciliation.fatality_reconciliation(incident_table(spark, tables_dir), agency_table(spark, tables_dir))


# --- words and sequences -----------------------------------------------------------


def word_relevance_by_file(spark, tables_dir):
    return text.word_relevance_by_file(prose_table(spark, tables_dir))


def kmer_counts(spark, tables_dir):
    return kmers.kmer_counts(sequence_table(spark, tables_dir))
