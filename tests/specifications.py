"""Map each SQL-expressible query to its reference SQL."""

from tabmill.plans import (
    audits,
    audits_sql,
    campaign,
    campaign_sql,
    card_models,
    card_models_sql,
    card_segments,
    card_segments_sql,
    cards,
    cards_sql,
    cars,
    cars_sql,
    flowers,
    flowers_sql,
    fuel,
    fuel_sql,
    messages,
    messages_sql,
    ratings,
    ratings_sql,
    uploads,
    uploads_sql,
)
from tabmill.streaming import cards as card_streams
from tabmill.streaming import cards_sql as card_streams_sql
from tabmill.streaming import posts as post_streams
from tabmill.streaming import posts_sql as post_streams_sql

REFERENCE_QUERIES = {
    fuel.fuel_impute_horsepower: fuel_sql.IMPUTED_HORSEPOWER,
    fuel.mpg_correlations: fuel_sql.MPG_CORRELATIONS,
    fuel.mpg_regression_fit: fuel_sql.OVERALL_FIT,
    fuel.mpg_regression_by_make: fuel_sql.FITS_BY_MAKE,
    fuel.mpg_holdout_r2_by_year: fuel_sql.HELD_OUT_YEAR_SCORES,
    fuel.car_name_index: fuel_sql.CAR_NAME_INDEX,
    flowers.species_index_crosstab: flowers_sql.SPECIES_INDEX,
    flowers.species_correlations: flowers_sql.SPECIES_CORRELATIONS,
    campaign.campaign_dummies: campaign_sql.ENCODED_CONTACTS,
    campaign.campaign_correlations: campaign_sql.REFUSAL_CORRELATIONS,
    cars.car_feature_moments: cars_sql.FEATURE_MOMENTS,
    cars.car_standardize: cars_sql.Z_SCORES,
    cars.car_nearest_center: cars_sql.NEAREST_TYPICAL_CAR,
    cards.card_csv_ingest: cards_sql.PARSED_ACCOUNTS,
    cards.card_csv_rejects: cards_sql.REJECTED_LINES,
    cards.card_reject_counts: cards_sql.REJECT_COUNTS,
    cards.default_rate_by_sex: cards_sql.RATES_BY_SEX,
    cards.default_rate_by_marriage_education: cards_sql.RATES_BY_MARRIAGE_EDUCATION,
    cards.default_rate_by_pay_delay: cards_sql.RATES_BY_PAY_DELAY,
    cards.card_correlation_matrix: cards_sql.CORRELATION_MATRIX,
    cards.card_feature_vectors: cards_sql.FEATURE_VECTORS,
    card_segments.card_demographics_scaled: card_segments_sql.SCALED_DEMOGRAPHICS,
    card_models.default_bayes_model: card_models_sql.BAYES_PARAMETERS,
    card_models.default_bayes_delivery_confusion: card_models_sql.DELIVERY_CONFUSION,
    messages.sms_tokenize: messages_sql.TOKENS,
    messages.sms_term_idf: messages_sql.VOCABULARY,
    messages.sms_tfidf: messages_sql.TFIDF,
    messages.sms_bayes_term_weights: messages_sql.TERM_WEIGHTS,
    ratings.rating_distinct_raters: ratings_sql.RATERS_PER_ITEM,
    uploads.car_csv_by_header: uploads_sql.CARS,
    uploads.fuel_csv_typed: uploads_sql.FUEL_TESTS,
    uploads.fuel_csv_by_position: uploads_sql.FUEL_TESTS_BY_POSITION,
    uploads.campaign_csv_semicolon: uploads_sql.CAMPAIGN_CONTACTS,
    uploads.sms_csv_headerless: uploads_sql.MESSAGES,
    uploads.rating_csv_headerless: uploads_sql.RATINGS,
    uploads.upload_header_audit: uploads_sql.HEADER_AUDIT,
    uploads.sms_upload_scoring: uploads_sql.SCORED_MESSAGES,
    uploads.customer_json_ingest: uploads_sql.CUSTOMERS,
    audits.input_schema_profile: audits_sql.SCHEMA_PROFILE,
    audits.numeric_cast_audit: audits_sql.CAST_AUDIT,
    post_streams.stream_window_counts_job: post_streams_sql.WINDOW_COUNTS,
    post_streams.stream_post_counts: post_streams_sql.HOURLY_COUNTS,
    post_streams.stream_sentiment_job: post_streams_sql.SCORED_POSTS,
    post_streams.stream_sentiment_trend: post_streams_sql.SENTIMENT_TREND,
    card_streams.stream_default_rates: card_streams_sql.DEFAULT_RATES,
    card_streams.stream_default_scoring: card_streams_sql.DEFAULT_SCORES,
}
