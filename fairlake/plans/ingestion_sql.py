"""DuckDB reference queries for the ingestion jobs."""

INGEST_DATASET = "SELECT * EXCLUDE (area_id) FROM census"

PARSE_CENSUS_LINES = """
WITH split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, ',')] AS fields
    FROM census_lines
),
judged AS (
    SELECT *, CASE
        WHEN trim(line_text, ' ') = '' OR starts_with(line_text, '|') THEN 'skipped'
        WHEN len(fields) <> 15 THEN 'field_count'
        WHEN list_bool_or([
            NOT regexp_full_match(fields[place], '[?]|-?[0-9]{1,18}')
            FOR place IN [1, 3, 5, 11, 12, 13]]) THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM split
)
SELECT line_id, file_name, verdict, nullif(f[1], '?')::BIGINT AS age, f[2] AS workclass,
    nullif(f[3], '?')::BIGINT AS fnlwgt, f[4] AS education,
    nullif(f[5], '?')::BIGINT AS education_num, f[6] AS marital_status, f[7] AS occupation,
    f[8] AS relationship, f[9] AS race, f[10] AS sex, nullif(f[11], '?')::BIGINT AS capital_gain,
    nullif(f[12], '?')::BIGINT AS capital_loss, nullif(f[13], '?')::BIGINT AS hours_per_week,
    f[14] AS native_country, f[15] AS income
FROM (SELECT *, CASE WHEN verdict = 'accepted' THEN fields END AS f FROM judged)"""
