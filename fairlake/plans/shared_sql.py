"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

ATTRIBUTE_COLUMNS = """age, workclass, fnlwgt, education, education_num, marital_status, occupation,
    relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country"""

FEATURE_COLUMNS = """age, workclass, education_num, marital_status, occupation, relationship, race,
    sex, hours_per_week, native_country"""

# "%s" is a placeholder for the label expression to repair.
LABEL_REPAIR_TEMPLATE = (
    r"trim(regexp_replace(%s, '\.(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', '\1'), ' ')"
)
REPAIRED_INCOME = LABEL_REPAIR_TEMPLATE % "income"
IS_HIGH_INCOME = (
    f"coalesce({LABEL_REPAIR_TEMPLATE % REPAIRED_INCOME} IN ('>50K', '>50k'), false)"
)

# Each CTE reads from the previous one. The enclosing query must first define a CTE named raw.
LAYER_CTES = f"""
repaired AS (SELECT row_id, {ATTRIBUTE_COLUMNS}, {REPAIRED_INCOME} AS income FROM raw),
bronze AS (
    SELECT 'full' AS variant, * FROM repaired
    UNION ALL
    SELECT 'biased', * FROM repaired WHERE sex <> 'Female' OR income <> '>50K'
),
silver AS (
    SELECT variant, row_id, age,
        CASE WHEN no_work THEN 'Not-Informed' ELSE workclass END AS workclass,
        education_num, marital_status,
        CASE WHEN b.workclass = 'Never-worked' THEN 'Unemployed'
             WHEN no_work THEN 'Not-Informed' ELSE occupation END AS occupation,
        relationship, race, sex, hours_per_week,
        CASE WHEN coalesce(native_country, '?') = '?' THEN 'Not-Informed'
             WHEN native_country = 'South' AND race = 'Asian-Pac-Islander' THEN 'South Korea'
             ELSE native_country END AS native_country,
        coalesce(income = '>50K', false)::BIGINT AS income
    FROM (
        SELECT *, (workclass = '?' AND occupation = '?')
            OR (workclass IS NULL AND occupation IS NULL) AS no_work
        FROM bronze
    ) b
),
coded AS (
    SELECT s.* REPLACE (
        w.category_code AS workclass, m.category_code AS marital_status,
        o.category_code AS occupation, h.category_code AS relationship,
        r.category_code AS race, n.category_code AS native_country)
    FROM silver s
    LEFT JOIN category_codes w ON w.column_name = 'workclass' AND w.category = s.workclass
    LEFT JOIN category_codes m ON m.column_name = 'marital_status' AND m.category = s.marital_status
    LEFT JOIN category_codes o ON o.column_name = 'occupation' AND o.category = s.occupation
    LEFT JOIN category_codes h ON h.column_name = 'relationship' AND h.category = s.relationship
    LEFT JOIN category_codes r ON r.column_name = 'race' AND r.category = s.race
    LEFT JOIN category_codes n ON n.column_name = 'native_country' AND n.category = s.native_country
),
gold AS (SELECT * REPLACE (coalesce(sex = 'Male', false)::BIGINT AS sex) FROM coded),
complete AS (SELECT * FROM gold WHERE COLUMNS(*) IS NOT NULL)"""

CENSUS_LAYER_CTES = f"raw AS (SELECT * FROM census), {LAYER_CTES}"

LABELLED_CTES = f"""
labelled AS (SELECT *, coalesce({REPAIRED_INCOME} = '>50K', false)::BIGINT AS label FROM census),
people AS (SELECT * REPLACE (coalesce(sex = 'Male', false)::BIGINT AS sex) FROM labelled)"""
