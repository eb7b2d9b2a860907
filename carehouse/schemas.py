"""Names, types and fixed values of the feed and of the star-schema warehouse.

The warehouse keeps the table and column names of the original PostgreSQL design
(French names) as its data contract, so stored data and SQL written against it keep
working.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a daily feed file, in data-dictionary order.
FEED_KEY_COLUMNS = ["dep", "date_de_passage", "sursaud_cl_age_corona"]

# The nine counts the warehouse keeps: visits with suspected infection, all visits,
# admissions among suspected visits, then the same by sex (_h men, _f women).
KEPT_COUNT_COLUMNS = [
    "nbre_pass_corona",
    "nbre_pass_tot",
    "nbre_hospit_corona",
    "nbre_pass_corona_h",
    "nbre_pass_corona_f",
    "nbre_pass_tot_h",
    "nbre_pass_tot_f",
    "nbre_hospit_corona_h",
    "nbre_hospit_corona_f",
]

# On-call doctor act counts: present in every file, dropped by the warehouse.
ACT_COLUMNS = [
    "nbre_acte_corona",
    "nbre_acte_tot",
    "nbre_acte_corona_h",
    "nbre_acte_corona_f",
    "nbre_acte_tot_h",
    "nbre_acte_tot_f",
]

FEED_COLUMNS = FEED_KEY_COLUMNS + KEPT_COUNT_COLUMNS + ACT_COLUMNS

# Columns that identify where a raw line came from: the delivered file and the
# data line within it (1-based).
LINE_ID_COLUMNS = ["delivery_id", "line_no"]

# Text that the feed uses for "no value"; compared exactly, case-sensitive, untrimmed.
MISSING_TOKENS = ["NA", "N/A", "NaN", "NULL", "null"]

# Longest text a warehouse VARCHAR column holds.
MAX_TEXT_LENGTH = 255

FEED_SEPARATOR = ";"

# Feed count -> visit measure column (table passage).
VISIT_MEASURES = {
    "nbre_pass_corona": "nombre_passage_corona",
    "nbre_pass_tot": "nombre_passage_total",
    "nbre_pass_corona_h": "nombre_passage_corona_h",
    "nbre_pass_corona_f": "nombre_passage_corona_f",
    "nbre_pass_tot_h": "nombre_passage_total_h",
    "nbre_pass_tot_f": "nombre_passage_total_f",
}

# Feed count -> admission measure column (table hospitalisation).
ADMISSION_MEASURES = {
    "nbre_hospit_corona": "nombre_hospitalisation_corona",
    "nbre_hospit_corona_h": "nombre_hospitalisation_corona_h",
    "nbre_hospit_corona_f": "nombre_hospitalisation_corona_f",
}

# Raw department lookup column -> warehouse column.
DEPARTMENT_RENAMES = {
    "num_dep": "num_departement",
    "dep_name": "nom_departement",
    "region_name": "nom_region",
}

# The fixed age dimension: code 0 is the all-ages total, 1-6 are age bands.
AGE_SEED = [
    (0, "tous âges"),
    (1, "0-4 ans"),
    (2, "5-14 ans"),
    (3, "15-44 ans"),
    (4, "45-64 ans"),
    (5, "65-74 ans"),
    (6, "75 ans et plus"),
]

ALL_AGES_CODE = 0
BAND_CODES = [1, 2, 3, 4, 5, 6]

# Labels of the two bands pooled as "65 and over".
SENIOR_BANDS = ["65-74 ans", "75 ans et plus"]

FEED_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

CLEAN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("dep", T.StringType()),
        T.StructField("date_de_passage", T.DateType()),
        T.StructField("sursaud_cl_age_corona", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in KEPT_COUNT_COLUMNS]
)

DEPARTEMENT_SCHEMA = T.StructType(
    [
        T.StructField("num_departement", T.StringType()),
        T.StructField("nom_departement", T.StringType()),
        T.StructField("nom_region", T.StringType()),
    ]
)

AGE_SCHEMA = T.StructType(
    [T.StructField("id_age", T.IntegerType()), T.StructField("tranche_age", T.StringType())]
)

PASSAGE_SCHEMA = T.StructType(
    [T.StructField("id_passage", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in VISIT_MEASURES.values()]
    + [T.StructField("year", T.IntegerType())]
)

HOSPITALISATION_SCHEMA = T.StructType(
    [T.StructField("id_hospitalisation", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ADMISSION_MEASURES.values()]
    + [T.StructField("year", T.IntegerType())]
)

URGENCE_COVID_SCHEMA = T.StructType(
    [
        T.StructField("id_urgence_covid", T.LongType()),
        T.StructField("date_de_passage", T.DateType()),
        T.StructField("id_hospitalisation", T.LongType()),
        T.StructField("id_passage", T.LongType()),
        T.StructField("id_age", T.IntegerType()),
        T.StructField("num_departement", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# Warehouse tables in creation order: dimensions and measures before the fact table.
WAREHOUSE_SCHEMAS = {
    "departement": DEPARTEMENT_SCHEMA,
    "age": AGE_SCHEMA,
    "passage": PASSAGE_SCHEMA,
    "hospitalisation": HOSPITALISATION_SCHEMA,
    "urgence_covid": URGENCE_COVID_SCHEMA,
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)

# Tables that gain one row per loaded feed line; stored partitioned by visit year.
LARGE_TABLES = ["passage", "hospitalisation", "urgence_covid"]

PRIMARY_KEYS = {
    "departement": "num_departement",
    "age": "id_age",
    "passage": "id_passage",
    "hospitalisation": "id_hospitalisation",
    "urgence_covid": "id_urgence_covid",
}

# Fact column -> (parent table, parent key).
FACT_REFERENCES = {
    "id_passage": ("passage", "id_passage"),
    "id_hospitalisation": ("hospitalisation", "id_hospitalisation"),
    "id_age": ("age", "id_age"),
    "num_departement": ("departement", "num_departement"),
}

# Rule names used by every integrity check.
RULE_NOT_NULL = "not_null"
RULE_DOMAIN = "domain"
RULE_FOREIGN_KEY = "foreign_key"
RULE_PRIMARY_KEY = "primary_key"

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, violations bigint"
