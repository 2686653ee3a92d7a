"""Column roles of the triage tables and default settings.

The names below are the columns of the visit, complaint and history tables
that each step uses; every operator also accepts its own list.
"""

ID_COL = "patient_id"
LABEL_COL = "triage_acuity"
TEXT_COL = "chief_complaint_raw"
RECORDED_AT_COL = "recorded_at"

# Triage levels, 1 most urgent.
LABEL_MIN = 1
LABEL_MAX = 5

# Outcome columns known only after triage, and staff or site identifiers.
LEAKAGE_COLS = ["ed_los_hours", "disposition"]
ID_LIKE_COLS = ["triage_nurse_id", "site_id"]

# The 12 vital signs that are imputed with training medians.
VITAL_COLS = [
    "systolic_bp", "diastolic_bp", "mean_arterial_pressure",
    "pulse_pressure", "respiratory_rate", "temperature_c",
    "shock_index", "heart_rate", "spo2", "weight_kg", "height_cm", "bmi",
]

# Category columns that are frequency-encoded.
CATEGORY_COLS = [
    "arrival_mode", "sex", "insurance_type", "language", "mental_status",
    "arrival_day",
]

# Category values treated as missing, besides NULL.
MISSING_TOKENS = ["", "NA", "None"]

# Pairwise products used as model inputs: output name, left, right.
INTERACTION_PAIRS = [
    ("resp_x_spo2", "respiratory_rate", "spo2"),
    ("hr_x_sbp", "heart_rate", "systolic_bp"),
    ("gcs_x_news2", "gcs_total", "news2_score"),
    ("pain_x_news2", "pain_score", "news2_score"),
    ("ed_visits_x_comorbid", "num_prior_ed_visits_12m", "num_comorbidities"),
]

# The 24 comorbidity flags of the history table.
HISTORY_FLAGS = [
    "hx_hypertension", "hx_diabetes", "hx_copd", "hx_asthma", "hx_ckd",
    "hx_heart_failure", "hx_coronary_disease", "hx_afib", "hx_stroke",
    "hx_cancer", "hx_dementia", "hx_depression", "hx_anxiety", "hx_obesity",
    "hx_hyperlipidemia", "hx_liver_disease", "hx_hiv", "hx_substance_use",
    "hx_alcohol_use", "hx_smoking", "hx_pregnancy", "hx_immunosuppressed",
    "hx_seizure_disorder", "hx_thyroid",
]
HISTORY_PREFIX = "hx_"

# Integer scores and counts that enter the general model as they are.
NUMERIC_COLS = [
    "age", "arrival_hour", "news2_score", "gcs_total", "pain_score",
    "num_comorbidities", "num_prior_ed_visits_12m",
    "num_prior_admissions_12m", "num_active_medications",
]

# The specialist model's 13 inputs, in order.
SPECIALIST_COLS = [
    "news2_score", "gcs_total", "pain_score", "heart_rate",
    "systolic_bp", "diastolic_bp", "respiratory_rate",
    "spo2", "temperature_c", "shock_index", "arrival_hour",
    "num_comorbidities", "num_prior_ed_visits_12m",
]

# Complaint vocabulary.
TFIDF_MAX_FEATURES = 2000
TFIDF_MIN_DF = 2
UNKNOWN_TEXT = "unknown"

# Cross-validation.
N_FOLDS = 5
SEED = 42

# Cascade tier names.
TIER_LOOKUP = "tier1"
TIER_SPECIALIST = "tier2"
TIER_GENERAL = "tier3"
