"""The clinical preset: constants that fix the feature layout.

Every value here must stay as written for the features to mean what the
layout says; operators take these as arguments so another layout can be
passed instead.
"""

from __future__ import annotations

# Column names of the record log.
STAY = "patientunitstayid"
ROW_ID = "row_id"
OFFSET = "offset"
LABEL = "hospitaldischargestatus"
LABEL_ROW = "label_row"

# Marker columns of each record family: a row belongs to a family when any of
# that family's markers is non-null. unitvisitnumber and offset are not markers.
FAMILY_MARKERS: dict[str, tuple[str, ...]] = {
    "demographic": ("admissionheight", "admissionweight", "age", "ethnicity", "gender"),
    "capillary": ("cellattributevalue", "celllabel"),
    "lab": ("labmeasurenamesystem", "labname", "labresult"),
    "chart": ("nursingchartcelltypevalname", "nursingchartvalue"),
}

# Height (cm) and weight (kg) filled in for a missing value, by exact gender.
HEIGHT_BY_GENDER = {"Male": 175.0, "Female": 162.0}
WEIGHT_BY_GENDER = {"Male": 71.9, "Female": 56.5}
# Age used when the age text is missing or blank, the top-coded age text and
# the age it stands for.
DEFAULT_AGE = 40
TOP_CODED_AGE_TEXT = "> 89"
TOP_CODED_AGE = 90

# Ethnicity and gender vocabularies with the indicator column of each value.
ETHNICITIES = (
    ("African American", "eth_african_american"),
    ("Asian", "eth_asian"),
    ("Caucasian", "eth_caucasian"),
    ("Hispanic", "eth_hispanic"),
    ("Native American", "eth_native_american"),
    ("Other/Unknown", "eth_other_unknown"),
)
GENDERS = (("Female", "gender_female"), ("Male", "gender_male"))

# Capillary refill: the measure name, the site values removed before the
# latest result is picked, and the result indicators.
CAPILLARY_MEASURE = "Capillary Refill"
CAPILLARY_SITES = ("hands", "feet")
CAPILLARY_RESULTS = (
    ("< 2 seconds", "cap_lt_2s"),
    ("> 2 seconds", "cap_gt_2s"),
    ("normal", "cap_normal"),
)

# The two labs kept, with their column prefix, and the glucose unit flagged.
LABS = (("glucose", "glucose"), ("pH", "ph"))
GLUCOSE_UNIT = "mg/dL"

# The ten chart types of the layout, in layout order, with their slugs.
CHART_TYPES = (
    ("Respiratory Rate", "respiratory_rate"),
    ("O2 Saturation", "o2_saturation"),
    ("Heart Rate", "heart_rate"),
    ("Non-Invasive BP Systolic", "nibp_systolic"),
    ("Non-Invasive BP Diastolic", "nibp_diastolic"),
    ("Invasive BP Diastolic", "ibp_diastolic"),
    ("Invasive BP Systolic", "ibp_systolic"),
    ("GCS Total", "gcs_total"),
    ("Non-Invasive BP Mean", "nibp_mean"),
    ("Invasive BP Mean", "ibp_mean"),
)
# The GCS Total text recoded to a score of 0.
GCS_TYPE = "GCS Total"
GCS_SENTINEL = "Unable to score due to medication"

# Feature layout: 21 indicator columns kept as 0/1, then 33 standardized ones.
UNSCALED_FEATURES = (
    [c for _, c in ETHNICITIES]
    + [c for _, c in GENDERS]
    + ["glucose_unit_mgdl", "glucose_flag", "ph_flag"]
    + [f"flag_{s}" for _, s in CHART_TYPES]
)
SCALED_FEATURES = (
    ["admissionheight", "admissionweight", "age", "unitvisitnumber"]
    + ["maxcelltime"] + [c for _, c in CAPILLARY_RESULTS] + ["cap_refill_label"]
    + ["glucose_result", "glucose_time", "ph_result", "ph_time"]
    + [f"{kind}_{s}" for _, s in CHART_TYPES for kind in ("value", "time")]
)
FEATURES = UNSCALED_FEATURES + SCALED_FEATURES

# Model settings: the soft-margin constant, the gamma grid, fold count and
# the split seed and training share.
SVM_C = 10.0
GAMMA_GRID = (0.01, 0.011, 0.012)
N_FOLDS = 5
SEED = 42
TRAIN_SHARE = 0.8
