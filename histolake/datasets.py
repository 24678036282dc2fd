"""Schemas, labels and validation rules for the three datasets."""

from typing import NamedTuple

# Random seed for all splits, samples and models.
SEED = 42


class RangeRule(NamedTuple):
    """The inclusive range of valid values for a column."""

    column: str
    low: float
    high: float


# Clinical cases: ten properties of the cell nuclei in a biopsy, each as mean, standard error and
# worst value.
NUCLEUS_PROPERTIES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
MEASUREMENT_COLUMNS = tuple(
    f"{name}_{statistic}"
    for statistic in ("mean", "se", "worst")
    for name in NUCLEUS_PROPERTIES
)
CASE_COLUMNS = {
    "id": "bigint",
    "diagnosis": "string",
    **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
}
MALIGNANT, BENIGN = DIAGNOSES = ("M", "B")

# Genomic samples: the expected schema of a complete input fragment.
FRAGMENT_COLUMNS = {
    "sample_id": "bigint",
    "patient_id": "bigint",
    "population": "string",
    "country": "string",
    "age_at_diagnosis": "double",
    "batch": "string",
    "molecular_subtype": "string",
    "survival_months": "double",
    "vital_status": "string",
    "recurrence_free_months": "double",
    "recurrence_event": "string",
    "distant_metastasis": "boolean",
    "tumor_grade": "int",
    "tumor_size_cm": "double",
    "lymph_nodes_positive": "int",
    "bmi": "double",
    "brca1_germline": "boolean",
    "brca2_germline": "boolean",
    "esr1_expr": "double",
    "akt1_expr": "double",
    "brca1_expr": "double",
    "brca2_expr": "double",
    "g005_expr": "double",
    "g006_expr": "double",
    "g007_expr": "double",
    "g008_expr": "double",
}
ID_COLUMNS = ("sample_id", "patient_id")
# Columns required to analyse a sample.
CRITICAL_COLUMNS = (
    "population",
    "country",
    "age_at_diagnosis",
    "batch",
    "molecular_subtype",
    "survival_months",
    "vital_status",
    "recurrence_free_months",
    "recurrence_event",
    "distant_metastasis",
)
# Free-text categorical columns that are normalised during cleansing.
CATEGORY_COLUMNS = (
    "population",
    "country",
    "batch",
    "vital_status",
    "recurrence_event",
    "molecular_subtype",
)
# Valid ranges for age (years) and follow-up times (months).
RANGE_RULES = (
    RangeRule("age_at_diagnosis", 0.0, 120.0),
    RangeRule("survival_months", 0.0, 600.0),
    RangeRule("recurrence_free_months", 0.0, 600.0),
)
DURATION_COLUMNS = tuple(rule.column for rule in RANGE_RULES)
# Numeric identifier and outcome columns, which must not be used as model features.
NON_FEATURE_COLUMNS = (*ID_COLUMNS, *DURATION_COLUMNS)
EXPRESSION_SUFFIX = "_expr"

# Ultrasound images: the class folders and the accepted file extensions.
IMAGE_CLASSES = ("normal", "benign", "malignant")
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "tiff", "tif", "webp", "gif")
# Candidate names for the class column, and substrings that identify a brightness column.
CLASS_COLUMN_NAMES = ("category", "label", "class")
BRIGHTNESS_NAME_PARTS = ("brightness", "intensity", "mean_pixel")
# Aspect ratio (width / height) limits beyond which resizing to a square distorts an image.
TALLEST_RATIO, WIDEST_RATIO = 0.5, 2.0

SUPPORTED_EXTENSIONS = {
    "clinical": ("csv",),
    "genomics": ("parquet",),
    "images": IMAGE_EXTENSIONS,
}
