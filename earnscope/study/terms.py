"""The study's derived columns and design matrix specifications."""

import math

from earnscope.functions.columns import indicator_name
from earnscope.functions.terms import (
    any_null_indicator,
    band_label,
    group_indicator,
    level_code,
    level_indicator,
    natural_log,
    power,
    product,
)
from earnscope.operators.design import Design, Factor, Number
from earnscope.operators.features import Interactions
from earnscope.study.codebook import (
    IMPUTED_NUMERIC_COLUMNS,
    INCOME,
    LEVELS,
    MODEL_COLUMNS,
    WHITE_COLLAR,
)

LOG_INCOME = "log_realrinc"

# For each banded column: the first band's lower bound and each band's inclusive upper bound.
BANDS = {
    "age": (18, {"age18until30": 30, "age31until50": 50, "agegreater51": math.inf}),
    "childs": (0, {"childs0until2": 2, "childs3until5": 5, "childsgreater6": math.inf}),
    "prestg10": (
        16,
        {"prestg16until30": 30, "prestg31until50": 50, "prestggreater51": math.inf},
    ),
}
# Reference levels and bands, omitted from dummy encoding, for the full and main-effects designs.
BASELINES = {
    "occrecode": "Armed Forces",
    "wrkstat": "Other",
    "educcat": "Junior College",
    "maritalcat": "Separated",
}
BAND_BASELINES = {
    "age": "agegreater51",
    "childs": "childsgreater6",
    "prestg10": "prestg16until30",
}
MAIN_EFFECT_BASELINES = {
    "occrecode": "Transportation",
    "wrkstat": "Other",
    "educcat": "Less Than High School",
    "maritalcat": "Widowed",
}
ENCODED_COLUMNS = tuple(BASELINES)

LEVEL_FLAGS = {
    indicator_name(answer, level): level_indicator(answer, level)
    for answer in ENCODED_COLUMNS
    for level in LEVELS[answer]
}
DERIVED_TERMS = {
    "white_collar": group_indicator("occrecode", WHITE_COLLAR),
    "female": level_indicator("gender", "Female"),
    "age_sqr": power("age", 2),
    LOG_INCOME: natural_log(INCOME),
    "row_w_na": any_null_indicator(MODEL_COLUMNS),
    "inter_age_prestg": product("age", "prestg10"),
    "inter_age_childs": product("age", "childs"),
    "inter_prestg_childs": product("prestg10", "childs"),
}
BAND_LABELS = {
    f"{answer}_band": band_label(answer, *bands) for answer, bands in BANDS.items()
}
BAND_FLAGS = {
    label: level_indicator(f"{answer}_band", label)
    for answer, (_, labels) in BANDS.items()
    for label in labels
}


def _level_factor(answer: str, baseline: str) -> Factor:
    return Factor.of(answer, (level for level in LEVELS[answer] if level != baseline))


def _band_factor(answer: str, baseline: str) -> Factor:
    name = f"{answer}_band"
    labels = tuple(label for label in BANDS[answer][1] if label != baseline)
    return Factor(name, level_code(BAND_LABELS[name], labels), labels, labels)


OCCUPATION, WORK_STATUS, EDUCATION, MARITAL_STATUS = map(
    _level_factor, BASELINES, BASELINES.values()
)
AGE_BAND, CHILDREN_BAND, PRESTIGE_BAND = map(
    _band_factor, BAND_BASELINES, BAND_BASELINES.values()
)
FEMALE = Factor("gender", level_code("gender", ["Female"]), ("female",), ("Female",))

# The 29 main-effect terms that encode the eight predictors.
BASE_TERMS = Design.of(
    *IMPUTED_NUMERIC_COLUMNS, OCCUPATION, WORK_STATUS, EDUCATION, MARITAL_STATUS, FEMALE
)
NUMERIC_INTERACTIONS = Design.of(
    *(
        Number(name, DERIVED_TERMS[name])
        for name in (
            "age_sqr",
            "inter_age_prestg",
            "inter_age_childs",
            "inter_prestg_childs",
        )
    )
)
# The 24 quadratic and interaction terms that bring the models to 53 terms in total.
INTERACTION_TERMS = Design.of(NUMERIC_INTERACTIONS, OCCUPATION.crossed(PRESTIGE_BAND))
MODEL_TERMS = Design.of(BASE_TERMS, INTERACTION_TERMS)
MAIN_EFFECTS = Design.of(
    *IMPUTED_NUMERIC_COLUMNS,
    *(
        _level_factor(answer, baseline)
        for answer, baseline in MAIN_EFFECT_BASELINES.items()
    ),
    FEMALE,
)
OUTCOMES = {
    INCOME: Number(INCOME),
    LOG_INCOME: Number(LOG_INCOME, DERIVED_TERMS[LOG_INCOME]),
}
# Every term and outcome of the linear models, so they can all be fitted in a single scan.
ALL_TERMS = Design.of(
    *IMPUTED_NUMERIC_COLUMNS,
    *(Factor.of(answer, LEVELS[answer]) for answer in ENCODED_COLUMNS),
    FEMALE,
    INTERACTION_TERMS,
    *OUTCOMES.values(),
)

_BANDS_AND_GENDER = (AGE_BAND, CHILDREN_BAND, PRESTIGE_BAND, FEMALE)
# The feature table's 303 indicator interactions, and the full set of 415 including education.
TABLE_INTERACTIONS = Interactions(
    (OCCUPATION, WORK_STATUS, MARITAL_STATUS, *_BANDS_AND_GENDER)
)
ALL_INTERACTIONS = Interactions(
    (OCCUPATION, WORK_STATUS, EDUCATION, MARITAL_STATUS, *_BANDS_AND_GENDER)
)
# Only interactions among these factors are candidate model terms.
MODELLED_FACTORS = (OCCUPATION.name, EDUCATION.name, PRESTIGE_BAND.name)
