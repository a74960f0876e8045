"""Questionnaire, target and feature definitions for the preventive-health study.

Operators take these values as arguments; only the jobs in `plans` and `streaming` depend on them directly.
"""

from tallywave.codebook import (
    WAVE_COL,
    Codebook,
    SurveyDesign,
    FlagVariable,
    RenamedVariable,
    RecodeRule,
    ScaledVariable,
    TopCodedVariable,
)

YEARS = (2020, 2021, 2022, 2023, 2024)

ID = "respondent_id"
STATE = "state_fips"
BMI = "_bmi5_scaled"
DESIGN = SurveyDesign(weight="_llcpwt", stratum="_ststr", cluster="_psu")

# Expected range for the sum of one wave's weights, i.e. the adult population.
POPULATION_RANGE = (250e6, 265e6)

# Coded questionnaire columns by type, each sorted alphabetically. The categorical ones are derived by the publisher.
ONE_DIGIT_RESPONSE_COLUMNS = (
    "acedeprs",
    "acedivrc",
    "acedrink",
    "acedrugs",
    "acehurt1",
    "acehvsex",
    "aceprisn",
    "acepunch",
    "aceswear",
    "acetouch",
    "acetthem",
    "addepev3",
    "asthma3",
    "asthnow",
    "blind",
    "caregiv1",
    "casthdx2",
    "casthno2",
    "chckdny2",
    "checkup1",
    "cvdcrhd4",
    "cvdinfr4",
    "cvdstrk3",
    "deaf",
    "decide",
    "diabete4",
    "diffalon",
    "diffdres",
    "diffwalk",
    "ecignow3",
    "exerany2",
    "firearm5",
    "flushot7",
    "genhlth",
    "hadhyst2",
    "hadmam",
    "hadsex",
    "havarth4",
    "hivtst7",
    "lastden4",
    "lsatisfy",
    "marijan1",
    "medcost1",
    "persdoc2",
    "persdoc3",
    "pneuvac4",
    "pregnant",
    "renthom1",
    "rmvteth4",
    "shingle2",
    "smokday2",
    "smoke100",
    "sofemale",
    "somale",
    "usenow3",
    "veteran3",
)
TWO_DIGIT_RESPONSE_COLUMNS = (
    "educa",
    "employ1",
    "hivrisk5",
    "howlong",
    "hpvadvc4",
    "income3",
    "lastsmk2",
    "marital",
    "maxdrnks",
    "numadult",
    "numhhol4",
    "numphon4",
    "psatest1",
    "stopsmk2",
    "tetanus1",
)
COUNT_COLUMNS = (
    "avedrnk3",
    "avedrnk4",
    "children",
    "drnk3ge5",
    "menthlth",
    "physhlth",
    "poorhlth",
)
FOUR_DIGIT_RESPONSE_COLUMNS = (
    "alcday4",
    "alcday5",
    "diabage4",
    "flshtmy3",
    "height3",
    "hivtstd3",
    "weight2",
)
SHORT_CATEGORICAL_COLUMNS = (
    "_aidtst4",
    "_casthm1",
    "_drdxar2",
    "_flshot7",
    "_hcvu654",
    "_hlthpl2",
    "_ltasth1",
    "_ment14d",
    "_michd",
    "_phys14d",
    "_pneumo3",
    "_rfbmi5",
    "_rfhlth",
    "_rfsmok3",
    "_totinda",
)
LONG_CATEGORICAL_COLUMNS = (
    "_age65yr",
    "_age_g",
    "_asthms1",
    "_bmi5cat",
    "_educag",
    "_imprace",
    "_incomg",
    "_incomg1",
    "_race",
    "_sex",
    "_smoker3",
)

# Recode "don't know" and "refused" to null, and "none" to 0. The meaning of a code depends on the column:
# 7 is a nonresponse in genhlth but "retired" in employ1.
RULES = (
    RecodeRule(ONE_DIGIT_RESPONSE_COLUMNS, to_null=(7, 9)),
    RecodeRule(TWO_DIGIT_RESPONSE_COLUMNS, to_null=(77, 99)),
    RecodeRule(COUNT_COLUMNS, to_null=(77, 99), to_zero=(88,)),
    RecodeRule(FOUR_DIGIT_RESPONSE_COLUMNS, to_null=(7777, 9999)),
    RecodeRule(SHORT_CATEGORICAL_COLUMNS, to_null=(9,)),
    RecodeRule(LONG_CATEGORICAL_COLUMNS, to_null=(9, 14)),
)

# Refusal codes that the standard rules keep as separate categories; the demographic analysis recodes them to null.
REFUSAL_RULES = (
    RecodeRule(["employ1", "marital"], to_null=(9,)),
    RecodeRule(["_ageg5yr"], to_null=(14,)),
)

# Fieldwork metadata, phone screening questions and weighting inputs. These must not be used as model features.
ADMIN_COLUMNS = (
    "_cllcpwt",
    "_dualcor",
    "_dualuse",
    "_llcpwt2",
    "_metstat",
    "_rawrake",
    "_strwt",
    "_urbstat",
    "_wt2rake",
    "cadult1",
    "cclghous",
    "cellfon5",
    "cellsex",
    "cellsex1",
    "cellsex2",
    "cellsex3",
    "celphon1",
    "colghous",
    "cpdemo1",
    "cpdemo1a",
    "cpdemo1b",
    "cpdemo1c",
    "cstate1",
    "ctelenm1",
    "ctelnum1",
    "dispcode",
    "fmonth",
    "hhadult",
    "idate",
    "iday",
    "imonth",
    "iyear",
    "ladult1",
    "landline",
    "landsex3",
    "mscode",
    "numadult",
    "numhhol4",
    "numphon4",
    "pvtresd1",
    "pvtresd3",
    "qstlang",
    "qstver",
    "respslc1",
    "safetime",
    "seqno",
    "statere1",
)

BASE_CODEBOOK = Codebook(
    rules=RULES,
    derived=(
        RenamedVariable(STATE, ["_state"], "bigint"),
        ScaledVariable(BMI, ["_bmi5"], divisor=100),
        FlagVariable("recent_checkup", ["checkup1"]),
        FlagVariable("got_flushot", ["flushot7"]),
        FlagVariable("has_exercise", ["exerany2"]),
        FlagVariable("has_personal_doctor", ["persdoc3", "persdoc2"]),
        FlagVariable("good_health", ["genhlth"], positives=(1, 2, 3)),
        FlagVariable("ever_smoked", ["smoke100"]),
        FlagVariable("has_diabetes", ["diabete4"]),
        FlagVariable("has_depression", ["addepev3"]),
        FlagVariable("has_heart_attack", ["cvdinfr4"]),
        FlagVariable("has_stroke", ["cvdstrk3"]),
        FlagVariable("has_health_plan", ["primins2", "hlthpln1"]),
        FlagVariable("cost_barrier", ["medcost1"]),
    ),
    design=DESIGN,
    admin=ADMIN_COLUMNS,
    key_variables=(
        "genhlth",
        "_sex",
        "_imprace",
        "_age_g",
        "_educag",
        "_bmi5cat",
        "diabete4",
        "exerany2",
    ),
    ranges={BMI: (12, 80)},
    top_codes={"_age80": 80},
)

# Models also need a harmonized income scale and the 2020 cost question, which simply pooling the waves would lose.
MODEL_CODEBOOK = BASE_CODEBOOK.extended(
    derived=(
        RenamedVariable("income_group", ["_incomg"]),
        TopCodedVariable("income_group", ["_incomg1"], top=5),
        FlagVariable("cost_barrier", ["medcost"], non_answers=(7, 9)),
        FlagVariable("non_smoker", ["_rfsmok3"]),
    )
)

# Questions that were renamed or rotated, with their column names from newest to oldest.
RENAMED_QUESTIONS = (
    RenamedVariable("personal_doctor", ["persdoc3", "persdoc2"]),
    RenamedVariable("alcohol_days", ["alcday4", "alcday5"]),
    RenamedVariable("usual_drinks", ["avedrnk4", "avedrnk3"]),
    RenamedVariable("lung_disease", ["chccopd3", "chccopd2"]),
    RenamedVariable("skin_cancer", ["chcscnc1", "chcscncr"]),
    RenamedVariable("other_cancer", ["chcocnc1", "chcocncr"]),
    RenamedVariable("mobile_sex", ["cellsex3", "cellsex2", "cellsex1", "cellsex"]),
    RenamedVariable("last_dentist", ["lastden4"]),
)

# Binary indicators in a region's health profile, followed by the four used for maps and rankings.
INDICATORS = (
    "recent_checkup",
    "got_flushot",
    "has_exercise",
    "has_personal_doctor",
    "good_health",
    "ever_smoked",
    "has_diabetes",
    "has_depression",
)
KEY_INDICATORS = ("recent_checkup", "got_flushot", "has_exercise", "good_health")

# Target label: the respondent reports at least three of the four preventive health behaviors.
HEALTH_BEHAVIORS = ("recent_checkup", "got_flushot", "has_exercise", "non_smoker")
SCORE = "prev_health_score"
LABEL = "prev_health_high"
HIGH_SCORE_THRESHOLD = 3

BASE_FEATURES = (
    "_age_g",
    "_sex",
    "_imprace",
    "marital",
    "_educag",
    "income_group",
    "employ1",
)
ACCESS_FEATURES = (
    "has_personal_doctor",
    "has_health_plan",
    "has_health_plan_missing",
    "cost_barrier",
    "cost_barrier_missing",
)
FEATURES = (*BASE_FEATURES, *ACCESS_FEATURES, BMI, "has_depression", STATE, WAVE_COL)
CATEGORICAL_FEATURES = (*BASE_FEATURES, STATE, WAVE_COL)
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "expanded": (*BASE_FEATURES, *ACCESS_FEATURES),
    "full": FEATURES,
    "branch_1": (*BASE_FEATURES, STATE),
    "branch_2": (*ACCESS_FEATURES, BMI, "has_depression", WAVE_COL),
}

# Maps employ1 response codes to reporting groups.
EMPLOYMENT_GROUPS = {
    1: "Employed",
    2: "Employed",
    3: "Unemployed",
    4: "Unemployed",
    5: "Homemaker",
    6: "Student",
    7: "Retired",
    8: "Unable to work",
}
