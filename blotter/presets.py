"""New York values used by the named reports.

Operators take these as parameters; this module only gathers the defaults in one place.
"""

# The five borough names as they appear in boro_nm.
BOROUGHS = ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND"]

# Offense levels of law_cat_cd.
LEVELS = ["FELONY", "MISDEMEANOR", "VIOLATION"]

# Attempt indicator values of crm_atpt_cptd_cd.
ATTEMPT_VALUES = ["COMPLETED", "ATTEMPTED"]

# Time zone whose daylight-saving rule defines the DST flag, and its standard UTC offset in minutes.
TIME_ZONE = "America/New_York"
STANDARD_OFFSET_MINUTES = -300

# Year ranges accepted by the date validators.
OCCURRENCE_YEARS = (1965, 2015)
REPORT_YEARS = (2006, 2015)

# Race events of the cohort studies; the parade events join them in the combined study.
RACE_EVENTS = ["harbor_marathon", "river_half"]
ALL_EVENTS = ["harbor_marathon", "river_half", "march_parade", "veterans_parade"]

# First and last day of the daylight-time study.
STUDY_DAYS = ("2006-01-01", "2015-12-31")

# Jurisdictions compared against all others.
JURISDICTION_TARGETS = ["METRO NORTH", "STATN IS RAPID TRANS"]

# Meteorological seasons by month of year.
SEASONS = {
    "spring": [3, 4, 5],
    "summer": [6, 7, 8],
    "autumn": [9, 10, 11],
    "winter": [12, 1, 2],
}

# Offense code that is valid whatever its detail code.
EXEMPT_OFFENSE_CODE = "101"

# Labels for points that fall in no zone.
POSTAL_NOT_FOUND = "ZIP_NOT_FOUND"
TRACT_NOT_FOUND = "CT_NOT_FOUND"
